"""Models built from the operators: transfers and enrichment, tokens,
pricing, flow netting, cross-bridge flows, liquidity, latency, volume
rollups, routers, pools and quotes."""
