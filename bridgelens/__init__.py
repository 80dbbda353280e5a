"""bridgelens: Spark jobs for cross-chain bridge analytics.

Transfers, prices, router liquidity, pools and landed monitoring payloads
are read as DataFrames and turned into enriched facts, flow netting,
liquidity ledgers, latency/SLA reports, router and pool health, and
append-only histories.  Every job is a function from DataFrames to a
DataFrame; Catalyst plans the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
