"""General DataFrame operators: latest-version selection, as-of lookup,
flow netting, ledgers and gap filling, and size-checked lookups.

They take column names, so they serve any keyed flow or ledger data, not
only bridge transfers.
"""

from bridgelens.operators.asof import asof_lookup
from bridgelens.operators.joins import sized_broadcast
from bridgelens.operators.latest import latest_per_key
from bridgelens.operators.netting import bucket_flows, flow_legs, net_flow
from bridgelens.operators.series import bucket_ledger, fill_gaps, running_total

__all__ = [
    "asof_lookup", "sized_broadcast", "latest_per_key", "flow_legs", "net_flow",
    "bucket_flows", "bucket_ledger", "fill_gaps", "running_total",
]
