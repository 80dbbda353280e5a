"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from bridgelens.functions.amounts import UINT_PATTERN, hex_uint, rebase_amount, scale_amount, uint_text
from bridgelens.functions.labels import (
    asset_group,
    caller_type,
    first_router,
    percent_netted,
    price_group,
    router_text,
    signed_amount,
)
from bridgelens.functions.time import bucket_start, epoch_date_text, hour_bucket

__all__ = [
    "UINT_PATTERN", "uint_text", "scale_amount", "rebase_amount", "hex_uint",
    "caller_type", "asset_group", "price_group", "signed_amount", "percent_netted",
    "first_router", "router_text", "hour_bucket", "bucket_start", "epoch_date_text",
]
