"""Hand-kept lookup spreadsheets exported as CSV (caller contracts, domains).

Every column is read as text; headers are normalised (lower case, runs of
anything but letters and digits become one underscore) and the extraction
time is stamped on each row.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.operators.latest import latest_per_key


def normalise_header(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_mapping(spark: SparkSession, path: str, extracted_at: dt.datetime) -> DataFrame:
    """Read a CSV export with a header row as text columns with normalised names."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    named = raw.toDF(*[normalise_header(c) for c in raw.columns])
    return named.withColumn("extracted_at", F.lit(extracted_at).cast("timestamp"))


def contracts_lookup(mapping: DataFrame, key: str = "xcall_caller") -> DataFrame:
    """One row per lower-cased caller address (smallest contract name first), so a
    join on the caller can never multiply transfers."""
    norm = mapping.withColumn(key, F.lower(F.trim(key))).where(F.col(key).isNotNull())
    order = [F.col(c).asc_nulls_first() for c in norm.columns if c != key]
    return latest_per_key(norm, [key], order)
