"""Lookup joins against small dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest lookup that is shipped to every executor.  Lookups of chains,
# tokens and assets hold hundreds of rows; anything larger is joined with a
# shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def sized_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the planner falls back to a shuffled (sort-merge) join.
    """
    n = dim.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(dim)
    log.warning("lookup has more than %d rows; joining without broadcast", max_rows)
    return dim


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def label(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    value: str,
    out: str,
    fallback: str | None = None,
) -> DataFrame:
    """Add ``out`` = the lookup's ``value`` for ``df[key]``, else ``fallback`` (a column
    of ``df``, e.g. the key itself), else NULL.  The lookup is reduced to one value
    per key first (the smallest), so labelling never multiplies rows."""
    one = lookup.groupBy(F.col(lookup_key).alias("_lk")).agg(F.min(value).alias("_lv"))
    j = df.join(one, df[key] == one["_lk"], "left")
    labelled = F.coalesce(F.col("_lv"), F.col(fallback)) if fallback else F.col("_lv")
    return j.withColumn(out, labelled).drop("_lk", "_lv")


def patch_dimension(base: DataFrame, overrides: DataFrame, key: str, columns: list[str],
                    extra: DataFrame | None = None) -> DataFrame:
    """A dimension with some attributes taken from a second source where it has them,
    made distinct, plus extra rows (e.g. a chain one registry lacks), which replace the
    rows of their keys."""
    o = overrides.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in columns]).dropDuplicates(["_ok"])
    j = base.join(o, base[key] == o["_ok"], "left")
    patched = j.select(*[
        F.coalesce(F.col(f"_o_{c}"), base[c]).alias(c) if c in columns else base[c]
        for c in base.columns
    ]).distinct()
    if extra is None:
        return patched
    return patched.join(extra.select(key), key, "left_anti").select(*base.columns).unionByName(extra.select(*base.columns)).distinct()
