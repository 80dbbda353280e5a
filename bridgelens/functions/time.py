"""Epoch and bucket arithmetic, in whole seconds and UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_date_text(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.timestamp_seconds(_col(epoch)), "yyyy-MM-dd")


def bucket_epoch(epoch: Column | str, hours: int) -> Column:
    """Start (epoch seconds) of the ``hours``-wide bucket holding ``epoch``.

    Buckets restart at every UTC midnight, so a width that does not divide
    24 leaves a short last bucket (9 h gives 00:00, 09:00 and 18:00).
    """
    e = _col(epoch)
    sod = F.pmod(e, F.lit(DAY))
    width = hours * 3600
    return e - sod + F.floor(sod / F.lit(width)).cast("long") * F.lit(width)


def bucket_start(epoch: Column | str, hours: int) -> Column:
    """Timestamp of the midnight-aligned ``hours`` bucket holding an epoch in seconds."""
    return F.timestamp_seconds(bucket_epoch(epoch, hours))


def hour_bucket(ts: Column | str, hours: int) -> Column:
    """Timestamp of the midnight-aligned ``hours`` bucket holding a timestamp."""
    return bucket_start(F.unix_seconds(_col(ts)), hours)
