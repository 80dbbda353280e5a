"""Wide integer amounts held as text, and their scaling to token units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-unit amounts accepted as exact integers: 1 to 38 ASCII digits, nothing else.
UINT_PATTERN = r"^[0-9]{1,38}\z"
# A quote result: 0x followed by 1 to 30 hex digits (at most 120 bits).
HEX_RESULT_PATTERN = r"^0x[0-9a-fA-F]{1,30}\z"

_HEX_HALF = 15  # 15 hex digits = 60 bits, so each half fits a signed 64-bit integer
_HALF_BASE = 16 ** _HEX_HALF


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uint_text(c: Column | str) -> Column:
    """Integer text as ``decimal(38,0)``; NULL unless it is 1-38 plain digits."""
    c = _col(c)
    return F.when(c.rlike(UINT_PATTERN), c.cast("decimal(38,0)"))


def scale_amount(raw: Column, decimals: Column) -> Column:
    """Base units to token units: ``raw / 10^decimals`` in double precision."""
    return raw.cast("double") / F.pow(F.lit(10.0), decimals.cast("double"))


def rebase_amount(raw: Column, decimals: Column, to: int = 18) -> Column:
    """Restate a base-unit amount at ``to`` decimals: ``raw * 10^(to - decimals)`` in double precision."""
    return raw.cast("double") * F.pow(F.lit(10.0), F.lit(float(to)) - decimals.cast("double"))


def hex_uint(c: Column | str) -> Column:
    """``0x``-prefixed hex of up to 30 digits as ``decimal(38,0)``; NULL otherwise.

    ``conv`` overflows past 64 bits, so the digits are left-padded to 30 and
    converted as two 15-digit halves combined in decimal arithmetic.
    """
    c = _col(c)
    digits = F.lpad(F.substring(c, 3, 64), 2 * _HEX_HALF, "0")
    hi = F.conv(F.substring(digits, 1, _HEX_HALF), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(digits, _HEX_HALF + 1, _HEX_HALF), 16, 10).cast("decimal(38,0)")
    value = hi * F.lit(_HALF_BASE).cast("decimal(38,0)") + lo
    return F.when(c.rlike(HEX_RESULT_PATTERN), value.cast("decimal(38,0)"))
