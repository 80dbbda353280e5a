"""Labelling rules for transfers, tokens and flows, as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token symbols valued through another group's price: xETH trades as WETH.
DEFAULT_PRICE_PROXIES: Mapping[str, str] = {"xeth": "WETH"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def caller_type(caller: Column | str, tx_origin: Column | str) -> Column:
    """``Contract`` when the caller differs from the transaction origin ignoring case, else ``EOA``."""
    return F.when(F.lower(_col(caller)) != F.lower(_col(tx_origin)), F.lit("Contract")).otherwise(F.lit("EOA"))


def asset_group(symbol: Column | str) -> Column:
    """ETH becomes WETH; otherwise a leading lower-case ``next`` is dropped (NEXT stays NEXT)."""
    s = _col(symbol)
    return F.when(s == "ETH", F.lit("WETH")).otherwise(F.regexp_replace(s, "^next", ""))


def price_group(symbol: Column | str, proxies: Mapping[str, str] = DEFAULT_PRICE_PROXIES) -> Column:
    """The asset group, then pegged tokens mapped (case ignored) to the group whose price they use."""
    g = asset_group(symbol)
    expr = g
    for src, dst in proxies.items():
        expr = F.when(F.lower(g) == src.lower(), F.lit(dst)).otherwise(expr)
    return expr


def signed_amount(event: Column | str, amount: Column | str) -> Column:
    """Liquidity movement: exactly ``Add`` is positive, anything else (NULL included) negative."""
    a = _col(amount)
    return F.when(_col(event) == "Add", a).otherwise(-a)


def percent_netted(inflow: Column, outflow: Column) -> Column:
    """Share of volume that cancels out: ``100 - 100 * |in - out| / (in + out)``; NULL at zero total."""
    return F.lit(100.0) - F.lit(100.0) * F.abs(F.try_divide(inflow - outflow, inflow + outflow))


def first_router(routers: Column | str) -> Column:
    """First router of a list held as a JSON array (``["a","b"]``) or in ``{a,b}`` form."""
    r = F.trim(_col(routers))
    from_array = F.get(F.from_json(r, "array<string>"), 0)
    braces = F.split(F.regexp_replace(r, r"^\{|\}$", ""), ",")
    from_braces = F.nullif(F.trim(F.regexp_replace(F.get(braces, 0), '"', "")), F.lit(""))
    return (
        F.when(r.startswith("["), from_array)
        .when(r.startswith("{"), from_braces)
    )


def router_text(routers: Column | str) -> Column:
    """The router list as plain text: brackets, braces and double quotes removed."""
    return F.regexp_replace(_col(routers), r'[\[\]{}"]', "")
