"""Allow or block urls by rules and by what is known of their hosts.

Labelled outcomes of pages are few for most hosts.  A host's share of bad pages is
therefore drawn towards that of its registered domain, that towards its suffix's,
and that towards the share of all pages, each by a beta prior whose weight is
estimated from how much the members of a level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import written

# A host is blocked if its share of bad pages is above this with the confidence
# that so many standard deviations give.
MAX_BAD, DEVIATIONS = 0.5, 1.645
# Bounds of a prior's weight, in pages.
WEIGHTS = (2.0, 200.0)


def host(url: Column) -> Column:
    """From after the first :// to the next / ? or #, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, or NULL.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Returns a struct of ``rule`` (host and path) and ``verdict``.
    """
    fits = []
    for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _shrunk(level: DataFrame, above: str, means: DataFrame) -> DataFrame:
    """Add ``a`` and ``b``: the beta posterior of each member under its parent's.

    ``means`` has the ``mean`` of each parent.  Sums per parent are combined before
    the shuffle, so one with very many members is no burden.
    """
    n, bad, mean = F.col("n"), F.col("bad"), F.col("mean")
    sums = level.groupBy(above).agg(F.count("*").alias("members"), F.sum(n).alias("pages"), F.sum(n * n).alias("squares"), F.sum(bad).alias("all_bad"), F.sum(bad * bad / n).alias("bad_squares"))
    # Moments: members that differ more than chance alone explains need less of
    # their parent's mean.
    spread = F.col("bad_squares") - 2 * mean * F.col("all_bad") + mean * mean * F.col("pages")
    chance = mean * (1 - mean)
    between = (spread - (F.col("members") - 1) * chance) / F.greatest(F.col("pages") - F.col("squares") / F.col("pages"), F.lit(1e-9))
    weight = F.when(between > 0, chance / between - 1).otherwise(WEIGHTS[1])
    weight = F.least(F.greatest(weight, F.lit(WEIGHTS[0])), F.lit(WEIGHTS[1]))
    priors = sums.join(means, above).select(above, (weight * mean).alias("prior_bad"), (weight * (1 - mean)).alias("prior_good"))
    return level.join(priors, above).withColumns({"a": bad + F.col("prior_bad"), "b": n - bad + F.col("prior_good")}).drop("prior_bad", "prior_good")


def _with_parents(hosts: DataFrame) -> DataFrame:
    return hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})


def reputations(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior share of bad pages from rows of ``host`` and ``bad`` (0, 1).

    Rows with NULL in either column say nothing.  Returns a table for each of host,
    domain and suffix: the name, n, ``bad_share`` and ``bad_above``, the share it
    exceeds with the chosen confidence.  Hosts are aggregated before any shuffle, so
    one that holds most pages is no burden.
    """
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count("*").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    hosts = _with_parents(written(hosts, "host_outcomes"))
    total = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    share = F.col("a") / (F.col("a") + F.col("b"))
    everything = hosts.groupBy(F.lit("all").alias("root")).agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*total).withColumn("root", F.lit("all")), "root", everything)
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*total), "suffix", suffixes.select("suffix", share.alias("mean")))
    hosts = _shrunk(hosts, "domain", domains.select("domain", share.alias("mean")))
    above = F.greatest(F.lit(0.0), share - DEVIATIONS * F.sqrt(share * (1 - share) / (F.col("a") + F.col("b") + 1)))
    levels = {"host": hosts, "domain": domains, "suffix": suffixes}
    return {name: level.select(name, F.col("n").cast("long").alias("n"), share.alias("bad_share"), above.alias("bad_above")) for name, level in levels.items()}


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every page: its longest rule's, else its host's reputation's.

    Returns the id, host, path, ``rule`` and ``verdict`` (allow or block), with the
    ``bad_share`` that it was judged by.  A host without labelled pages is judged by
    its registered domain, or else by its suffix, and allowed if neither has any.
    NULL urls and urls without ``://``, whose host and path are empty, are allowed.
    """
    parts = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    known = _with_parents(parts.select("host").where("host <> ''").distinct())
    for name, level in reputations(outcomes).items():
        known = known.join(level.select(name, F.struct("bad_share", "bad_above").alias(f"of_{name}")), name, "left")
    known = known.select("host", F.coalesce("of_host", "of_domain", "of_suffix").alias("known")).select("host", "known.*")
    ruled = parts.join(known, "host", "left").withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_above") > MAX_BAD, "block").otherwise("allow")
    return ruled.select(F.col("id").alias(id_col), "host", "path", "ruled.rule", F.coalesce("ruled.verdict", own).alias("verdict"), "bad_share")
