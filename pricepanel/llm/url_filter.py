"""URL filtering by rules, and by an empirical-Bayes reputation of hosts where no rule fits.

Pages already seen have outcomes, good or bad. A host with few pages says little
about itself, so its rate of bad pages is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards the rate
of all pages, each through a beta prior whose strength the data give. A host is
blocked when even the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import spread_join, stored

#: (verdict, host and path): a rule holds for the host, its subdomains, and paths that start so.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or a text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or NULL. Rules are a short written policy."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        held = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits.append(F.when(held, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def _prior_strength(level: DataFrame) -> float:
    """How many pages a prior weighs, by the moments of the rates among one level's members; one row of sums reaches the driver."""
    s = level.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread")).first()
    if not s["n"] or s["k"] < 2:
        return 10.0
    rate = s["bad"] / s["n"]
    free = s["n"] - s["squares"] / s["n"]
    if not 0 < rate < 1 or free <= 0:
        return 10.0
    between = (s["spread"] - s["n"] * rate**2 - rate * (1 - rate) * (s["k"] - 1)) / (rate * (1 - rate) * (free - (s["k"] - 1))) if free > s["k"] - 1 else 0.0
    between = min(0.99, max(0.001, between))
    return (1 - between) / between


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per ``host`` of ``outcomes`` (``host``, ``bad`` 0 or 1): ``n``, ``bad``, the posterior ``rate`` and its ``lower`` bound.

    NULL outcomes count as no page, so a host with nothing else has its domain's
    rate. The registered domain is a host's last two labels, the suffix its last.
    """
    hosts = stored(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).select(
            "*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")
        )
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5

    def shrunk(level: DataFrame, prior: Column) -> Column:
        strength = F.lit(_prior_strength(level.where("n > 0")))
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    of_suffix = suffixes.select("suffix", shrunk(suffixes, F.lit(overall)).alias("suffix_rate"))
    with_suffix = domains.join(of_suffix, "suffix")
    of_domain = with_suffix.select("domain", shrunk(domains, F.col("suffix_rate")).alias("domain_rate"))
    weight = F.col("n") + F.lit(_prior_strength(hosts.where("n > 0")))
    rate = shrunk(hosts, F.col("domain_rate"))
    return spread_join(hosts, of_domain, ["domain"], "host").select("host", "n", "bad", rate.alias("rate"), F.greatest(F.lit(0.0), rate - z * F.sqrt(rate * (1 - rate) / (weight + 1))).alias("lower"))


def judged_urls(pages: DataFrame, bad: Column, most_bad: float = 0.2, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``bad`` is a page's outcome, 0, 1 or NULL if unknown. Where a rule fits, it
    decides; elsewhere a host is blocked if the lower bound of its rate of bad pages
    is over ``most_bad``. NULL URLs and those without ``://`` share the empty host.
    """
    host, path = url_parts(F.col("url"))
    reputation = host_reputation(pages.select(host.alias("host"), bad.cast("int").alias("bad")))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return spread_join(rows, reputation.select("host", "lower"), ["host"], F.struct("page_id", "path")).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict")
    )


def garbled(html: Column, most: int = 20) -> Column:
    """1 for a page with more than ``most`` words that end in runs of symbols, as broken encoders leave them; else 0."""
    return (F.regexp_count(html, F.lit(r"\w[%$#*&]{3}")) > most).cast("int")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page's URL, with garbled pages as bad outcomes."""
    return judged_urls(spark.read.parquet(f"{root}/pages.parquet"), garbled(F.col("html")))
