"""Judge urls by allow and block rules, and else by the reputation of their host.

The outcomes of a host's pages say little when there are few. Empirical Bayes
shrinks them: the bad share of a host has a beta prior centred on its registered
domain's, that one's on its suffix's, and that one's on the share of all pages.
How strongly each level pulls is estimated from how much the groups differ
beyond chance. A host is blocked only if even a low estimate of its bad share is
above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "org.uk")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or a known suffix of two. An IP address is its own."""
    two = F.substring_index(host, ".", -2)
    return F.when(host.rlike(r"^[0-9.]+(:[0-9]+)?$"), host).when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, suffix: Column) -> Column:
    """The registered domain: the suffix and one label more, if the host has one."""
    labels = F.size(F.split(suffix, r"\.")) + 1
    return F.when(host == suffix, host).otherwise(F.array_join(F.slice(F.split(host, r"\."), -F.least(labels, F.size(F.split(host, r"\."))), labels), "."))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for name, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, start = pattern.split("/", 1)
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, name).otherwise(verdict)
    return rule, verdict


def page_outcomes(pages: DataFrame, most_symbols: float = 0.1, min_words: int = 20) -> DataFrame:
    """``url`` and ``bad`` of every page: 1 if its visible text is nearly empty or full of symbols."""
    hidden = r"(?is)<(script|style|nav|title)\b.*?</\1>|<[^>]*>|&[a-z#0-9]+;"
    text = F.regexp_replace(F.coalesce("html", F.lit("")), F.lit(hidden), F.lit(" "))
    words, symbols = F.regexp_count(text, F.lit(r"\S+")), F.regexp_count(text, F.lit(r"[#*$%&|<>]+"))
    return pages.select("url", ((words < min_words) | (symbols > most_symbols * words)).cast("int").alias("bad"))


def _pull(groups: DataFrame, size: str, bad: str, mean: float) -> float:
    """How many pages the prior of a level is worth, from how its groups differ (method of moments)."""
    share = F.col(bad) / F.col(size)
    spread = F.sum(F.col(size) * (share - mean) ** 2)
    found = groups.agg(spread.alias("s"), F.sum(size).alias("n"), F.sum(F.col(size) * F.col(size)).alias("q"), F.count(F.lit(1)).alias("k")).first()
    variance = mean * (1 - mean)
    if not found["n"] or found["k"] < 2 or not variance:
        return 1e6
    typical = (found["n"] - found["q"] / found["n"]) / (found["k"] - 1)
    if typical <= 1:
        return 1e6
    alike = (found["s"] / (found["k"] - 1) / variance - 1) / (typical - 1)
    return min(1e6, max(1.0, 1 / alike - 1)) if alike > 0 else 1e6


def host_reputation(outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """For each host the mean of its bad share and the lower bound, from rows of ``url`` and ``bad`` (0 or 1).

    ``certainty`` is the number of standard deviations between the two.
    """
    host = host_of(F.col("url"))
    hosts = outcomes.where("bad is not null").groupBy(host.alias("host")).agg(F.count("bad").alias("n_host"), F.sum("bad").alias("b_host"))
    hosts = stored(hosts, "host_outcomes")  # one row per host, read at every level
    hosts = hosts.withColumn("suffix", suffix_of(F.col("host"))).withColumn("domain", domain_of(F.col("host"), F.col("suffix")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n_host").alias("n_domain"), F.sum("b_host").alias("b_domain"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n_domain").alias("n_suffix"), F.sum("b_domain").alias("b_suffix"))
    total = suffixes.agg(F.sum("n_suffix").alias("n"), F.sum("b_suffix").alias("b")).first()
    mean = total["b"] / total["n"] if total["n"] else 0.0
    chain = hosts.join(domains, ["domain", "suffix"]).join(suffixes, "suffix")
    expected = F.lit(mean)
    for level, below, groups in (("suffix", "domain", suffixes), ("domain", "host", domains), ("host", None, hosts)):
        pull = _pull(groups, f"n_{level}", f"b_{level}", mean)
        # A prior leaves out the pages that the next level counts itself.
        pages, bad = (F.col(f"{x}_{level}") - (F.col(f"{x}_{below}") if below else 0) for x in "nb")
        weight = pages + pull
        chain = chain.withColumn(f"p_{level}", (bad + pull * expected) / weight)
        expected = F.col(f"p_{level}")
    deviation = F.sqrt(expected * (1 - expected) / (weight + 1))
    return chain.select("host", F.col("n_host").alias("pages"), expected.alias("bad_share"), F.greatest(expected - certainty * deviation, F.lit(0.0)).alias("at_least"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], limit: float = 0.25) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` ("allow" or
    "block"), ``bad_share`` and ``at_least``. A rule decides where one fits;
    otherwise a host is blocked if its bad share is at least ``limit`` by the
    lower bound. A host without outcomes is allowed. Null urls have an empty host.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    known = host_reputation(outcomes)
    by_host = F.when(F.coalesce("at_least", F.lit(0.0)) > limit, "block").otherwise("allow")
    return rows.join(known, "host", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_share", "at_least")
