"""URL filtering by host reputation, with explicit rules on top.

Labelled page outcomes are counted per host.  A host with few pages says little, so
its rate of bad pages is shrunk towards its registered domain's, that one towards its
suffix's, and that one towards the overall rate: each level's posterior mean is the
beta prior of the level below, and the strength of the prior is estimated from how
much the groups of a level differ beyond chance.  A host is blocked once even the
lower posterior bound of its bad rate is above what is tolerated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import stored

#: (verdict, host and path prefix); a rule covers its host and all subdomains.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

#: Labels that registries put before a country's own, as in co.uk: together they are one suffix.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "nom", "or", "org", "sch")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null and for text without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered: ``a.b.co.uk`` gives ``b.co.uk``.

    Ports and a dot at the end don't count.  An IP address is a domain of its own.
    """
    name = F.regexp_replace(host, r"\.?(:\d*)?$", "")
    address = name.rlike(r"^(\d+\.){3}\d+$|^\[")
    registry = name.rlike(rf"(^|\.)({'|'.join(SECOND_LEVEL)})\.[a-z][a-z]$")
    return F.when(address, name).when(registry, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def domain_suffix(domain: Column) -> Column:
    """What follows the first label of a registered domain; IP addresses share an empty one."""
    return F.when(domain.rlike(r"^(\d+\.){3}\d+$|^\["), "").otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def page_outcome(html: Column) -> Column:
    """1 for a page of junk, 0 for prose, null for an empty page.

    Junk is text in which over a tenth of the words end in runs of symbols or stand
    between table bars.
    """
    text = F.regexp_replace(html, r"<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    junk = F.regexp_count(text, F.lit(r"[%#*$!|]{2,}(?=\s|$)|\s\|\s|(&amp;){2,}"))
    return F.when(words > 0, (junk * 10 > words).cast("int"))


def _strength(groups: DataFrame) -> float:
    """Prior weight, in pages, that explains how groups of ``n`` pages differ from the rate ``prior``.

    With within-group correlation r, the squared deviation of a group's bad pages
    over n is p(1-p)(1 + (n-1)r) on average; the weight is 1/r - 1.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    seen, expected, room = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n")),
        F.sum(spread),
        F.sum(spread * (F.col("n") - 1)),
    ).first()
    r = (seen - expected) / room if room else 0.0
    return 1 / min(max(r, 1e-3), 0.99) - 1


def _posterior(groups: DataFrame) -> DataFrame:
    """Add ``weight`` (pages plus prior weight) and ``rate`` (posterior mean of the bad share)."""
    m = F.lit(_strength(groups))
    return groups.withColumn("weight", F.col("n") + m).withColumn(
        "rate", (F.col("bad") + m * F.col("prior")) / (F.col("n") + m)
    )


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """(host, n, bad, rate, lower_bound) from ``outcomes`` (host, outcome 0/1 or null).

    Unlabelled pages don't count, but their hosts get what their domain's pages say.
    A host without a dot is its own domain and suffix.
    """
    counted = outcomes.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("outcome").alias("n"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("bad")
    )
    domains_known = counted.withColumn("domain", registered_domain(F.col("host")))
    hosts = stored(domains_known.withColumn("suffix", domain_suffix(F.col("domain"))), "hosts")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((n or 0) + 1)

    def level(key: str) -> DataFrame:
        return hosts.groupBy(key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes = _posterior(level("suffix").withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(
        suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"
    )
    judged = hosts.join(_posterior(domains).select("domain", F.col("rate").alias("prior")), "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return _posterior(judged).select("host", "n", "bad", "rate", (F.col("rate") - z * deviation).alias("lower_bound"))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
    return on_host & F.col("path").startswith(slash + path)


def judge_urls(
    pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_bad: float = 0.25,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict, bad_bound) for every row of ``pages``.

    The longest rule that fits decides.  Elsewhere a host is blocked if the lower
    bound of its bad rate exceeds ``max_bad``; hosts missing in ``reputation`` are allowed.
    A null or malformed URL has an empty host and path and is judged by reputation
    like any other.  Repeated rows are kept.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    fitting = [F.when(_fits(text), F.struct(F.lit(text).alias("rule"), F.lit(v).alias("verdict"))) for v, text in ranked]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    # Reputations come from a stored table of one row per host: Spark broadcasts it where it is small
    # and splits the pages of a hot host where it is not.
    known = stored(reputation.select(F.col("host").alias("known_host"), F.col("lower_bound").alias("bad_bound")), "reputation")
    return (
        pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        .join(known, F.col("host") == F.col("known_host"), "left")
        .withColumn("own", reduce(lambda a, b: F.coalesce(a, b), [*fitting, none]))
        .select(
            "id", "host", "path", "own.rule",
            F.coalesce("own.verdict", F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")).alias("verdict"),
            "bad_bound",
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    outcomes = pages.select(url_host(F.col("url")).alias("host"), page_outcome(F.col("html")).alias("outcome"))
    return judge_urls(pages, host_reputation(outcomes)).withColumnRenamed("id", "page_id")
