"""URL filter with the reputation of hosts.

Page outcomes are counted per host.  A suffix's rate of bad pages is shrunk
towards that of all pages, a registered domain's towards its suffix's and a
host's towards its domain's, each by a beta-binomial prior, and a host is
blocked when even the lower bound of its posterior rate is high.  Explicit
rules come before reputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.text import stored

#: Second-level labels under which country registries sell names, where no list of suffixes is given.
REGISTRY_LABELS = "ac|co|com|edu|gov|net|org"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_levels(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Adds ``domain``, the registered name, and ``suffix``, under which its registry sells names.

    ``hosts`` has one row per ``host``.  ``suffixes`` lists them in its column
    ``suffix``, such as ``co.uk`` or ``github.io``; the longest that a host ends
    with counts, and its last label if none does.  User names, ports and a final
    dot don't matter.  A host that is a suffix is its own domain; so is an IP
    address, and all addresses share the suffix ``ip``.
    """
    name = F.regexp_replace("host", r"\A.*@|\.?(:[0-9]*)?\z", "")
    labels = F.split(name, r"\.")
    named = hosts.withColumn("_name", name)
    if suffixes is None:
        found = named.withColumn("suffix", F.regexp_extract("_name", rf"((?:(?<=\.)(?:{REGISTRY_LABELS})\.[a-z][a-z]|[^.]*))\z", 1))
    else:
        tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
        known = (hosts.select("host", F.explode(tails).alias("suffix")).join(suffixes.select("suffix").distinct(), "suffix")
                      .groupBy("host").agg(F.max_by("suffix", F.length("suffix")).alias("suffix")))
        found = (named.join(known, "host", "left")
                      .withColumn("suffix", F.coalesce("suffix", F.substring_index("_name", ".", -1))))
    address = F.col("_name").rlike(r"\A([0-9]+(\.[0-9]+){3}|\[.*\])\z")
    above = F.expr("left(_name, greatest(length(_name) - length(suffix) - 1, 0))")
    domain = F.when(address | (above == ""), F.col("_name")).otherwise(F.concat_ws(".", F.substring_index(above, ".", -1), "suffix"))
    return found.withColumn("domain", domain).withColumn("suffix", F.when(address, "ip").otherwise(F.col("suffix"))).drop("_name")


def _strength(groups: DataFrame) -> float:
    """Size of the beta prior for groups of ``n, bad`` around their ``prior``, by the method of moments."""
    p = F.col("prior")
    chance, spread, n, squares = groups.where("n > 0").agg(
        F.sum(F.col("n") * p * (1 - p)), F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - p, 2)), F.sum("n"),
        F.count(F.lit(1))).first()
    if not n or not chance or n <= squares:
        return 10.0
    mean_chance = chance / n
    between = (spread - squares * mean_chance) / (n - squares)
    return min(max(mean_chance / between - 1, 1.0), 1e4) if between > 0 else 1e4


def reputation(outcomes: DataFrame, z: float = 1.64, suffixes: DataFrame | None = None) -> DataFrame:
    """``host, n, bad, bad_rate, least_rate`` from rows of ``host, bad`` (a null ``bad`` is an unlabelled page).

    ``suffixes`` is as in ``with_levels``.
    ``bad_rate`` is the posterior mean and ``least_rate`` its lower bound, ``z``
    standard deviations below.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    level = stored(with_levels(counts, suffixes), "hosts")
    n, bad = level.agg(F.sum("n"), F.sum("bad")).first()
    hosts = level.withColumn("prior", F.lit((bad or 0) / n if n else 0.0))
    for key in ("suffix", "domain", "host"):
        groups = hosts.groupBy(key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("prior").alias("prior"))
        strength = _strength(groups)
        a, total = F.col("bad") + F.col("prior") * strength, F.col("n") + strength
        rate = a / total
        groups = groups.select(key, rate.alias("rate"), F.sqrt(rate * (1 - rate) / (total + 1)).alias("deviation"))
        hosts = hosts.join(groups, key).withColumn("prior", F.col("rate")).withColumn("least", F.col("rate") - z * F.col("deviation")).drop("rate", "deviation")
    return hosts.select("host", "n", "bad", F.col("prior").alias("bad_rate"), F.greatest("least", F.lit(0.0)).alias("least_rate"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = (), limit: float = 0.5,
          suffixes: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_rate`` for every row of ``page_id, url``.

    ``outcomes`` has ``host, bad``.  Where no rule fits, a page is blocked if its
    host's ``least_rate`` is over ``limit``; hosts without outcomes are allowed.
    ``suffixes`` is as in ``with_levels``.  A null url, or one without ``://``, has an empty host and path and is
    allowed.
    """
    page = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = reputation(outcomes, suffixes=suffixes).where("host != ''").select("host", "bad_rate", "least_rate")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("least_rate") > limit, "block").otherwise("allow")
    return (page.join(hosts, "host", "left").withColumn("found", found)
                .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", by_host).alias("verdict"), "bad_rate"))
