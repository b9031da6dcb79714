"""URL filter by host reputation with empirical-Bayes shrinkage.

Labelled pages say how often a host's pages are bad.  Few hosts have many
labelled pages, so a host's rate is shrunk towards its registered domain's,
that one's towards its suffix's, and the suffix's towards the rate of all
pages.  Each level's prior is a beta distribution whose weight is estimated
from the spread of the rates below it.  A host is blocked when the posterior
leaves little doubt that its bad rate is above the tolerated one.  Editorial
rules go before the reputation.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bad-page rate that is tolerated, and the certainty needed to block a host.
TOLERATED_RATE = 0.2
CERTAINTY = 0.95
#: Weight of a prior, in pages, is kept between these.
WEIGHT_BOUNDS = (1.0, 1_000.0)


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, all its subdomains and the paths below ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return f"{self.host}{self.path}"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def public_suffix(host: Column) -> Column:
    """The last label of a host."""
    return F.substring_index(host, ".", -1)


def junk_page(html: Column, runs: int = 10) -> Column:
    """Whether a page's source holds ``runs`` or more words that end in runs of symbols."""
    return F.regexp_count(html, F.lit(r"[*$%&#]{3}(?![*$%&#])")) >= runs


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def beta_tail(a: np.ndarray, b: np.ndarray, x: float) -> np.ndarray:
    """P(rate > x) for beta(a, b) rates, by the continued fraction."""
    from math import lgamma, log

    swap = x > (a + 1) / (a + b + 2)
    p, q, at = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    front = np.exp(np.array([lgamma(i + j) - lgamma(i) - lgamma(j) + i * log(z) + j * log(1 - z)
                             for i, j, z in zip(p, q, at, strict=True)])) / p
    tiny = 1e-300
    c, d = np.ones_like(p), 1 - (p + q) * at / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    value = d.copy()
    for m in range(1, 400):
        for term in (m * (q - m) * at / ((p + 2 * m - 1) * (p + 2 * m)),
                     -(p + m) * (p + q + m) * at / ((p + 2 * m) * (p + 2 * m + 1))):
            d = 1 + term * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + term / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            value *= c * d
    below = np.clip(front * value, 0, 1)
    return np.where(swap, below, 1 - below)


def _shrunk(units: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """``units`` (key, parent, n, bad) with the posterior ``rate`` and ``weight``.

    The prior's weight below one parent is estimated by moments: the less the
    rates differ beyond chance, the more a unit is drawn to its parent.
    """
    joined = units.join(parents.select(F.col(parent), F.col("rate").alias("prior")), parent)
    spread = joined.groupBy(parent).agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("between"),
        F.count(F.lit(1)).alias("units"), F.sum("n").alias("pages"))
    low, high = WEIGHT_BOUNDS
    chance = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-9))
    extra = (F.col("between") - F.col("units") * chance) / F.greatest(F.col("pages") - F.col("units"), F.lit(1))
    weight = F.when(extra > 0, F.least(F.greatest(chance / extra - 1, F.lit(low)), F.lit(high))).otherwise(F.lit(high))
    return (joined.join(spread, parent).withColumn("weight", weight)
            .withColumn("rate", (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight")))
            .select(key, parent, "n", "bad", "prior", "weight", "rate"))


def host_reputation(outcomes: DataFrame, tolerated_rate: float = TOLERATED_RATE) -> DataFrame:
    """Posterior of every host with labelled pages.

    ``outcomes`` has ``host`` and a boolean ``bad``; rows with a NULL or empty
    host or a NULL outcome are left out.  One row per host: ``host``,
    ``n_labelled``, ``n_bad``, ``rate`` (posterior mean) and ``doubt`` (posterior
    probability that the rate is above ``tolerated_rate``).
    """
    hosts = (outcomes.where("host != '' and bad is not null").groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
             .withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host")),
                           "world": F.lit(0)}))
    total = lambda by, *above: hosts.groupBy(by, *above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    world = total("world").withColumn("rate", (F.col("bad") + 0.5) / (F.col("n") + 1))
    suffixes = _shrunk(total("suffix", "world"), world, "suffix", "world")
    domains = _shrunk(total("domain", "suffix"), suffixes, "domain", "suffix")
    posterior = _shrunk(hosts.select("host", "domain", "n", "bad"), domains, "host", "domain")

    @F.arrow_udf("double")
    def tail(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(beta_tail(a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False), tolerated_rate))

    prior_bad = F.greatest(F.col("weight") * F.col("prior"), F.lit(1e-6))
    prior_good = F.greatest(F.col("weight") * (1 - F.col("prior")), F.lit(1e-6))
    return posterior.select("host", F.col("n").alias("n_labelled"), F.col("bad").alias("n_bad"), "rate",
                            tail(F.col("bad") + prior_bad, F.col("n") - F.col("bad") + prior_good).alias("doubt"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Iterable[Rule],
               certainty: float = CERTAINTY) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``doubt``.

    A fitting rule decides, the longest first.  Otherwise the page is blocked
    when its host's ``doubt`` reaches ``certainty``.  Hosts without labelled
    pages are allowed.  A NULL url or one without ``://`` has an empty host and
    path.  Repeated rows stay; other columns are ignored.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parts.join(reputation.select("host", "doubt"), "host", "left")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("doubt") >= certainty, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", found["rule"].alias("rule"),
                         F.coalesce(found["verdict"], by_host).alias("verdict"), "doubt")
