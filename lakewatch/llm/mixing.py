"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted into cells of source, language and topic.  Raking scales
the cells' tokens until every margin has its target share.  The scales are the
probabilities with which documents are drawn, and the sample is the largest one
that meets the targets without repeating a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed

#: Without given targets, a margin's value with a smaller share of the tokens is raked
#: with the other small ones, so such a margin has at most 1 / SMALL_SHARE + 1 values.
SMALL_SHARE = 0.001
#: Targets are shares to this power: below 1, large values give way to small ones.
TEMPERING = 0.7
REST = "(other)"
TOPICS = 8
#: How far a margin's share may stay from its target.
TOLERANCE = 0.002
MARGINS = ("source", "lang", "topic")
#: A token is about so many bytes of text; only the proportions matter here.
BYTES_PER_TOKEN = 4


def tempered(shares: Mapping[str, float], power: float = TEMPERING) -> dict[str, float]:
    """Target shares between the given ones and equal ones."""
    raised = {k: v ** power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(tokens: np.ndarray, codes: Sequence[np.ndarray], goals: Sequence[np.ndarray],
         rounds: int = 300) -> tuple[np.ndarray, float]:
    """Sampling rates of the cells that bring every margin to its goal.

    ``codes[m][i]`` is the value of margin ``m`` in cell ``i`` and ``goals[m]`` has
    the tokens wanted of each value.  Rates are at most 1.  Also returns the
    largest remaining error as a share of its goal's margin total.
    """
    rates, worst = np.ones(len(tokens)), 0.0
    for _ in range(rounds):
        worst = 0.0
        for code, goal in zip(codes, goals, strict=True):
            sums = np.bincount(code, tokens * rates, len(goal))
            worst = max(worst, float(np.abs(sums - goal).max(initial=0) / max(goal.sum(), 1e-300)))
            scale = np.divide(goal, sums, out=np.ones(len(goal)), where=sums > 0)
            rates = np.minimum(rates * scale[code], 1)
        if worst < 1e-9:
            break
    return rates, worst


def largest_mix(tokens: np.ndarray, codes: Sequence[np.ndarray], shares: Sequence[np.ndarray]) -> np.ndarray:
    """Rates of the largest sample whose margins are within ``TOLERANCE`` of ``shares``."""
    low, high = 0.0, 1.0
    best = None
    for _ in range(12):
        size = high if best is None and low == 0.0 and high == 1.0 else (low + high) / 2
        rates, worst = rake(tokens, codes, [share * size * tokens.sum() for share in shares])
        if worst <= TOLERANCE:
            best, low = rates, size
            if size == 1.0:
                break
        else:
            high = size if size < 1.0 else 1.0 - 1e-9
    return rates if best is None else best


def topic_of(text: Column, topics: int = TOPICS) -> Column:
    """An unsupervised topic: on which side of random hyperplanes the words lie.

    Every word votes with a fixed random sign on each of a few axes; the signs of
    the sums name the topic, so texts with similar words share it.
    """
    bits = max(1, (topics - 1).bit_length())

    @F.arrow_udf("string")
    def side(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            words = set((value.as_py() or "").encode("utf-8", "surrogatepass").lower().split())
            if not words:
                out.append("none")
                continue
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint8).reshape(-1, 8)
            votes = (hashes[:, :bits].astype(np.int64) & 1).sum(0) * 2 - len(words)
            out.append("topic-" + "".join("1" if v > 0 else "0" for v in votes))
        return pa.array(out, pa.string())

    return side(text.cast("string"))


def _shares(units: DataFrame, margin: str) -> dict[str, float]:
    """Token shares of a margin's values; small ones are summed as ``REST``."""
    sums = units.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0]
    if not total:
        return {}
    large = sums.where(F.col("tokens") >= SMALL_SHARE * total).collect()
    shares = {row[margin]: row["tokens"] / total for row in large}
    if (rest := 1 - sum(shares.values())) > 1e-12:
        shares[REST] = shares.get(REST, 0.0) + rest
    return shares


def _cell_value(margin: str, named: Iterable[str]) -> Column:
    return F.when(F.col(margin).isin(*sorted(named)), F.col(margin)).otherwise(F.lit(REST))


def _units(docs: DataFrame) -> DataFrame:
    """Every row as ``row`` with its margins and estimated tokens."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), value("source"), value("lang"),
                       topic_of(text).alias("topic"), F.ceil(F.octet_length(text) / BYTES_PER_TOKEN).alias("tokens"))


def _rated(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None, seed: int) -> DataFrame:
    """``_units`` with ``rate`` and ``sampled``."""
    units = _units(docs)
    counted = fixed(units.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    wanted_shares = {m: dict((targets or {}).get(m) or tempered(_shares(counted, m))) for m in MARGINS}
    named = {m: [v for v in wanted_shares[m] if v != REST] for m in MARGINS}
    cells = (counted.groupBy(*(_cell_value(m, named[m]).alias(m) for m in MARGINS))
             .agg(F.sum("tokens").alias("tokens")).where("tokens > 0").collect())
    codes, goals = [], []
    for m in MARGINS:
        present = sorted({row[m] for row in cells})
        goal = wanted_shares[m]
        goal.setdefault(REST, max(0.0, 1 - sum(goal.values())))
        wanted = np.array([goal.get(v, 0.0) for v in present])
        goals.append(wanted / max(wanted.sum(), 1e-300))
        codes.append(np.array([present.index(row[m]) for row in cells], int))
    tokens = np.array([float(row["tokens"]) for row in cells])
    rates = largest_mix(tokens, codes, goals)
    table = docs.sparkSession.createDataFrame(
        [(row["source"], row["lang"], row["topic"], float(rate)) for row, rate in zip(cells, rates, strict=True)],
        "cell_source string, cell_lang string, cell_topic string, rate double")
    same = [_cell_value(m, named[m]) == F.col(f"cell_{m}") for m in MARGINS]
    # The cells' number is bounded by SMALL_SHARE and the targets, whatever the corpus holds.
    rated = units.join(F.broadcast(table), same, "left").fillna(1.0, ["rate"])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return rated.withColumn("sampled", draw < F.col("rate"))


def mixing_plan(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                seed: int = 0) -> DataFrame:
    """Sampling rate and draw of every document.

    ``targets`` gives wanted token shares by margin (``source``, ``lang``,
    ``topic``); a margin without them gets its tempered observed shares.  Every
    value with a target is raked by itself, however small; values without one
    share what the margin's targets leave of 1.  One
    row per input row: ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``
    (estimated), ``rate``, ``sampled``.

    The draw depends on the id alone, so repeated rows share their fate and a
    second run gives the same sample.  NULL sources and languages form a value
    of their own.  Texts without bytes carry no tokens and follow their cell;
    where the whole cell has none the rate is 1.
    """
    return _rated(docs, targets, seed).select("doc_id", *MARGINS, "tokens", "rate", "sampled")


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
          seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns; see ``mixing_plan``."""
    return _rated(docs, targets, seed).where("sampled").select("row.*")
