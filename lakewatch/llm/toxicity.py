"""Toxicity categories by a classifier chain.

The categories are predicted one after another by linear models; each later
model also sees the probabilities of the earlier categories.  In training those
probabilities are out-of-fold predictions, so a later model learns how far an
earlier one can be trusted on texts it was not fitted on.  The terms of a fold's
model are chosen without that fold, too.

Spark selects the terms and scores all documents.  The models themselves are
small (a bounded number of labelled rows and terms) and are fitted with NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed, slices

#: Labelled documents the chain is fitted on at most; beyond it an even
#: selection by hashed id.  It bounds the training data, not what is judged.
TRAINING_ROWS = 6_000
#: Terms the models know for each category.
TERMS_PER_CATEGORY = 500
FOLDS = 3
#: Letters of a word's beginning that count as a term of their own, so that
#: unseen endings of a known stem are still recognised.
STEM_LETTERS = 4
#: Strength of the ridge penalty on the weights.
RIDGE = 3e-4

_WORD = re.compile(r"[^\W_]+")


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words of the whole text, and their stems."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {word[:STEM_LETTERS] + "*" for word in words}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Ridge-penalised logistic weights (the last one is the intercept)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    start = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        start = x.T @ (x @ start)
        start /= max(float(np.linalg.norm(start)), 1e-12)
    steepest = 0.25 * float(np.linalg.norm(x @ start)) ** 2 / len(x) + RIDGE
    penalty = np.full(x.shape[1], RIDGE, np.float32)
    penalty[-1] = 0
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slope = x.T @ (_sigmoid(x @ ahead) - y) / len(x) + penalty * ahead
        step = (ahead - slope / steepest).astype(np.float32)
        ahead = step + np.float32(k / (k + 3)) * (step - weights)
        weights = step
    return weights


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: its terms and one weight vector per category, in order."""

    categories: tuple[str, ...]
    index: dict[str, int]
    weights: tuple[np.ndarray, ...]
    #: The probability from which a text counts as of the category.
    cutoffs: tuple[float, ...]

    def probabilities(self, text: str | None) -> list[float]:
        """The probability of each category for one whole text."""
        at = [self.index[t] for t in terms(text) & self.index.keys()]
        out: list[float] = []
        for weights in self.weights:
            chained = weights[len(self.index):-1] @ np.array(out) if out else 0.0
            out.append(float(_sigmoid(weights[at].sum() + chained + weights[-1])))
        return out

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and a probability ``p_<category>`` for every row of ``docs``.

        NULL and empty texts are scored as texts without words.
        """
        names = [f"p_{c}" for c in self.categories]
        schema = pa.schema([("doc_id", pa.int64()), *((n, pa.float64()) for n in names)])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = np.array([self.probabilities(t.as_py()) for t in batch.column("text")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(column) for column in found.T)], schema=schema)

        chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        return chosen.mapInArrow(run, "doc_id long, " + ", ".join(f"`{n}` double" for n in names))

    def without(self, docs: DataFrame, category: str) -> DataFrame:
        """The rows of ``docs``, with all columns, that do not count as of ``category``."""
        place = self.categories.index(category)

        @F.arrow_udf("boolean")
        def rejected(texts: pa.Array) -> pa.Array:
            return pa.array([self.probabilities(t.as_py())[place] >= self.cutoffs[place] for t in texts], pa.bool_())

        return docs.where(~rejected(F.col("text").cast("string")))


def fewest_errors(probability: np.ndarray, y: np.ndarray) -> float:
    """The cutoff with the fewest errors, in the middle of its gap."""
    order = np.argsort(probability, kind="stable")
    p, y = probability[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    borders = np.concatenate([[0], p, [1]])
    gaps = borders[1:] - borders[:-1]
    errors = np.where(gaps > 0, errors, len(y) + 1)
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(gaps[best])]
    return float((borders[at] + borders[at + 1]) / 2)


def _telling_terms(sample: DataFrame, categories: Sequence[str], per_category: int) -> list[str]:
    """The terms whose document shares differ most between the labels."""
    listed = F.arrow_udf(lambda texts: pa.array([sorted(terms(t.as_py())) for t in texts], pa.list_(pa.string())),
                         "array<string>")
    counts = (sample.select(*categories, F.explode(listed("text")).alias("term")).groupBy("term")
              .agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 4"))
    total = sample.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    chosen: set[str] = set()
    for c in categories:
        share = (total[c] or 0) / max(total["n"], 1)
        surprise = F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
        best = counts.orderBy(surprise.desc(), "term").limit(per_category)
        chosen |= {row["term"] for row in best.select("term").collect()}
    return sorted(chosen)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
              training_rows: int = TRAINING_ROWS,
              terms_per_category: int = TERMS_PER_CATEGORY) -> ToxicityChain:
    """Fit the chain on labelled documents; cutoffs come from out-of-fold scores.

    ``labels`` has ``doc_id`` and a 0/1 column per category.  Rows with a NULL
    label or id are left out; of repeated ids the largest labels count.  Without
    labelled documents nothing is known: every probability is a half and no text
    counts as of a category.
    """
    known = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    chosen = (known.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = fixed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .dropDuplicates(["doc_id"]).repartition(24)
                   .withColumn("fold", F.pmod(F.hash(F.lit("fold"), "doc_id"), F.lit(FOLDS))))
    chosen_terms = [_telling_terms(part, categories, terms_per_category)
                    for part in (sample, *(sample.where(F.col("fold") != k) for k in range(FOLDS)))]
    place = {term: i for i, term in enumerate(sorted(set().union(*chosen_terms)))}
    positions = F.arrow_udf(
        lambda texts: pa.array([sorted(place[t] for t in terms(x.as_py()) & place.keys()) for x in texts],
                               pa.list_(pa.int32())), "array<int>")
    rows = sample.select("doc_id", "fold", *categories, positions("text").alias("at")).orderBy("doc_id").collect()
    if not rows:
        return ToxicityChain(tuple(categories), {}, tuple(np.zeros(i + 1, np.float32) for i in range(len(categories))),
                             (float("inf"),) * len(categories))
    seen = np.zeros((len(rows), len(place)), np.float32)
    for i, row in enumerate(rows):
        seen[i, row["at"]] = 1
    whole, *by_fold = [seen[:, [place[t] for t in names]] for names in chosen_terms]
    fold = np.array([row["fold"] for row in rows])
    earlier = np.zeros((len(rows), 0), np.float32)
    weights, cutoffs = [], []
    for c in categories:
        y = np.array([row[c] for row in rows], np.float32)
        weights.append(fit_linear(np.hstack([whole, earlier]), y))
        unseen = np.zeros((len(rows), 1), np.float32)
        for k, x in enumerate(by_fold):
            x, held = np.hstack([x, earlier]), fold == k
            if held.any() and not held.all():
                part = fit_linear(x[~held], y[~held])
                unseen[held, 0] = _sigmoid(x[held] @ part[:-1] + part[-1])
            elif held.any():
                unseen[:, 0] = y.mean()
        cutoffs.append(fewest_errors(unseen[:, 0], y))
        earlier = np.hstack([earlier, unseen])
    index = {term: i for i, term in enumerate(chosen_terms[0])}
    return ToxicityChain(tuple(categories), index, tuple(weights), tuple(cutoffs))
