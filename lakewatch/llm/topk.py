"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are compared as integers.  Candidates stand in blocks of similar
vectors, each with the largest and smallest value of every component.  From
these follows the best score that a query could reach in a block.  A query goes
through the blocks in the order of that bound and stops when the next bound is
below its k-th score, so the result is that of a full comparison.

Query sets and candidate sets meet in tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed, slices

#: Candidates in a block; queries and candidates that meet in one task, about.
BLOCK, QUERY_SET, CANDIDATE_SET = 256, 1_000, 20_000
_ABSENT = np.iinfo(np.int64).min


def _quantizer(scale: int):
    schema = pa.schema([("vec_id", pa.int64()), ("size", pa.int32()), ("cells", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "vector"):
            ids, sizes, cells = [], [], []
            for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                if key is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False)
                if np.isfinite(values).all():
                    ids.append(key)
                    sizes.append(len(values))
                    cells.append(np.floor(values * scale).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(cells, pa.binary())], schema=schema)

    return run


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), "<i8").reshape(len(ids), -1)
    return ids, cells


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, cells: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best candidates; absent places hold the smallest integer."""
    lead = np.abs(cells).argmax(1) if cells.shape[1] else np.zeros(len(ids), int)
    sign = cells[np.arange(len(ids)), lead] > 0 if cells.shape[1] else lead
    order = np.lexsort((ids, sign, lead))
    ids, cells = ids[order], cells[order]
    # Products of floats are exact below 2**53, and much faster.
    largest = float(np.abs(cells).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(cells.shape[1], 1)
    if largest < 2**53:
        queries, cells = queries.astype(np.float64), cells.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(cells, starts), np.minimum.reduceat(cells, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    ranked = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), _ABSENT)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for place in range(len(starts)):
        block = ranked[active, place]
        open_ = (scores[active, -1] == _ABSENT) | (bounds[active, block] >= scores[active, -1])
        active, block = active[open_], block[open_]
        if not active.size:
            break
        for b in np.unique(block):
            rows = active[block == b]
            part = slice(starts[b], starts[b] + BLOCK)
            new = (queries[rows] @ cells[part].T).astype(np.int64)
            new[query_ids[rows][:, None] == ids[part][None, :]] = _ABSENT
            both = np.hstack([scores[rows], new])
            keys = np.hstack([found[rows], np.broadcast_to(ids[part], new.shape)])
            top = np.lexsort((keys, ~both), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(both, top, 1)
            found[rows] = np.take_along_axis(keys, top, 1)
    return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
          vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and an array of numbers; each component ``x``
    counts as ``floor(scale * x)``.  ``is_query`` selects the queries; every row
    but the query's own is a candidate.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``; fewer rows where
    there are fewer candidates.

    NULL vectors and ids, and vectors with NULL or non-finite components, take
    no part.  Only vectors of equal length are compared.  Of rows that repeat a
    ``vec_id`` one counts, that with the smallest vector.
    """
    raw = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col(vector).cast("array<double>").alias("vector"))
    known = fixed(raw.mapInArrow(_quantizer(scale), "vec_id long, size int, cells binary")
                  .groupBy("vec_id").agg(F.min(F.struct("size", "cells")).alias("v")).select("vec_id", "v.*"))
    asked = known.where(is_query)
    query_sets = max(1, math.ceil(asked.count() / QUERY_SET))
    candidate_sets = max(1, math.ceil(known.count() / CANDIDATE_SET))

    def dealt(rows: DataFrame, own_sets: int, other_sets: int, own: str, other: str) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_sets)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_sets - 1).cast("long"))).alias(other))

    keys = ("size", "query_set", "candidate_set")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        query_ids, queries = _matrix(left)
        scores, found = best_in_blocks(query_ids, queries, *_matrix(right), k)
        real = scores.ravel() != _ABSENT
        return pa.table({"query_id": np.repeat(query_ids, k)[real], "vec_id": found.ravel()[real],
                         "score": scores.ravel()[real]})

    best = (dealt(asked, query_sets, candidate_sets, "query_set", "candidate_set").groupBy(*keys)
            .cogroup(dealt(known, candidate_sets, query_sets, "candidate_set", "query_set").groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
