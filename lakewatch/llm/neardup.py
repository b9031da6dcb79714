"""Near-duplicate documents by SetSketch registers and exact verification.

A document is its set of distinct word shingles.  SetSketch registers are
exponentially spaced, truncated minima of the hashed set: register ``i`` holds
``floor(1 - log_b(min x_i))`` with ``x_i`` exponentially distributed, so the
register-wise maximum of two sketches is the sketch of the union, and two
sketches agree in a register about as often as the sets are similar.

The job runs in four steps:

1. one pass over the texts makes sketches and groups documents with equal sets;
2. documents that agree in a band of registers fall into one candidate group;
3. inside a group the registers give a likelihood estimate of the similarity,
   which rules out clearly different pairs, and the full sets decide the rest;
4. links and equal sets give the components.

Pairs never leave the task that compares them: each task returns one row per
document.  A pair at the similarity limit agrees in none of the 32 bands of
five registers with probability 3e-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.components import connected_components
from lakewatch.llm.tables import fixed, slices
from lakewatch.operators.sizing import broadcast_if_small

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: SetSketch parameters: base, rate and the largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: Shingles in a block of a large candidate group, about 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(20_260_101).integers(
    0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_M1, _M2, _S = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _S)) * _M2
    x = (x ^ (x >> _S)) * _M2
    return x ^ (x >> _S)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words is one shingle; a text without words is the empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=np.uint64)
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = hashes[:count] + np.uint64(width)
    for j in range(1, width):
        out = _mix(out * _M1 + hashes[j:count + j])
    return np.unique(_mix(out))


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers (unsigned 16-bit) of a non-empty hashed set."""
    top = np.zeros(REGISTERS, np.uint64)
    for start in range(0, len(hashes), 512):
        block = hashes[None, start:start + 512] * _MULTIPLIERS[:, None]
        np.maximum(top, block.max(axis=1), out=top)
    gap = (~top).astype(np.float64) + 0.5
    least = -np.log1p(-gap / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(least) / math.log(BASE)), 0, TOP).astype(np.uint16)


def _agreement(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE)


def likely_at_least(own: np.ndarray, others: np.ndarray, n: int, ns: np.ndarray,
                    similarity: float) -> np.ndarray:
    """Whether the maximum-likelihood similarity reaches ``similarity``.

    The registers of one sketch against many, with known set sizes.  The
    log-likelihood is concave in the similarity, so its estimate is at least
    ``similarity`` exactly where the slope there is not negative.
    """
    more = (own[None, :] > others).sum(1)
    less = (own[None, :] < others).sum(1)
    same = REGISTERS - more - less
    u, v = n / (n + ns), ns / (n + ns)
    ceiling = np.minimum(u / v, v / u)
    at, step = np.minimum(similarity, ceiling - 2e-6), 1e-6

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        p, q = _agreement(u - v * j), _agreement(v - u * j)
        tiny = 1e-12
        return (more * np.log(np.maximum(p, tiny)) + less * np.log(np.maximum(q, tiny))
                + same * np.log(np.maximum(1 - p - q, tiny)))

    return (log_likelihood(at + step) >= log_likelihood(at)) & (ceiling >= similarity)


def _sketches(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, bands = [], [], []
            for text in batch.column("text"):
                own = shingle_set(text.as_py(), width)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                if len(own):
                    rows = registers(own).reshape(BANDS, ROWS)
                    bands.append(np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i)
                                           for i, row in enumerate(rows)],
                                          np.uint64).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                schema=schema)

    return run


def _link_group(ids: list[int], texts: list[str], width: int, percent: int) -> list[int]:
    """The smallest id each document reaches through links inside one group."""
    sets = [shingle_set(t, width) for t in texts]
    size = np.array([len(s) for s in sets])
    parent = np.arange(len(ids))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    if len(ids) == 2:
        both = np.intersect1d(sets[0], sets[1], assume_unique=True).size
        if 100 * both >= percent * (size.sum() - both):
            parent[1] = 0
    elif len(ids) > 2:
        sketch = np.stack([registers(s) for s in sets])
        owner = np.repeat(np.arange(len(ids)), size)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        limit = percent / 100 - 0.2
        for x in range(len(ids)):
            # The first document's component needs no second look: its links
            # to the others are found from their side.
            if x and find(x) == find(0):
                continue
            root = find(x)
            other = np.array([find(y) != root for y in range(len(ids))])
            other &= 100 * np.minimum(size, size[x]) >= percent * np.maximum(size, size[x])
            at = np.flatnonzero(other)
            if at.size:
                at = at[likely_at_least(sketch[x], sketch[at], size[x], size[at], limit)]
            if not at.size:
                continue
            low = np.searchsorted(values, sets[x], "left")
            count = np.searchsorted(values, sets[x], "right") - low
            hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[hits], minlength=len(ids))[at]
            for y in at[100 * common >= percent * (size[at] + size[x] - common)]:
                parent[find(int(y))] = find(x)
    least: dict[int, int] = {}
    for x, key in enumerate(ids):
        root = find(x)
        least[root] = min(least.get(root, key), key)
    return [least[find(x)] for x in range(len(ids))]


def _links(width: int, percent: int):
    """Compare the documents of each ``part``; rows arrive sorted by part."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, out = None, [], [], []

        def close() -> None:
            if len(ids) > 1:
                out.extend((a, b) for a, b in zip(ids, _link_group(ids, texts, width, percent),
                                                  strict=True) if a != b)

        for batch in slices(batches, "text"):
            for key, doc_id, text in zip(batch.column("part").to_pylist(),
                                         batch.column("doc_id").to_pylist(),
                                         batch.column("text"), strict=True):
                if key != part:
                    close()
                    part, ids, texts = key, [], []
                ids.append(doc_id)
                texts.append(text.as_py())
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], schema=schema)
                out = []
        close()
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], schema=schema)

    return run


def _candidate_groups(heads: DataFrame) -> DataFrame:
    """``(node, component)`` of documents joined by equal register bands."""
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    first = (banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    pairs = banded.join(first, "band").where("doc_id != first").select("first", "doc_id")
    return connected_components(pairs)


def _parts(groups: DataFrame, heads: DataFrame) -> DataFrame:
    """The comparing tasks ``part`` each document of a candidate group goes to.

    A group of up to ``BLOCK_SHINGLES`` shingles is one part.  A larger one is
    dealt into blocks and every two blocks meet in one part, so no task holds
    more than two blocks and every pair of the group meets.
    """
    sized = groups.join(heads.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (sized.join(blocks, "component")
            .select(F.col("node").alias("doc_id"), "component", own.alias("own"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("doc_id", F.xxhash64("component", F.least("own", "other"),
                                         F.greatest("own", "other")).alias("part"))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest ``doc_id`` reachable over links, its own
    included) and ``kept`` (``doc_id = component_id``).

    Documents are linked when ``100 * |A and B| >= percent * |A or B|``, decided
    on the full sets.  NULL, empty and white-space texts have no shingles and no
    links.  Rows that repeat a ``doc_id`` are judged together and all returned;
    a row with a NULL ``doc_id`` links with nothing and is kept, its
    component NULL.  Ties cannot arise: the smallest id names a component.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = fixed(source.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, digest binary, bands array<long>"))
    known = sketches.where("doc_id is not null and digest is not null")
    classes = fixed(known.groupBy("digest").agg(F.min("doc_id").alias("head")))
    heads = known.join(classes.withColumnRenamed("head", "doc_id"), ["digest", "doc_id"], "left_semi")
    groups = fixed(_candidate_groups(heads))
    parts = broadcast_if_small(_parts(groups, heads))
    compared = (source.where("text is not null").join(parts, "doc_id")
                .repartition("part").sortWithinPartitions("part")
                .mapInArrow(_links(shingle_words, percent), "a long, b long"))
    # An id whose rows hold several texts stands for all of them.
    shared = known.join(classes, "digest").where("doc_id != head").select("doc_id", "head")
    repeated = known.groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x != y")
    bridges = shared.join(repeated, "doc_id", "left_semi")
    reached = connected_components(compared.union(bridges.toDF("a", "b")))
    least = (classes.join(reached.withColumnRenamed("node", "head"), "head", "left")
             .select("digest", F.coalesce("component", "head").alias("class_component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (sketches.drop("bands").join(least, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    The document with the smallest ``doc_id`` stays, with all its columns.
    Of rows that repeat a kept ``doc_id`` one stays; rows with a NULL id stay.
    """
    found = near_duplicates(docs, shingle_words, percent).where("doc_id is not null")
    verdicts = fixed(found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"),
                                                 F.min("kept").alias("stays")))
    gone = broadcast_if_small(verdicts.where("not stays").select(F.col("doc_id").alias("gone_id")))
    again = broadcast_if_small(verdicts.where("stays and copies > 1").select(F.col("doc_id").alias("again_id")))
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"))
    stays = row.join(gone, row["own_id"] == gone["gone_id"], "left_anti")
    single = stays.join(again, stays["own_id"] == again["again_id"], "left_anti")
    place = Window.partitionBy("own_id").orderBy(F.xxhash64("row"))
    first = (stays.join(again, stays["own_id"] == again["again_id"], "left_semi")
             .withColumn("place", F.row_number().over(place)).where("place = 1").drop("place"))
    return single.union(first).select("row.*")
