"""Recurring lines across documents, found with a fixed-depth template tree.

Boilerplate recurs with small changes: a date, a number, a name.  Lines are
therefore filed as log parsers do: by their token count, then by their leading
tokens, with tokens that hold digits taken as variable fields.  Inside such a
leaf a template is what stays the same: the rest of the line is cut into
segments, and a line belongs to a recurring template when most of its segments
recur in the leaf at the same place.  Segments that differ are variable fields.
Short lines recur whole but for tokens with digits.

Neighbouring lines that recur are weighed together, so a passage is found
however it is broken into lines, and a short line by itself needs many carriers.

A copied document shares all its lines with its copies.  That is no
boilerplate, so a group of copies counts as one carrier of its templates, and
near-duplicate detection deals with the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.components import connected_components
from lakewatch.llm.tables import fixed
from lakewatch.operators.sizing import broadcast_if_small

#: Leading tokens that choose the leaf, below the token count.
DEPTH = 3
#: Segments that the rest of a line is cut into, and how many must recur.
SEGMENTS, SAME_SEGMENTS = 4, 3
#: Documents that make a template a recurring one, and the tokens they must
#: repeat between them in neighbouring lines: a short line recurs by chance, a
#: long one hardly does.
MIN_DOCUMENTS, MIN_REPEATED_TOKENS = 2, 50
#: Lines of so many tokens have too few to be cut into segments and form a leaf each.
SHORT_LINE = 4
#: Copies share so much of all their word shingles, and of those of the shorter one: a
#: copy may have been added to, but a text of its own beside a long passage is none.
#: Short shingles recognise a copy that was edited throughout.
COPY_SIMILARITY, COPY_CONTAINED = 0.5, 0.75
SHINGLE_WORDS = 2
#: Share of its tokens that a copy has in lines that recur, at least; edits spoil lines.
LEAST_COMMON = 0.05
#: The least shingle hashes that stand for a document, and the segments that find its copies.
SKETCH, RARE_SEGMENTS, ANY_SEGMENTS = 256, 4, 8


#: White space within a line, where it is more than single blanks.
_BLANK = r"[\x20\x09\x0B-\x0D]+"
#: A token with a digit, found in one pass over it.
_VARIABLE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _token_range(line: Column, start: Column, stop: Column) -> Column:
    """Tokens ``start`` to ``stop`` (exclusive, from 0) of a line with single blanks."""
    return F.call_function("substring_index", F.call_function("substring_index", line, F.lit(" "), stop),
                           F.lit(" "), start - stop)


def line_paths(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank.

    ``doc_id``, ``original`` (a hash of the text), ``line`` (from 0), ``place`` (the same without blank lines),
    ``tokens``, ``leaf`` and ``parts``, the hashed segments of what follows the leading
    tokens.  Short lines of nothing but variable fields are data and have no leaf.
    """
    text = F.col("text").cast("string")
    uneven = text.contains("  ")
    for code in (9, 11, 12, 13):
        uneven = uneven | text.contains(chr(code))
    even = F.when(uneven, F.regexp_replace(text, _BLANK, " ")).otherwise(text)
    # Each expression stands once on its branch, so no text is searched twice.
    masked = F.when(text.rlike("[0-9]"), F.regexp_replace(even, _VARIABLE, "<*>")).otherwise(even)
    filled = F.filter(F.transform(F.split(masked, "\n"), lambda x, i: F.struct(
        i.alias("line"), F.trim(x).alias("content"))), lambda x: x["content"] != "")
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.xxhash64(text).alias("original"), F.posexplode(filled).alias("place", "at"))
             .select("doc_id", "original", "place", "at.*")
             .withColumn("tokens", F.octet_length("content") + 1 - F.octet_length(F.replace("content", F.lit(" "), F.lit("")))))
    content, rest = F.col("content"), F.greatest(F.col("tokens") - DEPTH, F.lit(0))
    short = F.col("tokens") <= SHORT_LINE
    fixed_words = F.trim(F.replace(content, F.lit("<*>"), F.lit(""))) != ""
    border = lambda i: (F.floor(rest * i / SEGMENTS) + DEPTH).cast("int")
    leaf = F.when(~short, F.xxhash64("tokens", F.substring_index(content, " ", DEPTH))).when(
        fixed_words, F.xxhash64("tokens", content))
    parts = F.array(*(F.xxhash64(F.lit(i), _token_range(content, border(i), border(i + 1))) for i in range(SEGMENTS)))
    return lines.select("doc_id", "original", "line", "place", "tokens", leaf.alias("leaf"), parts.alias("parts"))


def _sketch(text: Column) -> Column:
    """How many distinct word shingles a text has, and the least of their hashes."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(F.array(words), lambda w: F.array_distinct(F.transform(
        w, lambda word, i: F.hash(word, *(F.get(w, i + n) for n in range(1, SHINGLE_WORDS))))))
    return F.transform(hashes, lambda h: F.struct(
        F.size(h).alias("size"), F.slice(F.array_sort(h), 1, SKETCH).alias("least")))[0]


def _are_copies(a: Column, b: Column) -> Column:
    """Whether two sketches are those of copies; exact for short texts."""
    union = F.slice(F.array_sort(F.array_union(a["least"], b["least"])), 1, SKETCH)
    similarity = F.transform(F.array(union), lambda least: F.size(
        F.array_intersect(F.array_intersect(least, a["least"]), b["least"])) / F.size(least))
    return F.transform(similarity, lambda s: (s >= COPY_SIMILARITY) & (
        s / (1 + s) * (a["size"] + b["size"]) >= COPY_CONTAINED * F.least(a["size"], b["size"])))[0]


def copy_groups(docs: DataFrame, lines: DataFrame, segments: DataFrame) -> DataFrame:
    """``original`` and ``carrier``, equal for texts that are copies of each other.

    Texts without copies are left out.  ``segments`` holds the shared segments of
    ``lines`` and how many ``documents`` have each.  Only documents that share segments can
    cost each other lines, and copies share a good part of all their lines.  Such a text is
    looked up through its rarest shared segments and a few by the order of their
    hashes.  Of the texts with the same such segment each is compared with the one that
    shares most segments, as the original of edited copies does, and with one more, so
    the work grows with the documents and not with the pairs of a group.
    """
    least = lambda keys, n: F.slice(F.array_sort(keys), 1, n)
    whole = lines.groupBy("doc_id", "original").agg(F.sum("tokens").alias("whole"))
    keyed = fixed(segments.groupBy("doc_id", "original").agg(
        F.collect_set(F.struct("documents", F.xxhash64("leaf", "part").alias("key"))).alias("all"),
        (F.sum("tokens") / SEGMENTS).alias("common"))
        .join(whole, ["doc_id", "original"]).where(F.col("common") >= LEAST_COMMON * F.col("whole"))
        .select("doc_id", "original", F.size("all").alias("shared"), F.array_union(
            F.transform(least(F.col("all"), RARE_SEGMENTS), lambda s: s["key"]),
            least(F.col("all.key"), ANY_SEGMENTS)).alias("keys"))
        .dropDuplicates(["original"]))
    texts = fixed(docs.where("text is not null").join(broadcast_if_small(keyed.select("doc_id", "original")), "doc_id")
                  .select("original", _sketch(F.col("text").cast("string")).alias("sketch")).dropDuplicates(["original"]))
    keys = keyed.select("original", "shared", F.explode("keys").alias("key"))
    leads = fixed(keys.groupBy("key").agg(F.min("original").alias("one"), F.max("original").alias("other"),
                                          F.max(F.struct("shared", "original"))["original"].alias("central"))
                  .where("one != other").select("key", F.array("one", "central").alias("leads")))
    pairs = (keys.join(broadcast_if_small(leads), "key")
             .select("original", F.explode("leads").alias("lead")).where("original != lead").distinct())
    heads = (texts.join(leads.select(F.explode("leads").alias("original")).distinct(), "original", "left_semi")
             .select(F.col("original").alias("lead"), F.col("sketch").alias("lead_sketch")))
    links = (pairs.join(texts, "original").join(heads, "lead")
             .where(_are_copies(F.col("sketch"), F.col("lead_sketch"))).select("original", "lead"))
    return connected_components(links).toDF("original", "carrier")


def _recurring(rows: DataFrame, min_documents: int, carrier: str, *keys: str) -> DataFrame:
    """The keys that enough carriers share, and how many ``documents`` these are."""
    return (rows.groupBy(*keys).agg(F.countDistinct(carrier).alias("documents"))
            .where(F.col("documents") >= min_documents))


def _template_lines(parts: DataFrame, min_documents: int, carrier: str) -> DataFrame:
    """Lines of which enough segments recur, with these segments.

    A line is carried by as many ``documents`` as share the required segments.
    """
    recurring = broadcast_if_small(_recurring(parts, min_documents, carrier, "leaf", "part"))
    return (parts.join(recurring.select("leaf", "part", "documents"), ["leaf", "part"])
            .groupBy("doc_id", "original", "line", "place", "leaf")
            .agg(F.max("tokens").alias("tokens"), F.collect_set(F.struct("documents", "part")).alias("same"))
            .where(F.size("same") >= SAME_SEGMENTS)
            .withColumn("documents", F.sort_array("same", asc=False)[SAME_SEGMENTS - 1]["documents"]))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, line)`` of every line that follows a recurring template.

    A template recurs when ``min_documents`` documents carry it, copies of one
    document counted once; every document with such a line is reported.
    """
    lines = fixed(line_paths(docs))
    parts = (lines.join(broadcast_if_small(_recurring(lines.where("leaf is not null"), min_documents, "original", "leaf")),
                        "leaf", "left_semi")
             .select("doc_id", "original", "line", "place", "leaf", "tokens", F.explode("parts").alias("part")))
    # Counted by different texts first: edited copies can only take lines away from these.
    shared = fixed(_template_lines(parts, min_documents, "original")
                   .select("doc_id", "original", "line", "place", "leaf", "tokens", F.explode("same").alias("segment"))
                   .select("*", "segment.*").drop("segment"))
    carried = (shared.drop("documents").join(broadcast_if_small(copy_groups(docs, lines, shared)), "original", "left")
               .withColumn("carrier", F.coalesce("carrier", "original")))
    found = _template_lines(carried, min_documents, "carrier")
    # Places without a gap stay in step with their rank.
    passage = F.col("place") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("place"))
    repeated = F.sum(F.col("documents") * F.col("tokens")).over(Window.partitionBy("doc_id", "passage"))
    return (found.withColumn("passage", passage).withColumn("repeated", repeated)
            .where(F.col("repeated") >= MIN_REPEATED_TOKENS).select("doc_id", "line").distinct())


def without_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, count: str = "n_dropped") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and how many these were.

    All rows and columns stay; ``count`` names the last column, the number of
    lines taken out.  Lines end at line feeds; kept lines are unchanged and
    in order.  NULL and empty texts and rows with a NULL id stay as they
    are.  Rows that repeat a ``doc_id`` count as one document and lose the
    lines at the same places.
    """
    dropped = broadcast_if_small(
        recurring_lines(docs, min_documents).groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.collect_set("line").alias("dropped_lines")))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(dropped, F.col("row.doc_id") == F.col("dropped_id"), "left")
    text = F.col("row.text").cast("string")
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines")),
        lambda i: F.get(lines, i)), "\n"))[0]
    columns = [F.when(F.col("dropped_id").isNull(), text).otherwise(kept).alias(c) if c == "text"
               else F.col("row").getField(c).alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("dropped_lines"), F.lit(0)).alias(count))
