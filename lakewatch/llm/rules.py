"""Quality rules with risk-controlled thresholds.

Each rule rejects a document whose measure is above a cutoff.  The cutoffs are
not guessed: on labelled good documents, an exact binomial bound tells for each
cutoff whether its false-rejection rate is below the tolerated one, in every
stratum by itself.  The strictest cutoff that passes is taken.  The certainty is
shared among all rules and cutoffs tried (Bonferroni), so the guarantee
holds for all chosen cutoffs of a stratum at once.  Without enough labelled documents a
rule rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed
from lakewatch.operators.sizing import broadcast_if_small

WINDOW = 8
#: Good documents that all rules together may reject, and the chance of error.
FALSE_REJECTION, ERROR = 0.04, 0.05
_STEPS = tuple(round(0.02 * i, 2) for i in range(1, 26))
#: Measures, the larger the worse, with the cutoffs that are tried.
RULES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", _STEPS),
    "repeated_line_share": ("n_dup_lines / greatest(n_lines, 1)", _STEPS),
    "repeated_word_share": ("n_repeat_words / greatest(n_words, 1)", _STEPS),
    "mean_word_length": ("word_chars / greatest(n_words, 1)", tuple(6 + 0.5 * i for i in range(25))),
}
_BLANK = r"[\x20\x09-\x0D]+"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for the row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight which the text holds twice or more."""
    count = F.size(words) - (WINDOW - 1)
    windows = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def repeated(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(
            F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["at"]))
        covered = lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _with(placed, lambda s: _with(twice(s), covered)))

    return F.when(count < 2, 0).otherwise(_with(windows, repeated))


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over every whole text.

    ``doc_id``, the columns named in ``keep``, ``n_words``, ``word_chars`` (code points),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one) and ``n_repeat_words``.  A NULL text counts as
    an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = text
    for symbol in "#*$%&|<>":
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    measured = _with(F.filter(F.split(text, _BLANK), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    lines = _with(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select("doc_id", *keep, measured.alias("measured"), lines.alias("lines"),
                        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"))
            .select("doc_id", *keep, "measured.*", "lines.*", "n_symbols"))


def _levels() -> Column:
    """For each rule, how many of its cutoffs the row's measure is above."""
    return F.array(*(F.expr(f"size(filter(array({', '.join(f'{c}D' for c in cutoffs)}), c -> {measure} > c))")
                     for measure, cutoffs in RULES.values()))


def most_rejections(n: Column, rate: float, error: float) -> Column:
    """The largest ``k`` with P(binomial(n, rate) <= k) <= error; -1 if there is none.

    With at most ``k`` rejections among ``n`` good documents, the true rate is
    below ``rate`` but for a chance of ``error``.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log(F.lit(1 - rate))

    def step(state: Column, k: Column) -> Column:
        term = F.when(k == 0, first).otherwise(state["term"] + F.log((n - k + 1) / F.greatest(k, F.lit(1))) + odds)
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("total"),
                        F.when(total <= F.log(F.lit(error)), k).otherwise(state["most"]).alias("most"))

    start = F.struct(F.lit(-1e300).alias("term"), F.lit(-1e300).alias("total"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate).cast("long")), start, step,
                       lambda state: state["most"])


def chosen_levels(good: DataFrame, stratum: str, false_rejection: float = FALSE_REJECTION,
                  error: float = ERROR) -> DataFrame:
    """``stratum`` and ``limits``: for each rule the highest level that is kept.

    ``good`` has the stratum and ``levels`` of labelled good documents.  A stratum
    with too few of them for any guarantee has no row, so its rules reject nothing.
    """
    tried = sum(len(cutoffs) for _, cutoffs in RULES.values())
    sizes = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "most", most_rejections(F.col("n"), false_rejection / len(RULES), error / tried)).where("most >= 0")
    counts = (good.select(stratum, F.posexplode("levels").alias("rule", "level"))
              .groupBy(stratum, "rule", "level").agg(F.count(F.lit(1)).alias("n")))
    # A few rows per stratum: one for each rule and level.
    above = Window.partitionBy(stratum, "rule").orderBy(F.desc("level"))
    limits = (counts.withColumn("rejected", F.sum("n").over(above)).join(sizes.drop("n"), stratum)
              .where(F.col("rejected") > F.col("most")).groupBy(stratum, "rule").agg(F.max("level").alias("limit")))
    return limits.groupBy(stratum).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rule", "limit"))), lambda x: x["limit"]).alias("limits"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  One row per input row:
    ``doc_id``, the measures of ``text_measures``, ``base_failed`` (under 20 words,
    or over 30 % of the words in repeated windows), ``kept`` and ``broken_rules``
    (names of the rules whose cutoff the document exceeds).

    A document with a NULL label or id does not count as labelled; contradictory
    labels of one id make it no good document.  A NULL stratum is a stratum
    of its own.  Strata with too few good documents reject by the base rules only.
    """
    key = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    keyed = docs.select("doc_id", "text", key)
    measured = fixed(text_measures(keyed, "stratum").withColumn("levels", _levels()))
    good_ids = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
                .where("quality = 1").select("doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = measured.where(~failed).join(good_ids, "doc_id", "left_semi")
    limits = broadcast_if_small(chosen_levels(good, "stratum"))
    names = F.array(*map(F.lit, RULES))
    broken = F.filter(F.transform(F.arrays_zip(names.alias("name"), F.col("levels").alias("level"),
                                               F.col("limits").alias("limit")), lambda r: F.when(
        r["level"] > r["limit"], r["name"])), lambda name: name.isNotNull())
    return (measured.join(limits, "stratum", "left")
            .withColumn("broken_rules", F.coalesce(broken, F.expr("cast(array() as array<string>)")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"))
