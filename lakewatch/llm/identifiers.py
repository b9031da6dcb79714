"""Personal data in texts: base patterns and bootstrapped contextual extraction.

Regular expressions find addresses, card and phone numbers.  These and
key-like strings are the seeds of a bootstrap: the words before an identifier
form a lexical pattern; a pattern is as good as the share of its identifiers
that are known, an identifier as good as its best pattern, and a few rounds of
scoring over that graph spread the seeds' certainty.  Identifiers that only
well-scored patterns introduce are reported too, although no expression
describes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed

# Possessive forms and look-behinds keep matching linear on long runs; the
# matches are those of the plain expressions in the comments.
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: [0-9]+(\\.[0-9]+)(\\.[0-9]+)(\\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: [0-9]([\\x20-]?[0-9])+ with 16 to 19 digits
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
#: \\+[0-9][\\x20().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word, an equals sign or colon, and what follows it: a lexical pattern and
#: its instance.
ASSIGNED = (r"(?<![^\x20\x09-\x0D=:'\x22])([^\x20\x09-\x0D=:'\x22]{1,32}\x20?[=:]\x20?['\x22]?)"
            r"([^\x20\x09-\x0D'\x22,;]++)")
#: One to three words and the number, address or mixed token that follows them in prose.
INTRODUCED = (r"(?<![^\x20\x09-\x0D])((?:[^\x20\x09-\x0D0-9@]{1,32}+[\x20\x09-\x0D]++){1,3}+(?<![=:][\x20\x09-\x0D])[(\x22']?)"
              r"([0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])|\+[0-9][\x20().0-9-]+[0-9]"
              r"|(?=[^\x20\x09-\x0D0-9@]*+[0-9@])(?![^\x20\x09-\x0D=:]*+[=:][^\x20\x09-\x0D])"
              r"[^\x20\x09-\x0D]*[^\x20\x09-\x0D.,;:!?)'\x22])")
CONTEXT_WORDS = 3
#: Seeds beyond the base patterns: long keys that mix letters and digits.
SECRET = (r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])"
          r"(?:[0-9a-f]{16,}+|[0-9A-Z]{20,}+)(?![A-Za-z0-9])")
BASE_KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring; the score and the distinct identifiers a pattern needs.
ROUNDS, MIN_SCORE, MIN_IDENTIFIERS = 3, 0.6, 3


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``stop`` (code points, stop exclusive), ``value``."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                     F.split(text, pattern, -1).alias("gaps"))
    empty = F.expr("cast(array() as array<struct<start:int,stop:int,value:string>>)")

    def step(state: Column, value: Column, gap: Column) -> Column:
        start = state["at"] + F.length(gap)
        stop = start + F.length(value)
        return F.struct(stop.alias("at"), F.array_append(
            state["found"], F.struct(start.alias("start"), stop.alias("stop"), value.alias("value"))).alias("found"))

    return F.transform(F.array(found), lambda f: F.aggregate(
        F.arrays_zip(f["values"].alias("value"), F.slice(f["gaps"], 1, F.size(f["values"])).alias("gap")),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, pair: step(state, pair["value"], pair["gap"]), lambda state: state["found"]))[0]


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _base_spans(text: Column) -> dict[str, Column]:
    part = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    n_digits = lambda v: F.length(F.translate(v, "+ ().-", ""))
    found = {
        "email": spans(text, EMAIL),
        "ip": F.filter(spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda p: p.rlike(part))),
        "card": F.filter(spans(text, CARD), lambda s: _luhn(F.translate(s["value"], " -", ""))),
        "phone": F.filter(spans(text, PHONE), lambda s: n_digits(s["value"]).between(8, 15)),
    }
    none = F.expr("cast(array() as array<struct<start:int,stop:int,value:string>>)")
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]"),
             "phone": text.contains("+")}
    return {kind: F.when(needs[kind], found[kind]).otherwise(none) for kind in found}


def _pattern_kinds(uses: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of the lexical patterns that introduce identifiers.

    ``uses`` has ``pattern``, ``value`` and ``seed`` (a kind or NULL).  An
    identifier's score is 1 for a seed and else that of its best pattern; a
    pattern's score is the mean of its distinct identifiers' scores.
    """
    graph = fixed(uses.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    known = F.when(F.col("seed").isNotNull(), 1.0)
    scores = graph.groupBy("pattern").agg(F.avg(F.coalesce(known, F.lit(0.0))).alias("score"))
    for _ in range(ROUNDS - 1):
        values = graph.join(scores, "pattern").groupBy("value").agg(F.max("score").alias("best"))
        scores = fixed(graph.join(values, "value").groupBy("pattern")
                       .agg(F.avg(F.coalesce(known, F.col("best"))).alias("score")))
    kinds = (graph.groupBy("pattern", "seed").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("pattern").agg(F.sum("n").alias("identifiers"), F.max(
                 F.when(F.col("seed").isNotNull(), F.struct("n", "seed")))["seed"].alias("kind")))
    return (kinds.join(scores, "pattern").where(
        (F.col("score") >= MIN_SCORE) & (F.col("identifiers") >= MIN_IDENTIFIERS) & F.col("kind").isNotNull())
        .select("pattern", "kind"))


def _uses(found: DataFrame, column: str, expression: str) -> DataFrame:
    """One row per match in ``column``: its lexical pattern, and the value with its place and seed kind."""
    use = F.col("use")
    pattern = F.regexp_extract(use["value"], expression, 1)
    value = F.regexp_extract(use["value"], expression, 2)
    real = _base_spans(value)
    tested = lambda kind, known: value.rlike(known) & (F.size(real[kind]) > 0)
    # An assigned value ends at a blank, where a phone number may go on.
    phone = tested("phone", r"\+[0-9]") | value.rlike(r"^\+[0-9]{1,3}$")
    seed = F.coalesce(*(F.when(found_, F.lit(kind)) for kind, found_ in (
        ("email", tested("email", EMAIL)), ("ip", tested("ip", IP)), ("card", tested("card", CARD)),
        ("phone", phone), ("secret", value.rlike(SECRET)))))
    return (found.where(F.size(column) > 0).select("row", F.explode(column).alias("use"))
            .select("row", F.lower(pattern).alias("pattern"), value.alias("value"), seed.alias("seed"),
                    (use["start"] + F.length(pattern)).alias("start"), use["stop"].alias("stop")))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    One row per input row: ``doc_id``, an array of ``start``, ``stop`` and
    ``value`` for each of ``email``, ``ip``, ``card`` and ``phone``, and ``learned``,
    an array of ``kind``, ``start``, ``stop`` and ``value`` that seeds and scored
    contexts add where no base span lies.  A key within a longer value that such a
    context introduces is reported as the whole value.  Positions are code points, ``stop``
    exclusive.  NULL and empty texts have no spans; repeated rows and ids are
    judged each by its own text; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.expr("cast(array() as array<struct<start:int,stop:int,value:string>>)")
    base = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *(column.alias(kind) for kind, column in _base_spans(text).items()),
        F.when(text.rlike("[0-9]"), spans(text, SECRET)).otherwise(none).alias("secret"),
        F.when(text.rlike("[=:]"), spans(text, ASSIGNED)).otherwise(none).alias("assigned"),
        F.when(text.rlike("[0-9@]"), spans(text, INTRODUCED)).otherwise(none).alias("introduced"))
    found = fixed(base)

    assigned = _uses(found, "assigned", ASSIGNED).withColumn("words", F.lit(0))
    introduced = _uses(found, "introduced", INTRODUCED)
    words = F.split(F.trim(F.regexp_replace("pattern", r"[\x20\x09-\x0D(\x22']+", " ")), " ")
    contexts = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(CONTEXT_WORDS))), lambda n: F.struct(
        F.array_join(F.slice(words, -n, n), " ").alias("pattern"), n.alias("words")))
    uses = fixed(assigned.unionByName(
        introduced.withColumn("context", F.explode(contexts)).drop("pattern").select("*", "context.*").drop("context")))
    # Words without a digit may follow a good pattern by chance.
    learned = (uses.where("(seed is null or seed = 'secret') and length(value) >= 6 and value rlike '[0-9]'")
               .join(_pattern_kinds(uses.withColumn("value", F.xxhash64("value"))), "pattern")
               .groupBy("row", "start", "stop", "value").agg(F.coalesce(F.max("seed"), F.max(F.struct("words", "kind"))["kind"]).alias("kind"))
               .groupBy("row")
               .agg(F.collect_list(F.struct("kind", "start", "stop", "value")).alias("by_context")))
    by_context = F.coalesce("by_context", F.expr("cast(array() as array<struct<kind:string,start:int,stop:int,value:string>>)"))
    keys = F.transform("secret", lambda s: F.struct(
        F.lit("secret").alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))
    taken = F.concat(*BASE_KINDS)
    free = lambda s: ~F.exists(taken, lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"]))
    whole = F.filter(by_context, free)
    part = lambda s: F.exists(whole, lambda w: (w["start"] <= s["start"]) & (s["stop"] <= w["stop"]))
    more = F.concat(whole, F.filter(keys, lambda s: free(s) & ~part(s)))
    return found.join(learned, "row", "left").select(
        "doc_id", *BASE_KINDS, F.array_sort(F.array_distinct(more)).alias("learned"))


def span_list(with_learned: bool) -> Column:
    """``kind:start:stop`` of a row's spans, by kind, then start, joined by commas."""

    def places(kind: str) -> Column:
        bare = lambda spans_: F.transform(spans_, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
        learned = bare(F.filter("learned", lambda s: s["kind"] == kind))
        if kind not in BASE_KINDS:
            return learned
        return F.array_sort(F.concat(bare(kind), learned)) if with_learned else bare(kind)

    kinds = (*BASE_KINDS, "secret") if with_learned else BASE_KINDS
    listed = [F.transform(places(kind), lambda s: F.concat_ws(":", F.lit(name), s["start"], s["stop"]))
              for kind in kinds for name in (kind,)]
    return F.array_join(F.concat(*listed), ",")
