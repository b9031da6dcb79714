"""Fill-in-the-middle training texts: prefix, middle and suffix put in another order.

A text is cut between its words at two ranks drawn from the document's id.  To
turn a rank into a place in the text, the words lie in a skip list: every step
of a lane carries how many words and how many characters it passes, so
descending from the topmost lane adds up to the exact place after a few steps,
however long the text is.  Further cuts of the same text use the same list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks of the three parts.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Steps of a lane that one step of the lane above passes.
FAN = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a word with the white space before it.

    White space at the end of the text is a unit of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    filled = (codes != 32) & ((codes < 9) | (codes > 13))
    ends = np.flatnonzero(filled & ~np.append(filled[1:], False)) + 1
    if len(filled) and not filled[-1]:
        ends = np.append(ends, len(filled))
    return np.diff(ends, prepend=0)


class SkipList:
    """Text units under express lanes that count units and code points."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN:
            below = self.lanes[-1]
            heads = np.arange(0, len(below[0]), FAN)
            self.lanes.append((np.add.reduceat(below[0], heads), np.add.reduceat(below[1], heads)))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def place(self, rank: int) -> int:
        """Code points before the unit of ``rank``, counted from 0."""
        units = characters = node = 0
        for unit_steps, character_steps in reversed(self.lanes):
            node *= FAN
            while node < len(unit_steps) and units + unit_steps[node] <= rank:
                units += int(unit_steps[node])
                characters += int(character_steps[node])
                node += 1
        return characters


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the places of two cuts drawn by two numbers."""
    rows = []
    for text, *draws in zip(texts, one.to_pylist(), other.to_pylist(), strict=True):
        units = SkipList(unit_widths(text.as_py()))
        n = len(units)
        rows.append((n, *(units.place(rank) for rank in sorted(draw % (n + 1) for draw in draws))))
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else ((), (), ()))],
        names=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``(doc_id, text, n, form, prefix_chars, middle_chars, output)`` for every document.

    ``percent`` of the documents are cut, ``suffix_first`` percent of them in the
    form ``spm`` (suffix, prefix, middle) and the others as ``psm``; the rest stay
    ``plain``, as do empty texts and texts that hold a mark.  All draws hash
    ``seed`` and the document's id, so they are the same in every run.

    ``n`` counts the text's units.  A NULL text is taken as empty and a NULL id as
    no characters.  Rows with the same id are drawn alike; other columns
    are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw[2] % 100 >= percent)
    drawn = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", _cuts("text", draw[0], draw[1]).alias("cut"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    cut = F.col("form") != "plain"
    return drawn.select(
        "doc_id", "text", F.col("cut.n").alias("n"), "form",
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle)).alias("output"))


def restored_text(form: Column, output: Column) -> Column:
    """The original text, from an output and its form alone.

    A cut text holds no mark of its own, so each mark of its output is found once.
    """
    middle = F.substring_index(output, MIDDLE, -1)
    before = F.substring_index(output, MIDDLE, 1)
    prefix_first = F.concat(F.substr(F.substring_index(before, SUFFIX, 1), F.lit(len(PREFIX) + 1)), middle,
                            F.substring_index(before, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(before, PREFIX, -1), middle,
                            F.substr(F.substring_index(before, PREFIX, 1), F.lit(len(SUFFIX) + 1)))
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(suffix_first)
