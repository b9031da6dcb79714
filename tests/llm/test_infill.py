"""Fill-in-the-middle texts against a plain regular-expression version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from lakewatch.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    parts = ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = parts
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_cut_texts_match_and_are_restored(spark):
    rng = random.Random(11)
    odd = ["a", "bc", " ", "\n", "\t\x0b", "\x1c", "é", "漢", "🙂🙂", " ", "<", "<P", "S>", "<M", ">"]
    texts = ["".join(rng.choice(odd) for _ in range(rng.choice([1, 2, 5, 40, 300]))) for _ in range(300)]
    texts += [None, "", "   ", "has <P> inside", "word " * 60_000, "x" * 200_000, "same", "same"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id here", "x"), (5, texts[5], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = infill.fill_in_middle(docs)
    found = cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output",
                       infill.restored_text(cut.form, cut.output).alias("restored")).collect()
    assert len(found) == len(rows)
    by_id = {i: t or "" for i, t, _ in rows}
    for row in found:
        text = by_id[row["doc_id"]]
        assert tuple(row)[1:6] == expected(row["doc_id"], text)
        assert row["restored"] == text
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_every_rank_is_found_by_the_lanes():
    rng = np.random.default_rng(3)
    for n in (0, 1, infill.FAN, infill.FAN + 1, 300, 4500):
        widths = rng.integers(1, 9, n)
        units = infill.SkipList(widths)
        assert len(units) == n
        assert [units.place(rank) for rank in range(n + 1)] == [0, *np.cumsum(widths)]
