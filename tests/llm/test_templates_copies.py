"""Copies of a document are no boilerplate; all texts are made up."""

from __future__ import annotations

import random

from lakewatch.llm import templates

WORDS = [a + b for a in "bdfghklmnprst" for b in ("a", "ei", "o", "ul", "ant", "est", "ing", "or", "um", "ix")]
WORDS = [a + b for a in WORDS for b in ("", "ta", "so", "re", "mi")]


def text(rng, lines):
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(rng.choice([6, 12, 25]))) for _ in range(lines))


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else word for word in text.split(" "))


def test_copies_keep_their_lines_and_passages_go(spark):
    rng = random.Random(21)
    texts = [text(rng, 10) for _ in range(500)]
    groups = []
    for share, size in [(0.0, 2), (0.005, 2), (0.005, 2), (0.02, 3), (0.04, 12), (0.04, 40)] * 4:
        base = text(rng, 12)
        # Some copies are copied again, so their own changes recur.
        copies = [base, *(edited(rng, base, share) for _ in range(size - 1))]
        copies += rng.sample(copies, len(copies) // 3)
        groups.append(range(len(texts), len(texts) + len(copies)))
        texts += copies
    passage = text(rng, 1) + " " + text(rng, 1) + " " + " ".join(rng.choice(WORDS) for _ in range(50))
    carriers = rng.sample(range(500), 6) + [groups[0][0]]
    for i in carriers:
        texts[i] += "\n" + passage
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in templates.without_recurring_lines(docs).collect()}
    for i in carriers:
        assert found[i]["n_dropped"] == 1 and found[i]["text"] + "\n" + passage == texts[i]
    untouched = [i for i in range(len(texts)) if i not in carriers]
    assert [i for i in untouched if found[i]["text"] != texts[i]] == []
