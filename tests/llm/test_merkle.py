"""Hash-tree fingerprints: equality, likeness and places of edits."""

from __future__ import annotations

import random
from collections import Counter

from lakewatch.llm import merkle


def phrases(text):
    return Counter(p for line in text.split("\n") for p in merkle._PHRASE.findall(line))


def likeness_of_texts(a, b):
    """The same share, counted on the phrases themselves."""
    a, b = phrases(a), phrases(b)
    total = sum(a.values()) + sum(b.values())
    return 2 * sum((a & b).values()) / total if total else 0.0


def story(rng, paragraphs):
    return "\n".join(" ".join(f"w{rng.randrange(900)}{rng.choice(['', '', '', ',', '.'])}"
                              for _ in range(rng.choice([0, 3, 30, 80]))) for _ in range(paragraphs))


def test_only_equal_texts_share_a_fingerprint():
    texts = ["", " ", "\n", "\n\n", "a", "a ", "a\n", "\na", "a b", "ab", "a.b", "a. b", "a.\nb", "A", "." * 70, "." * 71,
             "x" * 64, "x" * 65, "\t", "a\x0b", "é", "é", "a,b;c", "a;b,c"]
    assert len({merkle.text_fingerprint(t) for t in texts}) == len(texts)
    assert all("".join(merkle._PHRASE.findall(t)) == t for t in texts)


def test_likeness_matches_the_texts_phrases():
    rng = random.Random(4)
    for _ in range(60):
        text = story(rng, rng.choice([1, 4, 40]))
        for other in (text[:len(text) // 2] + story(rng, 3), story(rng, 5), text + "\n" + text, ""):
            one, two = merkle.text_fingerprint(text), merkle.text_fingerprint(other)
            assert merkle.likeness(one, two) == merkle.likeness(two, one)
            assert abs(merkle.likeness(one, two) - (1.0 if text == other else likeness_of_texts(text, other))) < 1e-9


def test_edits_are_located(spark):
    rng = random.Random(8)
    old = [f"Paragraph {i}, number {rng.random()}, made up. And more." for i in range(50)]
    new = [*old[:7], "Put in here.", *old[7:20], old[20].replace("made", "thought"), *old[21:40], *old[41:]]
    a, b = merkle.text_fingerprint("\n".join(old)), merkle.text_fingerprint("\n".join(new))
    assert merkle.edited_paragraphs(a, b) == [7, 21]
    rows = [(a, b), (a, a), (None, b), (b, "\n".join(new))]
    df = spark.createDataFrame([(1, "\n".join(old), "\n".join(new)), (2, None, ""), (3, None, "x")],
                               "doc_id long, old string, new string")
    df = df.select("doc_id", merkle.fingerprint("old").alias("a"), merkle.fingerprint("new").alias("b"))
    found = df.select("doc_id", merkle.fingerprint_edits("a", "b").alias("edits"),
                      merkle.fingerprint_likeness("a", "b").alias("likeness")).orderBy("doc_id").collect()
    assert [r["edits"] for r in found] == [[7, 21], [], [0]]
    assert [r["likeness"] for r in found] == [merkle.likeness(a, b), 1.0, 0.0]
    missing = spark.createDataFrame([rows[2]], "a string, b string")
    assert missing.select(merkle.fingerprint_edits("a", "b"), merkle.fingerprint_likeness("a", "b")).first() == (None, None)


def test_packed_fingerprints_are_smaller_and_come_back_whole(spark):
    rng = random.Random(3)
    texts = ["", "a", "a\n\nb", None, *(story(rng, n) for n in range(40))]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(merkle.fingerprint("text").alias("print"))
    for row in df.select("print", merkle.packed("print").alias("moved"), merkle.unpacked(merkle.packed("print")).alias("back")).collect():
        assert row["back"] == row["print"] and len(row["moved"]) <= 0.75 * len(row["print"]) + 3
    assert spark.createDataFrame([(None,)], "p string").select(merkle.unpacked(merkle.packed("p"))).first()[0] is None
