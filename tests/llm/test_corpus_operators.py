"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewatch.llm import (attribution, bpe, identifiers, mixing, neardup, reputation, rules, templates, topk,
                           toxicity)
from lakewatch.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up words; no text of these tests is real.
WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def rank_file():
    return bpe.rank_path("byte_bpe_multi_50k.tiktoken")


def shingles(text, width):
    words = text.encode().lower().split() if text else []
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts, width, percent):
    parent = {i: i for i, _ in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(i, shingles(t, width)) for i, t in texts]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: find(i) for i in parent}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        base = prose(rng, rng.choice([3, 6, 40, 150])).split()
        for _ in range(9):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            texts.append((len(texts), " ".join(own)))
    texts += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "É one"), (906, "é one")]
    found = neardup.near_duplicates(documents(spark, texts), shingle_words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(texts, 4, 80)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(shingles(t, 4)) for i, t in texts}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_groups_split_into_blocks_give_the_same_components(spark, monkeypatch):
    rng = random.Random(6)
    base = prose(rng, 80).split()
    texts = []
    for i in range(60):
        own = list(base)
        for _ in range(rng.choice([0, 1, 2, 3])):
            own[rng.randrange(len(own))] = rng.choice(WORDS)
        texts.append((i, " ".join(own)))
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 700)
    found = neardup.near_duplicates(documents(spark, texts), 5).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(texts, 5, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (7, None)])
    docs = docs.withColumn("digest", F.lit("x")).withColumn("row", F.lit(1))
    kept = neardup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [(False, 1), (False, 7), (True, 0)]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = np.unique(values[:2000]), np.unique(values[500:2500])
    union = np.maximum(neardup.registers(a), neardup.registers(b))
    assert (union == neardup.registers(np.union1d(a, b))).all()
    others = neardup.registers(b)[None, :]
    assert neardup.likely_at_least(neardup.registers(a), others, 2000, np.array([2000]), 0.45)[0]
    assert not neardup.likely_at_least(neardup.registers(a), others, 2000, np.array([2000]), 0.8)[0]


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 101), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bpe_gives_the_ids_of_the_whole_text_and_the_bytes_back(spark, rank_file):
    codec = bpe.encoding(rank_file)
    rng = random.Random(2)
    texts = ["", None, "it's  a\n\n test <|endoftext|> ñ 漢字 🙂\x1c x", "x" * 150_000,
             "".join(rng.choice(["ab", " ", "  \n", "\t", "1", "é", "'s", "!"]) for _ in range(150_000))]
    found = {r["doc_id"]: r for r in bpe.encode_documents(documents(spark, list(enumerate(texts))), rank_file).collect()}
    for i, text in enumerate(texts):
        assert list(found[i]["token_ids"]) == codec.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    blank = " " * 1_500_000 + "x"
    assert codec.decode_bytes(bpe.encode_text(codec, blank).tolist()) == blank.encode()


@pytest.mark.parametrize("rule", attribution.RULES)
def test_section_counts_add_up_to_the_document(spark, rank_file, rule):
    codec = bpe.encoding(rank_file)
    texts = [(0, "one two\n\n\nthree 🙂漢字\nfour\n"), (1, None), (2, "\n\n"), (3, "x")]
    rows = attribution.section_token_counts(documents(spark, texts), rank_file, rule=rule).collect()
    for i, text in texts:
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["section"])
        assert sum(r["n_tokens"] for r in own) == len(codec.encode_ordinary(text or ""))
        assert "".join((text or "")[r["start"]:r["stop"]] for r in own) == (text or "")


def test_border_tokens_follow_the_rule(spark, rank_file):
    docs = documents(spark, [(0, "hello world")])
    count = lambda rule: [r["n_tokens"] for r in attribution.section_token_counts(
        docs, rank_file, separator="hel", rule=rule).orderBy("section").collect()]
    whole = len(bpe.encoding(rank_file).encode_ordinary("hello world"))
    assert sum(count("start")) == sum(count("end")) == whole
    assert count("start")[0] >= count("end")[0]


def test_toxicity_chain_on_held_out_documents(spark):
    rng = random.Random(3)
    bad = ["nastyword", "vileterm"]
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = prose(rng, rng.choice([20, 200])).split()
        if toxic:
            for w in rng.sample(bad, 2):
                words.insert(rng.randrange(len(words)), w + rng.choice(["", "s", "ly"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic), int(toxic or i % 10 == 1)))
    docs = documents(spark, [*texts, (900, None), (901, "")])
    frame = spark.createDataFrame([*labels[:250], (None, 1, 1), (5, None, 1)], "doc_id long, toxic int, rude int")
    chain = toxicity.fit_chain(docs, frame, ("rude", "toxic"))
    kept = {r["doc_id"] for r in chain.without(docs, "toxic").collect()}
    truth = {i for i, toxic, _ in labels[250:] if not toxic}
    assert len(kept & set(range(250, 400)) ^ truth) <= 2
    assert {900, 901} <= kept
    assert chain.score(docs).count() == 402
    unfitted = toxicity.fit_chain(docs, frame.limit(0), ("rude", "toxic"))
    assert unfitted.without(docs, "toxic").count() == 402
    assert {(r["p_rude"], r["p_toxic"]) for r in unfitted.score(docs).collect()} == {(0.5, 0.5)}


def test_cutoffs_do_not_trust_chance_terms(spark):
    # Labels without any relation to the texts: no cutoff beats rejecting nothing.
    rng = random.Random(21)
    texts = [(i, " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(30))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(rng.random() < 0.3)) for i in range(300)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(documents(spark, texts), labels, ("toxic",))
    other = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(30)) for _ in range(300)]
    assert sum(chain.probabilities(t)[0] >= chain.cutoffs[0] for t in other) <= 15


def test_mixing_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 30), rng.choice(["en", "en", "en", "de"]), rng.choice("aab"), 0) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, "x", None, None, 0), (9000, None, "en", "a", 0)], DOCS)
    plan = mixing.mixing_plan(docs, {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "de": 0.4}})
    assert plan.count() == docs.count()
    total = plan.agg(F.sum(F.col("tokens") * F.col("rate"))).first()[0]
    for column, value, share in (("source", "a", 0.5), ("lang", "de", 0.4)):
        own = plan.where(F.col(column) == value).agg(F.sum(F.col("tokens") * F.col("rate"))).first()[0]
        assert abs(own / total - share) < 0.01
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_small_sources_get_their_own_target(spark):
    rng = random.Random(14)
    rows = [(i, prose(rng, 30), "en", "tiny" if i < 2 else "b" if i % 4 == 0 else "a", 0) for i in range(4000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, DOCS), {"source": {"tiny": 0.01, "a": 0.5}, "topic": {}})
    drawn = {r["source"]: r["n"] for r in plan.groupBy("source").agg(F.sum(F.col("tokens") * F.col("rate")).alias("n")).collect()}
    total = sum(drawn.values())
    for source, share in (("tiny", 0.01), ("a", 0.5), ("b", 0.49)):
        assert abs(drawn[source] / total - share) < 0.003


def test_recurring_lines_go_and_own_text_stays(spark):
    rng = random.Random(7)
    notice = "Printed on 2024-01-{:02d} by the office of lost and found things in room nine"
    passage = prose(rng, 60)
    texts = []
    for i in range(8):
        lines = [prose(rng, 40) for _ in range(4)]
        lines.insert(2, notice.format(i + 1))
        if i < 2:
            lines.insert(1, passage)
        texts.append((i, "\n".join(lines)))
    copy = "\n".join(prose(rng, 40) for _ in range(3))
    texts += [(20, copy), (21, copy), (22, copy), (23, None), (24, ""), (None, notice)]
    found = {r["doc_id"]: r for r in templates.without_recurring_lines(documents(spark, texts)).collect()}
    for i, text in texts[:8]:
        own = [x for x in text.split("\n") if x != passage and not x.startswith("Printed")]
        assert found[i]["text"] == "\n".join(own) and found[i]["n_dropped"] == (2 if i < 2 else 1)
    for i, text in texts[8:]:
        assert found[i]["text"] == text and found[i]["n_dropped"] == 0


def test_a_passage_that_fills_most_of_its_carriers_goes(spark):
    rng = random.Random(17)
    passage = prose(rng, 70)
    texts = [(i, prose(rng, 30) + "\n" + passage) for i in range(3)]
    # Two edited copies of one document.
    words = [prose(rng, 90).split() for _ in range(3)]
    copies = ["\n".join(" ".join(w) for w in words)]
    words[1][50] = "edited"
    copies.append("\n".join(" ".join(w) for w in words))
    texts += [(10, copies[0]), (11, copies[1]), (12, copies[0])]
    found = {r["doc_id"]: r["text"] for r in templates.without_recurring_lines(documents(spark, texts)).collect()}
    assert found == {i: t.split("\n")[0] if i < 3 else t for i, t in texts}


def test_short_lines_and_broken_passages_go(spark):
    rng = random.Random(18)
    passage = [prose(rng, 12) for _ in range(5)]
    lone = prose(rng, 12)
    texts = []
    for i in range(20):
        lines = [prose(rng, 30), "All rights reserved.", prose(rng, 30), str(i % 2), prose(rng, 30)]
        if i < 2:
            lines += [*passage[:2], "", *passage[2:], prose(rng, 30), lone]
        if i < 3:
            lines += [prose(rng, 30), "See below."]
        texts.append((i, "\n".join(lines)))
    found = {r["doc_id"]: r["text"] for r in templates.without_recurring_lines(documents(spark, texts)).collect()}
    gone = {"All rights reserved.", *passage}
    assert found == {i: "\n".join(x for x in t.split("\n") if x not in gone) for i, t in texts}


def plain_spans(text):
    """The base patterns as plain expressions."""
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 if int(c) > 4 else 2 * int(c))
                   for i, c in enumerate(digits[::-1])) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in tests for m in re.finditer(p, text or "") if ok(m))


def test_personal_data_matches_plain_expressions(spark):
    rng = random.Random(8)
    bits = ["a@b.co", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
            "+", "7", " ", "-", "x_", "é", "🙂", "\n", "%", "00255.1.1.01"]
    texts = [(i, "".join(rng.choice(bits) for _ in range(25))) for i in range(400)]
    texts += [(900, None), (901, ""), (902, "a@b.com_x@y.org"), (903, "a" * 100_000 + "@b" + ".c" * 50_000)]
    found = identifiers.personal_data(documents(spark, texts)).select("doc_id", identifiers.span_list(False).alias("s"))
    assert {r["doc_id"]: r["s"] for r in found.collect()} == {i: plain_spans(t) for i, t in texts}


def test_contexts_of_known_keys_find_unknown_ones(spark):
    # Invented credentials.
    texts = [(i, f"uno apikey={i:02d}ab34cd56ef7890aa{i:02d} dos note: hello") for i in range(9)]
    texts += [(50, "tres apikey=Hidden-77 cuatro"), (51, "tres note: Hidden-77 cuatro")]
    found = {r["doc_id"]: r["learned"] for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], s["value"]) for s in found[50]] == [("secret", "Hidden-77")]
    assert found[51] == []


def test_words_before_known_keys_find_unknown_ones_in_prose(spark):
    # Invented credentials.
    texts = [(i, f"uno access code {i:02d}ab34cd56ef7890aa{i:02d}, dos room 1234567") for i in range(9)]
    texts += [(50, "tres access code Hidden-77. cuatro"), (51, "tres room Hidden-77 cuatro")]
    found = {r["doc_id"]: r["learned"] for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], s["start"], s["value"]) for s in found[50]] == [("secret", 17, "Hidden-77")]
    assert found[51] == []


def test_long_secrets_are_found_to_their_end(spark):
    # Invented credentials.
    signed = "Ab1-" * 50
    texts = [(i, f"token={i:02d}ab34cd56ef7890aa{i:02d}") for i in range(9)]
    texts += [(50, f"token={signed} end"), (51, "0a" * 100)]
    found = {r["doc_id"]: r["learned"] for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert [s["value"] for s in found[50]] == [signed] and [s["value"] for s in found[51]] == ["0a" * 100]


def test_numbers_that_fail_their_check_teach_nothing(spark):
    # Invented numbers; none passes the card check.
    texts = [(i, f"uno order number 41111111111111{i:02d} dos") for i in range(20, 60)]
    base = {r["doc_id"] for r in identifiers.personal_data(documents(spark, texts)).where(F.size("card") > 0).collect()}
    texts = [t for t in texts if t[0] not in base] + [(90, "tres order number 1234567 cuatro")]
    found = {r["doc_id"]: r["learned"] for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert len(found) > 20 and found[90] == []


def test_a_value_around_a_key_is_reported_whole(spark):
    # Invented credentials.
    texts = [(i, f"uno token=key-{i:02d}ab34cd56ef7890aa{i:02d} dos") for i in range(9)]
    found = {r["doc_id"]: r["learned"] for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert {i: [(s["kind"], s["value"]) for s in spans] for i, spans in found.items()} == {
        i: [("secret", text.split("=")[1][:-4])] for i, text in texts}


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(9)
    texts = [(i, "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "$ "]) for _ in range(rng.choice([0, 20, 300]))))
             for i in range(150)] + [(900, None), (901, "x y z w v u t s " * 500)]
    for row in rules.text_measures(documents(spark, texts)).collect():
        text = dict(texts)[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("n_good", [1, 10])
def test_few_good_labels_reject_nothing(spark, n_good):
    rng = random.Random(15)
    texts = [(i, prose(rng, 60)) for i in range(n_good)] + [(100 + i, prose(rng, 60).replace(" ", "#" * i + " ")) for i in range(10)]
    labels = spark.createDataFrame([(i, 1) for i in range(n_good)], "doc_id long, quality int")
    judged = rules.judge_quality(documents(spark, texts), labels).collect()
    assert all(r["kept"] and r["broken_rules"] == [] for r in judged)


def test_binomial_bound_is_exact(spark):
    from math import comb
    for n, rate, error in ((50, 0.1, 0.05), (400, 0.05, 0.01), (10, 0.1, 0.05)):
        below = 0.0
        expected = -1
        for k in range(n + 1):
            below += comb(n, k) * rate**k * (1 - rate) ** (n - k)
            if below > error:
                break
            expected = k
        assert spark.range(1).select(rules.most_rejections(F.lit(n).cast("long"), rate, error)).first()[0] == expected


def test_top_k_matches_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(900)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame([*vectors, *odd, vectors[5]], "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in topk.top_k(frame, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    cells = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    for q in range(0, 900, 20):
        scores = cells @ cells[q]
        order = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        assert found[q] == [(i, int(scores[i])) for i in order]


def test_url_parts_rules_and_reputation(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "https://example.net", "x://b.org/fr/?a", "nothing", None,
            "http://c.org?u=http://d.net/", "http://notexample.com/de/", "http://evil.org/a", "http://fine.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("evil.org", True)] * 40 + [("fine.org", False)] * 400 + [("rare.org", True), (None, True), ("", True)],
        "host string, bad boolean")
    rules_ = [reputation.Rule("net", "/", "block"), reputation.Rule("example.net", "/en/", "allow"),
              reputation.Rule("example.com", "/de/", "block"), reputation.Rule("org", "/fr/", "allow")]
    scores = reputation.host_reputation(outcomes)
    found = {r["page_id"]: r for r in reputation.judge_urls(pages, scores, rules_).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(9)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("c.org", "", None, "allow"), ("notexample.com", "/de/", None, "allow"), ("evil.org", "/a", None, "block"),
        ("fine.org", "/a", None, "allow")]
    rates = {r["host"]: r["rate"] for r in scores.collect()}
    assert rates["fine.org"] < rates["rare.org"] < 1


def test_empty_tables(spark, rank_file):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (neardup.near_duplicates(docs), neardup.one_of_each(docs), bpe.encode_documents(docs, rank_file),
                   attribution.section_token_counts(docs, rank_file), templates.without_recurring_lines(docs),
                   identifiers.personal_data(docs), rules.judge_quality(docs, labels), mixing.mixing_plan(docs),
                   topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0)):
        assert result.count() == 0
