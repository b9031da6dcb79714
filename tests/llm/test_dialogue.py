"""Conversation repair against an exhaustive search; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from lakewatch.llm import dialogue

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def cheapest(turns):
    """Least cost and least edit text, by a search over whole edit texts."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(heap, (cost + 3, audit + "I", i, following))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, following))
                if initial == following or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, initial))
    raise AssertionError


def judged(rows):
    """Faults of one conversation's ordered ``(turn, role, text)`` rows."""
    seen, faults = set(), []
    for _, role, text in rows:
        filled = text.strip(BLANK)
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen
                      else "truncated" if filled[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def expected(rows):
    faults = judged(rows)
    cost, audit = cheapest([(role[:1], fault) for (_, role, _), fault in zip(rows, faults, strict=True)])
    lines, i, last = [], 0, ""
    for letter in audit:
        if letter != "I":
            _, role, text = rows[i]
            i += 1
        if letter == "D":
            continue
        new = role if letter == "K" else {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        lines.append(f"{new}:{'' if letter == 'I' else text}")
        last = new[:1]
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(12)
    for _ in range(3000):
        turns = [(rng.choice("suaaux"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(1, 12))]
        kinds = bytes(4 if f in ("blank", "duplicate") else "sua".find(r) % 4 + (8 if f == "truncated" else 0) for r, f in turns)
        edits, end = dialogue.edits_between(kinds, dialogue.START, dialogue._END_COSTS)
        assert "".join(edits) + dialogue._END_EDITS[end] == cheapest(turns)[1]


def made_up(rng, conversations, longest):
    rows = []
    for conversation in conversations:
        turn = rng.randrange(5)
        for _ in range(rng.randrange(1, longest)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"])
            text = rng.choice([None, "", " \n", "Yes.", "No!", f"So {rng.randrange(900)}.", f"cut {rng.randrange(900)}", "é?\t"])
            rows.append((conversation, rng.choice([turn, turn, turn, None]) if longest < 40 else turn, role, text, "x"))
            turn += rng.choice([0, 1, 1, 1, 2])
    return rows


def ordered(rows):
    shaped = [(c, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows]
    shaped.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2].encode(),
                               hashlib.sha256(r[3].encode()).digest()))
    found = {}
    for conversation, *turn in shaped:
        found.setdefault(conversation, []).append(tuple(turn))
    return found


def test_reports_match_plain_python(spark):
    rng = random.Random(13)
    # One conversation is spread over several tasks.
    rows = made_up(rng, [None, *range(60)], 12) + made_up(rng, [30], 2500)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        steps = dialogue.repair_conversations(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {r["conv_id"]: tuple(r)[1:] for r in dialogue.repair_report(steps).collect()}
    assert found == {c: expected(turns) for c, turns in ordered(rows).items()}
    parts = {r["part"] for r in steps.where("conv_id = 30").select("part").distinct().collect()}
    assert len(parts) > 1
    repaired = {}
    for r in dialogue.repaired_turns(steps).orderBy("conv_id", "part", "place", "nth").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conversation, lines in repaired.items():
        assert re.fullmatch("s?(ua)+", "".join(line[0] for line in lines))
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == found[conversation][-1]


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.repair_report(dialogue.repair_conversations(df)).count() == 0
