"""Conversation repair against a search over all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from trendstream.llm.conversations import repair_plans, repaired_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen
                   else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """The cost and audit of every way to edit ``rows`` into the grammar, the least one."""
    @cache
    def best(i, written, inserts):
        found = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", _short(written)):
            found.append((0, ""))
        steps = []
        if inserts < 2:
            steps += [(3, "I", i, written + r, inserts + 1) for r in "ua"]
        if i < len(rows):
            steps.append((4, "D", i + 1, written, 0))
            if faults[i] not in ("blank", "duplicate"):
                late = 3 * (faults[i] == "truncated")
                steps.append((late, "K", i + 1, written + rows[i][0][:1].ljust(1, "?"), 0))
                steps += [(late + 3, "R", i + 1, written + r, 0) for r in "ua"]
        for cost, letter, j, text, n in steps:
            if re.fullmatch("s?(ua)*u?", text):
                more = best(j, _short(text), n)
                found.append((cost + more[0], letter + more[1]))
        return min(found, default=(10 ** 6, ""))

    def _short(text):
        return text if len(text) < 6 else text[-4:]

    return best(0, "", 0)


def _check(spark, conversations):
    rows = [(i, t, r, x) for i, turns in conversations.items() for t, r, x in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", audit string, cost int")
    plans = repair_plans(table.repartition(4)).cache()
    found = {r["conv_id"]: r for r in plans.collect()}
    digests = {r[0]: r[1] for r in repaired_digests(table, plans).collect()}
    texts = {i: [] for i in conversations}
    for r in repaired_turns(table, plans).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(texts[r["conv_id"]])
        texts[r["conv_id"]].append((r["role"], r["text"]))
    assert set(found) == set(digests) == set(conversations)
    for i, turns in conversations.items():
        turns = sorted(((t, r if r is not None else " ", x if x is not None else " ")
                        for t, r, x in turns), key=lambda x: (x[0] is not None, x))
        own = [t[1:] for t in turns]
        faults = _faults(own)
        numbers = [t[0] for t in turns if t[0] is not None]
        row = found[i]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == \
            [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                                     for a, b in zip(own, own[1:]))
        assert (row["cost"], row["audit"]) == _cheapest(tuple(own), tuple(faults)), own
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in texts[i]))
        joined = "\n".join(f"{r}:{x}" for r, x in texts[i])
        assert digests[i] == hashlib.sha256(joined.encode()).hexdigest()
        # Turns that stay keep their texts in order.
        kept = [x for (r, x), edit in zip(own, row["audit"].replace("I", "")) if edit != "D"]
        assert [x for _, x in texts[i] if x] == kept


def test_random_conversations(spark):
    rng = random.Random(4)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No?", "Perhaps", "", " \n", None, "So! ", "一。", "ok.\t", "Well. then"]
    conversations = {
        i: [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(1, 8))] for i in range(300)}
    _check(spark, conversations)


def test_long_and_common_conversations(spark):
    talk = [(t, "ua"[t % 2] == "u" and "user" or "assistant", f"Turn {t}.") for t in range(300)]
    conversations = {1: talk, 2: talk[1:], 3: talk[:-1]} | \
        {i: [(0, "user", "Hi."), (1, "assistant", "Hello.")] for i in range(10, 300)}
    _check(spark, conversations)


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    plans = repair_plans(table)
    assert plans.collect() == [] and repaired_digests(table, plans).collect() == []
    assert repaired_turns(table, plans).collect() == []
