"""Repairing the turn structure of conversations at the least cost.

Each turn becomes one letter: its role and whether it is faulty.  A conversation's letters are its
signature, and many conversations share signatures or the ends of them.  All distinct signatures form one
automaton whose nodes are their distinct endings.  From the end backwards, each node gets
the least cost of repairing what follows and the best next edit, for every state of the
role grammar, once for all conversations that end that way.

Sorting signatures by their reversed form puts equal endings next to each other, so a task keeps only the
nodes of the signature at hand and builds the others from where they branch off.

The grammar: nothing at all, or an optional system turn and then user and assistant in turn,
ending with assistant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendstream.llm.hot_keys import join_by_key
from trendstream.session import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Edits in one batch of results.
EDITS_AT_ONCE = 1 << 18
DIGESTS_AT_ONCE = 10_000

WHITE = " \t\n\v\f\r"
#: Grammar states by what was last written, with the state that each role leads to.
STATES = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
START, ENDS = 0, (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: Letter of a turn that has to go; other letters are role initials, in upper case when truncated.
GONE, OTHER_ROLE = "x", "o"


def _with_inserts(best: list[tuple]) -> list[tuple]:
    """``(cost, edits, next state)`` per state once turns may also be inserted before."""
    while True:
        better = list(best)
        for state, moves in enumerate(STATES):
            then = moves.get("u") or moves["a"]
            cost, edits, after = best[then]
            better[state] = min(best[state], (cost + INSERT, "I" + edits, after))
        if better == best:
            return best
        best = better


@cache
def end_node() -> tuple[tuple, tuple]:
    """Costs and best edits per state where no turn is left."""
    best = _with_inserts([(0 if s in ENDS else float("inf"), "", s) for s in range(len(STATES))])
    return tuple(b[0] for b in best), tuple(b[1:] for b in best)


@cache
def node(letter: str, costs: tuple) -> tuple[tuple, tuple]:
    """Costs and best edits per state at a turn, given the costs after it.

    Each choice at a state starts with another edit, so the first letter decides ties and the edits
    chosen give the least string of all cheapest ones.
    """
    best = []
    for state, moves in enumerate(STATES):
        choices = [(DELETE + costs[state], "D", state)]
        if letter != GONE:
            fault = TRUNCATED if letter.isupper() else 0
            if letter.lower() in moves:
                then = moves[letter.lower()]
                choices.append((fault + costs[then], "K", then))
            then = moves.get("u") or moves["a"]
            choices.append((fault + REROLE + costs[then], "R", then))
        best.append(min(choices))
    best = _with_inserts(best)
    return tuple(b[0] for b in best), tuple(b[1:] for b in best)


def _plans(signatures: DataFrame) -> DataFrame:
    """``signatures`` (distinct ones) with ``cost`` and ``edits``: the edits up to and with each
    turn's own, and last those after all turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last signature from its end: letters, and base cost and node of each ending.
        letters, base, nodes = "", [0], [end_node()]
        for batch in batches:
            costs, plans, first = [], [], 0
            for i, backwards in enumerate(batch.column("backwards").to_pylist()):
                shared = len(commonprefix((letters, backwards)))
                del base[shared + 1:], nodes[shared + 1:]
                for letter in backwards[shared:]:
                    after = nodes[-1][0]
                    # Costs are kept relative to the least, so equal cases are worked out once.
                    least = min(after)
                    nodes.append(node(letter, tuple(c - least for c in after)))
                    base.append(base[-1] + least)
                letters = backwards
                costs.append(base[-1] + nodes[-1][0][START])
                state, plan = START, []
                for _, best in reversed(nodes):
                    edits, state = best[state]
                    plan.append(edits)
                plans.append(plan)
                if i + 1 == len(batch) or sum(map(len, plans)) > EDITS_AT_ONCE:
                    part = batch.slice(first, len(plans))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("signature"), part.column("conversations"),
                         pa.array(costs, pa.int64()), pa.array(plans, pa.list_(pa.string()))],
                        ["signature", "conversations", "cost", "edits"])
                    costs, plans, first = [], [], i + 1

    return (signatures.withColumn("backwards", F.reverse("signature"))
            .repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(run, "signature string, conversations long, cost long, edits array<string>"))


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns' four columns; null roles and texts are one space."""
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation, its first ``fault``, ``letter`` and what the
    conversation's report counts."""
    own = Window.partitionBy("conv_id").orderBy(*_turn_order())
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    before = F.lag("role").over(own)
    numbered = turns.select(
        "*", F.row_number().over(own).alias("place"),
        F.coalesce(~F.concat(F.substring(before, 1, 1), F.substring("role", 1, 1))
                   .isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(own)))
        .alias("new_turn"))
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(ending == "", "blank")
             .when(F.row_number().over(same) > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    return (numbered.withColumn("fault", fault)
            .select("conv_id", "turn", "place", "illegal", "new_turn", "fault",
                    F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                    .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
                    .alias("letter")))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, edits``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken by
    number, nulls first, those of one number by role and text.  A turn's first fault counts: no
    text (blank), role and text of an earlier turn (duplicate), or no closing mark (truncated).  ``gaps``
    are missing turn numbers and ``illegal`` neighbours whose roles don't follow each other.

    Edits: keep a turn (free), give it the role user or assistant (3), delete it (4; blank and duplicate
    turns have to go), or insert an empty one (3); a truncated turn that stays costs 3.  ``audit`` has
    the cheapest edits' initials, the least string of several; ``edits`` has them by turn.

    A null role or text is one space, and a null conv_id is a conversation of its own.  An empty table gives an
    empty result.  Memory grows with the turns of one conversation by a few bytes each, not
    with its texts.
    """
    def count(condition):
        return F.coalesce(F.sum(condition.cast("long")), F.lit(0))

    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))
    whole = stored(
        _faults(_turns(conversations)).groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0))
            .alias("gaps"),
            *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            count(F.col("illegal")).alias("illegal"),
            F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature")),
        "signatures")
    signatures = stored(whole.groupBy("signature").agg(F.count(F.lit(1)).alias("conversations")),
                        "distinct-signatures")
    plans = stored(_plans(signatures), "plans")
    return (join_by_key(whole, plans, "signature", "conversations", whole.count())
            .withColumn("audit", F.array_join("edits", ""))
            .select(*[c for c in whole.columns if c != "signature"], "cost", "audit", "edits"))


def _apply(conversations: DataFrame, plans: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``run`` over each conversation's edits followed by its turns in order, read as a stream.

    The edits travel as a first row of the conversation, so its texts are never held together.
    """
    turns = _turns(conversations).withColumn("edits", F.lit(None).cast("array<string>"))
    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit("").alias("text"), "edits")
    return (first.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions(F.col("conv_id"), F.col("edits").isNull(), *_turn_order())
            .mapInArrow(run, schema))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, role, text`` of the repaired turns; a role of None opens a conversation."""
    edits, place, expected = [], 0, "u"

    def inserted(conv_id, marks):
        nonlocal expected
        for _ in range(marks.count("I")):
            yield conv_id, ROLES[expected], ""
            expected = "a" if expected == "u" else "u"

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "edits")),
                       strict=True):
            conv_id, role, text, plan = row
            if plan is not None:
                edits, place, expected = plan, 0, "u"
                yield conv_id, None, None
                continue
            marks = edits[place]
            yield from inserted(conv_id, marks)
            if marks[-1] != "D":
                if marks[-1] == "R":
                    role = ROLES[expected]
                yield conv_id, role, text
                expected = "a" if role[0] == "u" else "u"
            place += 1
            if place == len(edits) - 1:
                yield from inserted(conv_id, edits[place])


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of their ``repair_plans``: ``conv_id, turn, role, text``,
    turns numbered from 0.  A conversation with nothing left has no rows."""
    kind = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        held, size, turn = [], 0, 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            held.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
            turn += 1
            size += len(text) + 64
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return _apply(conversations, plans, run,
                  f"conv_id {kind.simpleString()}, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each repaired conversation's ``role:text`` lines."""
    kind = conversations.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches):
        ids, digests, opened = [], [], False
        for conv_id, role, text in _repaired(batches):
            if role is None:
                ids.append(conv_id)
                digests.append(hashlib.sha256())
                opened = False
                continue
            digests[-1].update(("\n" * opened + role + ":" + text).encode())
            opened = True
            if len(ids) > DIGESTS_AT_ONCE:
                yield batch_of(ids[:-1], digests[:-1])
                ids, digests = ids[-1:], digests[-1:]
        yield batch_of(ids, digests)

    def batch_of(ids, digests):
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type), pa.array([d.hexdigest() for d in digests], pa.string())],
            ["conv_id", "repaired_sha256"])

    return _apply(conversations, plans, run, f"conv_id {kind.simpleString()}, repaired_sha256 string")
