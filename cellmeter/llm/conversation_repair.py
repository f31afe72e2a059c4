"""Repairs the order of speakers in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty turns can be inserted.

What the rest of a conversation costs depends only on the roles and faults of the turns that are left. So each
conversation is reduced to a signature, one character per turn, and the signatures are read from the end: equal
endings are one node of an automaton, which is worked out once for all conversations that end alike. A node
knows, for every state of the grammar, the least cost to go and the edit that begins the best audit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellmeter.llm.common import BATCH_ROWS, bound_batches, saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that breaks off and is not deleted.
TRUNCATED_COST = 3
SPACE = " \t\n\x0b\f\r"

#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn by its role's initial, where the grammar allows it.
STEPS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: The role that a changed or inserted turn takes, and the state after it.
FREE_TURN = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: In a signature: a turn that must go, and a turn whose role the grammar does not know.
GONE, OTHER = "x", "o"

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


@dataclass
class Node:
    """The rest of a conversation: cost to go and first edit by grammar state, and the node after its first turn."""

    costs: list[int]
    edits: list[str]
    after: Node | None
    initial: str = ""

    @classmethod
    def before(cls, turn: str, after: Node) -> Node:
        """The node of one more turn in front; ``turn`` is its character in the signature."""
        options = []
        for state in range(4):
            found = [(COSTS[DELETE] + after.costs[state], DELETE)]
            if turn != GONE:
                extra = TRUNCATED_COST * turn.isupper()
                kept = STEPS.get(turn.lower(), {}).get(state)
                if kept is not None:
                    found.append((COSTS[KEEP] + extra + after.costs[kept], KEEP))
                found.append((COSTS[REROLE] + extra + after.costs[FREE_TURN[state][1]], REROLE))
            options.append(min(found))
        return cls._with_insertions(options, after, turn.lower())

    @classmethod
    def end(cls) -> Node:
        never = (1 << 62, "~")
        return cls._with_insertions([(0, ""), never, never, (0, "")], None)

    @classmethod
    def _with_insertions(cls, options: list[tuple[int, str]], after: Node | None, initial: str = "") -> Node:
        """Inserting twice leads back to the same state, so one or two insertions are all that can help."""
        for _ in range(2):
            inserted = [(COSTS[INSERT] + options[FREE_TURN[state][1]][0], INSERT) for state in range(4)]
            options = list(map(min, options, inserted))
        costs, edits = zip(*options)
        return cls(list(costs), list(edits), after, initial)

    def audit(self) -> str:
        """The edits of the cheapest repair from the start; of equal ones, the first in ASCII order.

        The edits open in one state have different initials, so the first letter alone settles a tie.
        """
        node, state, edits = self, START, []
        while edit := node.edits[state]:
            edits.append(edit)
            if edit == KEEP:
                state = STEPS[node.initial][state]
            elif edit != DELETE:
                state = FREE_TURN[state][1]
            if edit != INSERT:
                node = node.after
        return "".join(edits)


def cheapest_repairs(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """(signature, cost, audit) of each; signatures come in the order of their reversed text.

    In that order, the nodes a signature shares with any earlier one are those shared with the last, so only one
    path of the automaton is held.
    """
    path, last = [Node.end()], ""
    for signature in signatures:
        turns = signature[::-1]
        shared = next((i for i, (x, y) in enumerate(zip(turns, last)) if x != y), min(len(turns), len(last)))
        del path[shared + 1 :]
        for turn in turns[shared:]:
            path.append(Node.before(turn, path[-1]))
        last = turns
        yield signature, path[-1].costs[START], path[-1].audit()


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """Pass each partition's rows through ``rows`` as one stream."""
    bound_batches(df.sparkSession)
    empty = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rows(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches))
        while part := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), empty)], schema=empty)

    return df.mapInArrow(run, schema)


def _schema(turns: DataFrame, columns: str) -> StructType:
    return StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])


#: The order of a conversation's turns, missing numbers first. Only equal rows tie, of which the first is no duplicate.
ORDER = ["turn", "role", "text", "duplicate"]


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``duplicate``: role and text stand earlier in the conversation."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("duplicate", seen > 1)


def summaries(marked: DataFrame) -> DataFrame:
    """Per conversation: its gaps, faults, illegal neighbours and signature."""
    core = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(core == "", "blank")
        .when(F.col("duplicate"), "duplicate")
        .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)

    def summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row[0]):
            faults, illegal, signature = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, []
            first = last = before = None
            distinct = 0
            for _, turn, initial, fault in own:
                if turn is not None:
                    first = turn if first is None else first
                    distinct += turn != last
                    last = turn
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                known = initial if initial in STEPS else OTHER
                signature.append(known if not fault else known.upper() if fault == "truncated" else GONE)
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, *faults.values(), illegal, "".join(signature)

    rows = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    return map_rows(rows, summarise, _schema(marked, SUMMARY))


def audits(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every distinct signature.

    Tasks take ranges of endings, so a node is only worked out again where a range begins.
    """
    ending = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    repairs = lambda rows: cheapest_repairs(signature for (signature,) in rows)
    return map_rows(ordered, repairs, StructType.fromDDL("signature string, cost long, audit string"))


def apply_audit(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired conversation's (role, text)."""
    state = START
    for edit in audit:
        role, text = next(turns) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = STEPS[role[0]][state]
        else:
            role, state = FREE_TURN[state]
        yield role, text


@dataclass
class Repair:
    """Stored results: the marked turns, and a row per conversation with its summary, cost and audit."""

    turns: DataFrame
    conversations: DataFrame

    def _streamed(self, of: Callable[[tuple, Iterator[tuple[str, str]]], Iterator[tuple]], columns: str) -> DataFrame:
        """``of`` each conversation: its id and the (role, text) of its repaired turns, in order."""
        head = self.conversations.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("part"))
        rows = head.unionByName(self.turns.withColumn("part", F.lit(1)), allowMissingColumns=True)
        rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)

        def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, own in groupby(rows, lambda row: row[0]):
                audit = next(own)[2]
                yield from of(conv_id, apply_audit(audit, (row[1:] for row in own)))

        return map_rows(rows.select("conv_id", "role", "text"), repair, _schema(self.turns, columns))

    def repaired_turns(self) -> DataFrame:
        """(conv_id, turn, role, text) of the repaired conversations, with turns numbered from 0."""
        numbered = lambda conv_id, turns: ((conv_id, i, *turn) for i, turn in enumerate(turns))
        return self._streamed(numbered, "turn long, role string, text string")

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256): the digest of each repaired conversation's ``role:text`` lines.

        A digest takes its text in order, so one task reads a conversation, but never holds more of it than a batch.
        """

        def digest(conv_id: object, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
            found = sha256()
            for i, (role, text) in enumerate(turns):
                found.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
            yield conv_id, found.hexdigest()

        return self._streamed(digest, "repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, missing numbers first, and by role and text where a number repeats. A missing role
    or text counts as one space, so that such a text is blank; rows without conv_id are one conversation. Blank turns and those whose
    role and text came earlier are deleted. Other columns are ignored, and an empty table gives no conversations. A long
    conversation is read as a stream; only its signature and audit, a character per turn, are held.
    """
    marked = saved(marked_turns(turns), "turns")
    found = saved(summaries(marked), "conversations")
    repaired = found.join(audits(found), "signature").select("conv_id", *found.columns[1:-1], "cost", "audit")
    return Repair(marked, saved(repaired, "repairs"))
