"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A well-formed conversation is empty, or has user and assistant take turns,
perhaps after one system message.  Each turn becomes a symbol for its role and
its first fault, and a conversation the word of its symbols.  Words that end
alike share one automaton: its nodes are the distinct endings.  How cheaply the
rest of a conversation can be mended depends only on its ending and on what the
grammar expects next, so this is worked out once per node and grammar state,
whichever conversation comes first.

Spark sorts the words by their reversed text.  Neighbours then share the nodes
of their common ending, a task holds only the nodes of one word, and a word that
very many conversations have is spread over several tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.portions import in_portions
from payrisk.llm.tables import written

SPACES = " \t\n\x0b\x0c\r"
#: Initials of the known roles, then any other role; and what can be wrong with a turn.
ROLES = "sua?"
FAULTS = ("sound", "truncated", "blank", "duplicate")
#: One symbol per role and fault.
SYMBOLS = "abcdefghijklmnop"
MEANING = {s: (ROLES[i // len(FAULTS)], FAULTS[i % len(FAULTS)]) for i, s in enumerate(SYMBOLS)}
LEGAL_PAIRS = {"su", "ua", "au"}

#: Grammar states: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The role that each state expects (a system message may open, too), and where that leads.
EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3


class Step(NamedTuple):
    """The best edit in a state: the cost from here to the end, the edit, and the state after it.

    Steps of equal cost differ in their edit, so comparing steps also finds the first audit in ASCII order.
    """

    cost: float
    edit: str
    state: int


Node = tuple[Step, Step, Step, Step]


def after_keeping(state: int, role: str) -> int | None:
    """The state after a turn of ``role`` (an initial) that stays as it is, if it may."""
    if state == START and role == "s":
        return SYSTEM
    expected, following = EXPECTED[state]
    return following if expected[0] == role else None


def with_inserts(best: list[Step]) -> Node:
    """Let each state also insert the turn it expects, as often as that pays."""
    changed = True
    while changed:
        changed = False
        for state in range(4):
            following = EXPECTED[state][1]
            step = Step(INSERT_COST + best[following].cost, INSERT, following)
            if step < best[state]:
                best[state], changed = step, True
    return tuple(best)


def end_node() -> Node:
    """What is left to do after the last turn."""
    return with_inserts([Step(0 if s in ENDS else float("inf"), "", s) for s in range(4)])


def node_before(node: Node, symbol: str) -> Node:
    """The node of an ending that has one more turn, ``symbol``, before ``node``."""
    role, fault = MEANING[symbol]
    best = []
    for state in range(4):
        steps = [Step(DELETE_COST + node[state].cost, DELETE, state)]
        if fault in ("sound", "truncated"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            if (kept := after_keeping(state, role)) is not None:
                steps.append(Step(extra + node[kept].cost, KEEP, kept))
            following = EXPECTED[state][1]
            steps.append(Step(extra + REROLE_COST + node[following].cost, REROLE, following))
        best.append(min(steps))
    return with_inserts(best)


def audit(nodes: list[Node]) -> str:
    """The cheapest edits of a word whose endings, shortest first, have these ``nodes``."""
    edits, state, at = [], START, len(nodes) - 1
    while step := nodes[at][state]:
        if not step.edit:
            return "".join(edits)
        edits.append(step.edit)
        state = step.state
        if step.edit != INSERT:
            at -= 1


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add counts, cost and audit to words that come sorted by their reversed text."""
    nodes, last, result = [end_node()], "", None
    for batch in batches:
        rows = []
        for ending in batch.column("ending").to_pylist():
            if result is None or ending != last:
                shared = len(os.path.commonprefix([ending, last]))
                del nodes[shared + 1:]
                for symbol in ending[shared:]:
                    nodes.append(node_before(nodes[-1], symbol))
                last, meanings = ending, [MEANING[s] for s in reversed(ending)]
                faults = [fault for _, fault in meanings]
                illegal = sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(meanings, meanings[1:]))
                result = (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal,
                          int(nodes[-1][START].cost), audit(nodes))
            rows.append(result)
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        columns = [pa.array(c, pa.string() if n == "audit" else pa.int64())
                   for n, c in zip(names, list(zip(*rows)) or [()] * len(names))]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns],
                                         names=["conv_id", "gaps", *names])


class Repair:
    """Applies an audit to the turns of a conversation, which come one by one, and hashes what results."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, START
        self.hash, self.begun = hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.hash.update(("\n" * self.begun + f"{role}:{text}").encode())
        self.begun = True

    def insert(self) -> None:
        """Write the turns that are inserted here."""
        while self.edits[self.at:self.at + 1] == INSERT:
            role, self.state = EXPECTED[self.state]
            self._write(role, "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == KEEP:
            self.state = after_keeping(self.state, role[:1])
            self._write(role, text)
        elif edit == REROLE:
            role, self.state = EXPECTED[self.state]
            self._write(role, text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each repaired conversation; its plan comes first, its turns follow in order."""
    plan, repair = None, None
    for batch in (part for whole in batches for part in in_portions(whole, "text")):
        done = []
        plans = batch.column("plan")
        for i, (role, text) in enumerate(zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())):
            if plans[i].is_valid:
                if plan is not None:
                    done.append(plan | {"repaired_sha256": repair.digest()})
                plan = plans[i].as_py()
                repair = Repair(plan["audit"])
            else:
                repair.turn(role, text)
        if done:
            yield pa.RecordBatch.from_pylist(done, _results(batch))
    if plan is not None:
        yield pa.RecordBatch.from_pylist([plan | {"repaired_sha256": repair.digest()}], _results(batch))


def _results(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([*batch.schema.field("plan").type, pa.field("repaired_sha256", pa.string())])


def turn_symbols(turns: DataFrame) -> DataFrame:
    """Add to each turn its ``place`` in the conversation and the ``symbol`` of its role and first fault.

    Turns stand in the order of ``turn`` (null first), then of role and text.
    """
    text = F.col("text")
    numbered = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    words = F.rtrim(text, F.lit(SPACES))
    fault = (F.when(words == "", 2).when(F.col("again"), 3)
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (numbered.withColumn("again", again)
            .withColumn("symbol", F.substring(F.lit(SYMBOLS), role * len(FAULTS) + fault + 1, F.lit(1))).drop("again"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Keeping a turn is free.  Giving it the other role or inserting an empty turn
    costs 3, deleting it 4; a turn that is cut off costs 3 more unless it is
    deleted, and blank turns and repeats must be deleted.  Of equally cheap
    repairs the one whose audit comes first in ASCII order is taken.

    Returns per conversation ``gaps`` (numbers missing between its turns), the
    counts of ``blank``, ``duplicate`` and ``truncated`` turns (by their first
    fault) and of ``illegal`` neighbours, ``cost``, ``audit`` (an initial per
    edit) and ``repaired_sha256`` (of ``role:text`` lines).

    ``conversations`` may name more ids, which have no turns.  Null roles and
    texts count as one space, a null id as an id, and turns without a number
    come first.  A role with an unknown or no initial fits nowhere.  Other
    columns are not read.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    placed = written(turn_symbols(turns.select("conv_id", "turn", space("role"), space("text"))), "conversation_turns")
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))
    found = placed.select("conv_id", "place", "symbol", "turn", (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before)).alias("new"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    in_order = F.transform(F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "symbol")))),
                           lambda x: x["symbol"])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long")
    words = found.groupBy("conv_id").agg(F.reverse(F.array_join(in_order, "")).alias("ending"), gaps.alias("gaps"))
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = (written(words, "conversation_words").repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
             .mapInArrow(_plan, f"{key}, {counts}"))
    lines = placed.select("conv_id", "place", "role", "text").unionByName(
        plans.select("conv_id", F.lit(0).alias("place"), F.struct("*").alias("plan")), allowMissingColumns=True)
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("role", "text", "plan")
            .mapInArrow(_repair, f"{key}, {counts}, repaired_sha256 string"))
