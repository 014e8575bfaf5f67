"""Repairing the structure of conversations at the least cost.

A well-formed conversation may open with a system turn, and then user and assistant
take turns, the assistant last; an empty one is well-formed too.  Every turn is kept,
deleted (cost 3) or given the role user or assistant (cost 2), and empty turns may be
inserted anywhere (cost 2).  Blank turns and repeated ones must go.  A turn that breaks
off in mid-sentence costs 1 more unless it is deleted.  Roles count by their first
letter.  Of the cheapest repairs, the one whose edits come first in the alphabet wins:
D(elete), I(nsert), K(eep), R(ename).

A letter says all that the costs depend on: a turn's role and its first fault.  Equal
letters in a row form a run.  What a run costs is a min-plus product of one small matrix
with itself, so a run of any length takes a few cached powers of two.  The choices are
then read off from the end costs, again in cached blocks of powers of two.

The texts of a conversation never meet in one task, only its letters do, and those are
fewer than the letters of its audit.

Rows are taken by turn, NULL turns first, rows of one turn by role and text.  A NULL role
or text counts as one space, so such a role is unknown and such a text blank; turns with
a NULL ``conv_id`` form a conversation of their own.  Only ``conv_id``, ``turn``, ``role``
and ``text`` are read.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import written
from cardledger.operators.running import running_totals

DELETE, INSERT, RENAME, BREAKS_OFF = 3, 2, 2, 1
#: Turns of one conversation whose letters are put together before the whole's.
PART = 1 << 16
#: Runs are unrolled in blocks of at most 2 to this power.
LONGEST = 16

#: A conversation so far: nothing, or its last role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each of them besides an opening system turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What it costs to end there, with turns inserted where needed.
END = (0, 2 * INSERT, INSERT, 0)

#: Letters of turns by role: sound ones, ones that break off, and ones that must go.
SOUND, BROKEN, LOST = "suax", "SUAX", "1234"
#: Characters that end no sentence and make no text.
SPACES = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def edits(letter: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: edit, cost and the state after it, in alphabetical order."""
    yield "D", DELETE, state
    if letter in LOST:
        return
    more, role = (BREAKS_OFF if letter in BROKEN else 0), KEPT.get(letter.lower())
    if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
        yield "K", more, role
    yield "R", RENAME + more, NEXT[state]


@functools.cache
def power(letter: str, k: int) -> np.ndarray:
    """Least costs from state to state over 2**k turns of one letter, insertions before them included."""
    if k:
        half = power(letter, k - 1)
        return (half[:, :, None] + half[None]).min(1)
    costs = np.full((4, 4), 1 << 40)
    for start in range(4):
        state = start
        for inserted in range(3):
            for _, cost, after in edits(letter, state):
                costs[start, after] = min(costs[start, after], inserted * INSERT + cost)
            state = NEXT[state]
    return costs


def before(letter: str, k: int, after: Costs) -> Costs:
    """The costs to go before 2**k turns, given those after them."""
    return tuple((power(letter, k) + np.array(after)).min(1).tolist())


@functools.lru_cache(1 << 14)
def choices(letter: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of 2**k equal turns from a state on, and the state they lead to."""
    if k:
        first, middle = choices(letter, k - 1, state, relative(before(letter, k - 1, after)))
        second, last = choices(letter, k - 1, middle, after)
        return first + second, last
    to_go, done = before(letter, 0, after), ""
    while True:
        found = {edit: new for edit, cost, new in edits(letter, state) if cost + after[new] == to_go[state]}
        if "D" not in found and INSERT + to_go[NEXT[state]] == to_go[state]:
            done, state = done + "I", NEXT[state]
            continue
        edit = min(found)
        return done + edit, found[edit]


def relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(letters: str) -> tuple[str, int]:
    """The audit of a conversation given by its turns' letters, and its cost."""
    blocks = []
    for letter, run in groupby(letters):
        length = sum(1 for _ in run)
        blocks += [(letter, LONGEST)] * (length >> LONGEST)
        blocks += [(letter, k) for k in range(LONGEST) if length >> k & 1]
    costs, cost = [END], 0
    for letter, k in reversed(blocks):
        now = before(letter, k, costs[-1])
        cost += min(now)
        costs.append(relative(now))
    cost += costs.pop()[NOTHING]
    audit, state = [], NOTHING
    for (letter, k), after in zip(blocks, reversed(costs)):
        done, state = choices(letter, k, state, after)
        audit.append(done)
    return "".join(audit) + "I" * (END[state] // INSERT), cost


@dataclass
class Repaired:
    """``summary`` has one row per conversation, ``turns`` one per turn of the repaired ones.

    summary: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbouring roles that may
    not follow each other), cost, audit (the edits in order).
    turns: conv_id, place and step (order), edit, role, text.
    """

    summary: DataFrame
    turns: DataFrame


def mark_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their place in the conversation, from 1, and their letter."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.struct("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"))
    placed = running_totals(rows, [F.col("turn"), F.col("role"), F.col("text")], {"place": F.lit(1)}, group=["conversation"])
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    placed = placed.withColumn("said", said)
    first = placed.groupBy("conversation", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    letters = F.when(fault == "truncated", BROKEN).when(fault.isNotNull(), LOST).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    marked = placed.join(first, ["conversation", "said"], "left")
    return marked.select("conversation", "place", "turn", "role", "text", fault.alias("fault"), F.substr(letters, kind, F.lit(1)).alias("letter"))


def _in_order(order: str, letters: str) -> Column:
    """The strings of a group put together in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, letters))), lambda row: row[letters]), "")


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = batch.column("letters").to_pylist()
        audits, costs = zip(*map(cheapest_edits, letters)) if letters else ((), ())
        roles = [row.translate(str.maketrans(BROKEN + LOST, SOUND + SOUND)) for row in letters]
        illegal = [len(row) - 1 - sum(map(("su", "ua", "au").__contains__, map("".join, pairwise(row)))) for row in roles]
        added = {"audit": pa.array(audits, pa.string()), "cost": pa.array(costs, pa.int64()), "illegal": pa.array(illegal, pa.int64())}
        yield pa.record_batch([*batch.columns, *added.values()], names=[*batch.schema.names, *added])


def _steps(letters: str, audit: str) -> Iterator[tuple[int, int, str, str | None]]:
    """Place, step, edit and new role of every turn that a repair leaves or adds."""
    place, state = 1, NOTHING
    for step, edit in enumerate(audit):
        if edit in "IR":
            state = NEXT[state]
            yield place, step, edit, ROLES[state]
        elif edit == "K":
            state = KEPT[letters[place - 1].lower()]
            yield place, step, edit, None
        place += edit != "I"


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["place", "step", "edit", "new_role"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for row in range(batch.num_rows):
            steps = _steps(batch.column("letters")[row].as_py(), batch.column("audit")[row].as_py())
            while part := list(islice(steps, PART)):
                whose = batch.column("conversation").take(pa.array([row] * len(part)))
                yield pa.record_batch([whose, *(pa.array(c, t) for c, t in zip(zip(*part), types))], names=["conversation", *names])


def repair_conversations(conversations: DataFrame) -> Repaired:
    """The cheapest repair of every conversation that has turns."""
    marked = written(mark_turns(conversations), "turns")
    key = f"conversation {marked.schema['conversation'].dataType.simpleString()}"
    # Letters are put together in parts first, so that no task takes all rows of a long conversation.
    parts = marked.groupBy("conversation", F.floor(F.col("place") / PART).alias("part")).agg(_in_order("place", "letter").alias("letters"))
    letters = parts.groupBy("conversation").agg(_in_order("part", "letters").alias("letters"))
    decided = written(letters.mapInArrow(_decide, f"{key}, letters string, audit string, cost long, illegal long"), "repairs")

    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conversation").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), *faults)
    summary = counts.join(decided, "conversation").select("conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = decided.select("conversation", "letters", "audit").mapInArrow(_unfold, f"{key}, place long, step long, edit string, new_role string")
    said = marked.select("conversation", "place", "role", "text")
    left = steps.where("edit != 'I'").join(said, ["conversation", "place"])
    added = steps.where("edit = 'I'").withColumns({"role": F.col("new_role"), "text": F.lit("")})
    columns = ["conversation.conv_id", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"), "text"]
    return Repaired(summary, left.select(*columns).unionByName(added.select(*columns)))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of the conversation's turns as lines ``role:text``, hashed as they come by in order."""
    ordered = turns.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "step")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whose, state = None, None
        for batch in batches:
            ids, done = batch.column("conv_id"), []
            for row, (step_id, line) in enumerate(zip(ids.to_pylist(), batch.column("line").to_pylist())):
                if state is None or step_id != whose:
                    if state:
                        done.append((whose, state.hexdigest()))
                    whose, state = step_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield pa.record_batch([pa.array([i for i, _ in done], ids.type), pa.array([h for _, h in done])], names=["conv_id", "sha256"])
        if state:
            yield pa.record_batch([pa.array([whose], ids.type), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
