"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Four states tell how far one has come: nothing yet,
or after a system, user or assistant turn. Blank and repeated turns have to go;
any other may stay, change its role or go, and empty turns may be inserted.

The cheapest edits are found by divide and conquer in linear space: cost vectors
over the states, forward from the start and backward from the end, meet in the
middle, where the crossing with the cheapest and then the first edits is taken,
and both halves are solved alike. The upper levels of this recursion run on
Spark: blocks of a long conversation are summed up and later solved in separate
tasks, and only their cost vectors meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.stored import stored

#: Turn numbers in a block.
BLOCK = 4096
SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: Added for a truncated turn that is not deleted.
TRUNCATED = 3

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: Where a turn leads that keeps its role, by the first letter of the role and the state before.
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Where an inserted turn, or one with a new role, leads.
ADDED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end of a conversation.
MISSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Longest stretch of turns whose edits are remembered.
SHORT = 16


@lru_cache(None)
def _steps(mark: str, state: int) -> dict[int, tuple[int, str]]:
    """Cheapest edits of one turn by the state that they lead to, with turns inserted before it.

    A mark is the first letter of the role and the turn's fault. Every such
    edit ends at the first letter that is no insertion, so none begins another
    and edits of several turns compare like those of the first that differ.
    """
    found: dict[int, tuple[int, str]] = {}
    kept, late = KEPT.get(mark[0], {}), TRUNCATED * (mark[1] == "t")
    for inserted in range(3):
        options = [(state, DELETE, "D")]
        if mark[1] not in "bd":
            options.append((ADDED[state], REROLE + late, "R"))
            if state in kept:
                options.append((kept[state], KEEP + late, "K"))
        for to, cost, edit in options:
            option = inserted * INSERT + cost, "I" * inserted + edit
            found[to] = min(found.get(to, option), option)
        state = ADDED[state]
    return found


def _forward(marks: str, start: int) -> dict[int, tuple[int, int]]:
    """Least cost of reaching each state, and its place when the states are ordered by their edits."""
    best = {start: (0, 0)}
    for i in range(0, len(marks), 2):
        found: dict[int, tuple[int, int, str]] = {}
        for state, (before, order) in best.items():
            for to, (cost, edits) in _steps(marks[i : i + 2], state).items():
                option = before + cost, order, edits
                found[to] = min(found.get(to, option), option)
        places = {to: k for k, to in enumerate(sorted(found, key=lambda to: found[to][1:]))}
        best = {to: (found[to][0], place) for to, place in places.items()}
    return best


def _backward(marks: str, end: int) -> dict[int, int]:
    """Least cost of reaching ``end`` from each state."""
    best = {end: 0}
    for i in range(len(marks) - 2, -2, -2):
        options = {state: [cost + best[to] for to, (cost, _) in _steps(marks[i : i + 2], state).items() if to in best] for state in STATES}
        best = {state: min(costs) for state, costs in options.items() if costs}
    return best


def _halved(marks: str, start: int, end: int) -> str:
    if len(marks) == 2:
        return _steps(marks, start)[end][1]
    half = len(marks) // 4 * 2
    ahead, behind = _forward(marks[:half], start), _backward(marks[half:], end)
    meet = min(ahead.keys() & behind.keys(), key=lambda state: (ahead[state][0] + behind[state], ahead[state][1]))
    return least_edits(marks[:half], start, meet) + least_edits(marks[half:], meet, end)


_remembered = lru_cache(1 << 16)(_halved)


def least_edits(marks: str, start: int, end: int) -> str:
    """The cheapest edits from one state to another, the first in ASCII order of equals."""
    return (_remembered if len(marks) <= 2 * SHORT else _halved)(marks, start, end)


@lru_cache(1 << 16)
def _vectors(marks: str) -> tuple[list[int], list[int]]:
    """Cost and order of the edits from each state to each; a cost of -1 marks states that none reaches."""
    reached = [found.get(to, (-1, -1)) for found in (_forward(marks, start) for start in STATES) for to in STATES]
    return [cost for cost, _ in reached], [order for _, order in reached]


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column("marks").to_pylist()
        costs, orders = zip(*((_vectors if len(m) <= 2 * SHORT else _vectors.__wrapped__)(m) for m in marks)) if marks else ((), ())
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(m[::2], m[2::2])) for m in marks]
        yield pa.record_batch([*batch.columns, pa.array(illegal, pa.int64()), *(pa.array(v, pa.list_(pa.int64())) for v in (costs, orders))], names=[*batch.schema.names, "illegal", "costs", "orders"])


def _crossings(blocks: list[dict]) -> Iterator[tuple]:
    """The states between the blocks of one conversation."""
    behind = [{state: n * INSERT for state, n in MISSING.items()}]
    for block in reversed(blocks):
        costs = [block["costs"][4 * state : 4 * state + 4] for state in STATES]
        behind.append({state: min(c + behind[-1][to] for to, c in enumerate(costs[state]) if c >= 0) for state in STATES})
    state, last = EMPTY, ""
    for k, block in enumerate(blocks):
        costs, orders = (block[v][4 * state : 4 * state + 4] for v in ("costs", "orders"))
        after = behind[len(blocks) - 1 - k]
        to = min((to for to in STATES if costs[to] >= 0), key=lambda to: (costs[to] + after[to], orders[to]))
        missing = MISSING[to] if k == len(blocks) - 1 else 0
        illegal = int(k > 0 and last + block["first"] not in ("su", "ua", "au"))
        yield block["conv_id"], block["block"], state, to, missing, costs[to] + missing * INSERT, illegal
        state, last = to, block["last"]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the blocks of each conversation, which follow each other."""
    blocks, names = [], ["conv_id", "block", "start", "end", "missing", "cost", "between"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if blocks and blocks[0]["conv_id"] != row["conv_id"]:
                rows += _crossings(blocks)
                blocks = []
            blocks.append(row)
        # The last conversation may go on, so it waits; without rows there is none.
        kind = batch.schema.field("conv_id").type
        yield _rows(rows, kind, names)
    if blocks:
        yield _rows([*_crossings(blocks)], kind, names)


def _rows(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, kind if k == 0 else pa.int64()) for k, c in enumerate(columns)], names=names)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits = [least_edits(*each) + "I" * n for *each, n in zip(*(batch.column(c).to_pylist() for c in ("marks", "start", "end", "missing")))]
        yield pa.record_batch([*batch.columns, pa.array(edits, pa.string())], names=[*batch.schema.names, "edits"])


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with their block and the digest that orders turns of one number and role."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 52)))
    return filled.withColumns({"block": block, "digest": F.sha2("text", 256)})


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find the faults and the cheapest edits of ``turns(conv_id, turn, role, text, ...)``.

    Turns are taken by number, null first, then by role and digest of the text.
    A null role or text is empty. The first fault of a turn counts: blank (white
    space only), duplicate (same role and text as an earlier turn of the
    conversation), truncated (ends in none of ``.!?``). The result is stored: one row per conversation and
    block of turn numbers, with the edits of its turns: K keeps, R changes the
    role, D deletes, and each I inserts an empty turn before the next. ``report``
    and ``repaired_turns`` read it.
    """
    text = F.rtrim("text", F.lit(SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    end = F.substring(text, -1, 1)
    facts = _keyed(turns).select("conv_id", "block", "turn", "role", "digest", (text == "").alias("blank"), end.isin(*".!?").alias("ended"), F.substring("role", 1, 1).alias("initial"))
    facts = facts.withColumn("copy", copy)
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(F.col("ended"), "-").otherwise("t")
    mark = F.concat(F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("?"), fault)
    rows = facts.select("conv_id", "block", "turn", fault.alias("fault"), F.struct("turn", "role", "digest", "copy", mark.alias("mark")).alias("row"))
    count = lambda kind: F.count_if(F.col("fault") == kind)
    blocks = rows.groupBy("conv_id", "block").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["mark"]), "").alias("marks"),
        F.size(F.collect_set("turn")).alias("numbers"),
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
    )
    blocks = stored(blocks.mapInArrow(_summed_up, f"{_fields(blocks)}, illegal long, costs array<long>, orders array<long>"), "conversation-blocks")

    kind = turns.schema["conv_id"].dataType.simpleString()
    vectors = blocks.select("conv_id", "block", "costs", "orders", F.substring("marks", 1, 1).alias("first"), F.substring("marks", -2, 1).alias("last"))
    vectors = vectors.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    chained = vectors.mapInArrow(_chained, f"conv_id {kind}, block long, start long, end long, missing long, cost long, between long")
    own = blocks.drop("costs", "orders").alias("b").join(chained.alias("c"), (F.col("b.block") == F.col("c.block")) & F.col("b.conv_id").eqNullSafe(F.col("c.conv_id")))
    own = own.select("b.*", "start", "end", "missing", "cost", "between")
    return stored(own.mapInArrow(_solved, f"{_fields(own)}, edits string").drop("marks", "missing"), "conversation-edits")


def report(plan: DataFrame) -> DataFrame:
    """Per conversation of a plan its faults, and the edits that repair it with their cost.

    Returns conv_id, gaps (numbers missing between the first and last turn),
    blank, duplicate, truncated, illegal (neighbours whose roles do not follow
    each other), cost and edits.
    """
    total = lambda column: F.sum(column).cast("long")
    gaps = F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0).cast("long"))
    edits = F.transform(F.sort_array(F.collect_list(F.struct("block", "edits"))), lambda b: b["edits"])
    return plan.groupBy("conv_id").agg(
        gaps.alias("gaps"),
        *(total(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        total(F.col("illegal") + F.col("between")).alias("illegal"),
        total("cost").alias("cost"),
        F.array_join(edits, "").alias("edits"),
    )


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits of each block to the turns that follow them."""
    names = ["conv_id", "block", "place", "turn", "role", "text", "edit"]
    rows: list[tuple] = []
    owner, edits, at, state, place = None, "", 0, EMPTY, 0

    def add(turn: int | None, role: str | None, text: str, edit: str) -> None:
        nonlocal state, place
        state = KEPT[role[0]][state] if edit == "K" else ADDED[state]
        rows.append((*owner, place, turn, role if edit == "K" else ROLES[state], text, edit))
        place += 1

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            add(None, None, "", "I")
            at += 1

    def written(kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 3, *[pa.string()] * 3]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names=names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, block, turn, role, text, planned, start in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "turn", "role", "text", "edits", "start"))):
            if planned is not None:
                insert()
                owner, edits, at, state, place = (conv_id, block), planned, 0, start, 0
                continue
            insert()
            if edits[at] != "D":
                add(turn, role, text, edits[at])
            at += 1
        yield written(kind)
        rows = []
    insert()
    if rows:
        yield written(kind)


def repaired_turns(turns: DataFrame, plan: DataFrame, whole: bool = False) -> DataFrame:
    """The turns that remain, with their new roles, and the inserted ones.

    Returns conv_id, block and place (the order within a conversation), turn
    (null where inserted), role, text and edit (K, R or I). Blocks of a long
    conversation are repaired in separate tasks; with ``whole``, a conversation's
    turns follow each other in one partition, to be read as a stream.
    """
    none = lambda kind: F.lit(None).cast(kind)
    texts = _keyed(turns).select("conv_id", "block", "turn", "role", "digest", "text", none("string").alias("edits"), none("long").alias("start"))
    plans = plan.select("conv_id", "block", none("long").alias("turn"), none("string").alias("role"), none("string").alias("digest"), none("string").alias("text"), "edits", "start")
    rows = texts.unionByName(plans).repartition("conv_id", *([] if whole else ["block"]))
    rows = rows.sortWithinPartitions("conv_id", "block", F.asc_nulls_last("edits"), F.asc_nulls_first("turn"), "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_applied, f"conv_id {kind}, block long, place long, turn long, role string, text string, edit string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner, digest, kind = None, None, pa.null()
    written = lambda rows: pa.record_batch([pa.array([c for c, _ in rows], kind), pa.array([d.hexdigest() for _, d in rows], pa.string())], names=["conv_id", "sha256"])
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if digest and conv_id == owner:
                digest.update(b"\n" + line)
                continue
            if digest:
                done.append((owner, digest))
            owner, digest = conv_id, hashlib.sha256(line)
        yield written(done)
    if digest:
        yield written([(owner, digest)])


def repaired_digests(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its ``role:text`` joined by line feeds.

    The digest reads a conversation in order, so one task streams through it.
    Conversations without turns are absent. Returns conv_id and sha256.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return repaired_turns(turns, plan, whole=True).mapInArrow(_hashed, f"conv_id {kind}, sha256 string")
