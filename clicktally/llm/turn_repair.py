"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. On the way through
its turns a conversation is in one of four states: nothing yet, after the system turn, after a user, after an assistant. Each
turn may be kept, given another role or deleted, and empty turns may be put in before it; that is a small table of costs
between the states.

The edits are found by Hirschberg's divide and conquer: costs from the start and costs to the end meet in the middle of the
conversation, the cheapest state there is fixed, and both halves are solved in the same way. Only two rows of four costs are
held at a time. A run of turns has such a table too, so a conversation of any length is first solved between its pieces, in
terms of their tables, and then within each piece, where its turns lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.frames import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: How many empty turns lead from one state to another.
INSERTS = {START: {START: 0, USER: 1, ASSISTANT: 2}, SYSTEM: {SYSTEM: 0, USER: 1, ASSISTANT: 2}, USER: {USER: 0, ASSISTANT: 1}, ASSISTANT: {ASSISTANT: 0, USER: 1}}
#: Where a turn with this initial leads, from each state that allows it.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INITIALS, FAULTS = "sua?", ("", "truncated", "blank", "duplicate")

#: For each state a turn or a run of turns starts in: the cost of reaching each state, and the rank of its edits in ASCII order.
Table = tuple[tuple[tuple[int, int, int], ...], ...]


@lru_cache(None)
def edits_of(code: str) -> dict[int, dict[int, tuple[int, str]]]:
    """The cheapest way to take one turn from a state to another: cost and edits (I, then D, K or R). A letter says all that matters of the turn."""
    fault, initial = FAULTS[(ord(code) - 65) // 4], INITIALS[(ord(code) - 65) % 4]
    ways: dict[int, dict[int, tuple[int, str]]] = {state: {} for state in range(4)}
    for state in range(4):
        for before, n in INSERTS[state].items():
            options = [(before, DELETE, "D")]
            if fault in ("", "truncated"):
                more = TRUNCATED if fault else 0
                options += [(FOLLOWS[initial][before], KEEP + more, "K")] if before in FOLLOWS.get(initial, {}) else []
                options += [(FOLLOWS[role][before], REROLE + more, "R") for role in "ua" if before in FOLLOWS[role]]
            for after, cost, letter in options:
                way = (n * INSERT + cost, "I" * n + letter)
                ways[state][after] = min(way, ways[state].get(after, way))
    return ways


def ranked(ways: dict[int, tuple]) -> tuple[tuple[int, int, int], ...]:
    """(state, cost, rank) from costs and anything that orders the edits."""
    order = sorted(ways, key=lambda after: ways[after][1:])
    return tuple((after, ways[after][0], rank) for rank, after in enumerate(order))


@lru_cache(None)
def turn_table(code: str) -> Table:
    return tuple(ranked(edits_of(code)[state]) for state in range(4))


def forward(steps: list[Table], enter: int) -> tuple[tuple[int, int, int], ...]:
    """The cheapest costs from a state over all steps, and how the edits of each compare.

    Edits up to a turn end with that turn's, so none of them begins another; comparing piece by piece compares the whole.
    """
    costs = ((enter, 0, 0),)
    for table in steps:
        ways: dict[int, tuple] = {}
        for state, cost, rank in costs:
            for after, more, next_rank in table[state]:
                way = (cost + more, rank, next_rank)
                if after not in ways or way < ways[after]:
                    ways[after] = way
        costs = ranked(ways)
    return costs


def backward(steps: list[Table], leave: int) -> dict[int, int]:
    """The cheapest costs from each state over all steps to a state."""
    costs = {leave: 0}
    for table in reversed(steps):
        reached = {state: [more + costs[after] for after, more, _ in table[state] if after in costs] for state in range(4)}
        costs = {state: min(ways) for state, ways in reached.items() if ways}
    return costs


def crossings(steps: list[Table], enter: int, leave: int) -> list[int]:
    """The state after each step on the cheapest way; of equally cheap ones, that with the least edits in ASCII order."""
    if len(steps) < 2:
        return [leave] * len(steps)
    middle = len(steps) // 2
    rest = backward(steps[middle:], leave)
    state = min((cost + rest[state], rank, state) for state, cost, rank in forward(steps[:middle], enter) if state in rest)[2]
    return crossings(steps[:middle], enter, state) + crossings(steps[middle:], state, leave)


def last_state(costs: tuple[tuple[int, int, int], ...]) -> tuple[int, int]:
    """In which state to end, and how many empty turns to put in after the last turn."""
    tail = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    return min((cost + INSERT * tail[state], rank, state, tail[state]) for state, cost, rank in costs)[2:]


@lru_cache(1 << 16)
def _short_edits(codes: str, enter: int, leave: int) -> tuple[str, ...]:
    states = crossings([turn_table(c) for c in codes], enter, leave)
    return tuple(edits_of(c)[a][b][1] for c, a, b in zip(codes, [enter, *states], states, strict=False))


def piece_edits(codes: str, enter: int, leave: int) -> tuple[str, ...]:
    """The edits of each turn of a piece between two states: empty turns put in before it (I), then D, K or R."""
    return (_short_edits if len(codes) <= 32 else _short_edits.__wrapped__)(codes, enter, leave)


@lru_cache(1 << 16)
def _short_table(codes: str) -> list[int]:
    """The table of a piece as 32 numbers, cost and rank for each pair of states; -1 where there is no way."""
    steps, flat = [turn_table(c) for c in codes], [-1] * 32
    for enter in range(4):
        for leave, cost, rank in forward(steps, enter):
            flat[8 * enter + 2 * leave : 8 * enter + 2 * leave + 2] = [cost, rank]
    return flat


def piece_table(codes: str) -> list[int]:
    return (_short_table if len(codes) <= 32 else _short_table.__wrapped__)(codes)


def as_table(flat: list[int]) -> Table:
    return tuple(tuple((b, flat[8 * a + 2 * b], flat[8 * a + 2 * b + 1]) for b in range(4) if flat[8 * a + 2 * b] >= 0) for a in range(4))


def apply_edits(edits: tuple[str, ...], tail: int, roles: list[str], texts: list[str], enter: int) -> tuple[list[str], list[str]]:
    """Roles and texts of a piece after its edits; the state tells which role comes next."""
    out_roles, out_texts, state = [], [], enter

    def put(text: str, role: str = "") -> None:
        nonlocal state
        role = role or ("assistant" if state == USER else "user")
        state = FOLLOWS[role[0]][state]
        out_roles.append(role)
        out_texts.append(text)

    for edit, role, text in zip(edits, roles, texts, strict=True):
        for _ in edit[:-1]:
            put("")
        if edit[-1] != "D":
            put(text, role if edit[-1] == "K" else "")
    for _ in range(tail):
        put("")
    return out_roles, out_texts


def ordered_pieces(turns: DataFrame) -> DataFrame:
    """The turns in order, in pieces of one conversation: ``conv_id``, ``piece`` (a rising number), ``codes`` (a letter for each turn), ``roles``, ``texts``.

    Turns are sorted by range, so a conversation may lie in many tasks, and a piece ends with its batch.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = saved(rows.withColumn("same", F.struct(F.xxhash64("role", "text"), F.xxhash64("text", "role", F.lit(1)))), "turns")
    order = F.struct("turn", "role", "same", "row")
    first = rows.groupBy("conv_id", "same").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.col("conv_id").alias("of"), F.col("same").alias("copy"), F.col("first.row").alias("first"))
    again = rows.select("conv_id", "same", "row").join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("copy"))).where("row != first")
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", 2).when(F.col("again").isNotNull(), 3).when(~last.isin(".", "!", "?"), 1).otherwise(0)
    initial = F.coalesce(F.array_position(F.lit(list(INITIALS[:3])), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when(initial > 0, initial - 1).otherwise(3)
    marked = rows.join(again.select("row", F.lit(True).alias("again")), "row", "left").withColumn("code", (65 + 4 * fault + initial).cast("tinyint"))
    keys = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "same", "row")]
    marked = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).select("conv_id", "turn", "role", "text", "code")
    schema = "conv_id long, piece long, codes string, roles array<string>, texts array<string>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            ids, nulls = np.asarray(pc.fill_null(batch["conv_id"], 0)), np.asarray(pc.is_null(batch["conv_id"]))
            starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (nulls[1:] != nulls[:-1])])
            bounds = np.r_[starts, len(batch)].astype(np.int32)
            codes = bytes(np.asarray(batch["code"]).astype(np.uint8)).decode()
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays([batch[c]])) for c in ("role", "text")]
            columns = [batch["conv_id"].take(pa.array(starts)), pa.array(piece + np.arange(len(starts))), pa.array([codes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["conv_id", "piece", "codes", "roles", "texts"])
            piece += len(starts)

    return marked.mapInArrow(cut, schema)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The rows of each conversation, one after the other, from batches sorted by ``conv_id``."""
    return groupby((row for batch in batches for part in range(0, len(batch), 256) for row in batch.slice(part, 256).to_pylist()), lambda row: row["conv_id"])


def gathered(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a fixed size."""
    fields = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in schema.split(", ")])
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), fields, strict=True)], schema=fields)


def together(pieces: DataFrame) -> DataFrame:
    """All pieces of a conversation in one task, in order; they are read there one by one."""
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")


def plan_pieces(pieces: DataFrame) -> DataFrame:
    """For each piece the states it starts and ends in, how many empty turns follow it (``tail``), its ``cost`` and its ``illegal`` neighbours, that before it included."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"].to_pylist()
            initials = ["".join(INITIALS[(ord(c) - 65) % 4] for c in run) for run in codes]
            illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(run, run[1:], strict=False)) for run in initials]
            columns = [pa.array([piece_table(run) for run in codes], pa.list_(pa.int64())), pa.array([run[0] + run[-1] for run in initials], pa.string()), pa.array(illegal, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], *columns], ["conv_id", "piece", "costs", "ends", "illegal"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in conversations(batches):
            names, steps, illegal, before = [], [], [], ""
            for row in rows:
                names.append(row["piece"])
                steps.append(as_table(row["costs"]))
                illegal.append(row["illegal"] + (before != "" and before + row["ends"][0] not in ("su", "ua", "au")))
                before = row["ends"][1]
            end, tail = last_state(forward(steps, START))
            leave = crossings(steps, START, end)
            enter = [START, *leave[:-1]]
            tails = [0] * (len(steps) - 1) + [tail]
            costs = [next(cost for state, cost, _ in step[a] if state == b) + INSERT * t for step, a, b, t in zip(steps, enter, leave, tails, strict=True)]
            yield from zip(names, enter, leave, tails, costs, illegal, strict=True)

    tables = together(pieces.select("conv_id", "piece", "codes").mapInArrow(measured, "conv_id long, piece long, costs array<long>, ends string, illegal long"))
    schema = "piece long, enter long, leave long, tail long, cost long, illegal long"
    return tables.mapInArrow(lambda batches: gathered(planned(batches), schema), schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations in pieces: ``conv_id``, ``piece``, ``roles`` and ``texts`` after the edits, and what was found and done.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by number, null first, and those of one number by
    role and then in a fixed order. A turn is blank without any character other than space, tab and line ends, a duplicate if role and text occurred before, and truncated if
    its last such character is not ``.``, ``!`` or ``?``; the first of these counts. Blank and duplicate turns are deleted, a truncated one costs 3 more if it stays. Null
    roles and texts count as empty; a turn without a role gets one or goes. Turns without ``conv_id`` are one conversation.

    ``codes`` has a letter for each turn as it was, ``audit`` the edits: K for a turn kept, R for one with a new role, D for one deleted, I for one put in.
    """
    pieces = saved(ordered_pieces(turns), "pieces")
    whole = pieces.join(plan_pieces(pieces), "piece")
    schema = "conv_id long, piece long, codes string, audit string, cost long, illegal long, roles array<string>, texts array<string>"

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part, audits, roles, texts = batch.slice(at, 64), [], [], []
                for row in part.to_pylist():
                    edits = piece_edits(row["codes"], row["enter"], row["leave"])
                    audits.append("".join(edits) + "I" * row["tail"])
                    new = apply_edits(edits, row["tail"], row["roles"], row["texts"], row["enter"])
                    roles.append(new[0])
                    texts.append(new[1])
                columns = [pa.array(audits, pa.string()), part["cost"], part["illegal"], pa.array(roles, pa.list_(pa.string())), pa.array(texts, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([part["conv_id"], part["piece"], part["codes"], *columns], [c.split()[0] for c in schema.split(", ")])

    return whole.mapInArrow(edited, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cost, the edits (``audit``) and a digest of the repaired ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the smallest and the largest. The text of a conversation is hashed piece by piece as it is read.
    """
    number = lambda c: c.cast("decimal(20,0)")
    missing = number(F.max("turn")) - number(F.min("turn")) + 1 - number(F.count_distinct("turn"))
    gaps = turns.groupBy(F.col("conv_id").cast("long").alias("of")).agg(F.when(missing > 0, F.least(missing, number(F.lit((1 << 63) - 1)))).otherwise(0).cast("long").alias("gaps"))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = "conv_id long, " + ", ".join(f"{c} {'long' if i < 5 else 'string'}" for i, c in enumerate(names))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in conversations(batches):
            faults, illegal, cost, audit, digest, line_end = np.zeros(4, int), 0, 0, [], hashlib.sha256(), b""
            for row in rows:
                faults += np.bincount((np.frombuffer(row["codes"].encode(), np.uint8) - 65) // 4, minlength=4)
                illegal, cost = illegal + row["illegal"], cost + row["cost"]
                audit.append(row["audit"])
                for role, text in zip(row["roles"], row["texts"], strict=True):
                    digest.update(line_end + f"{role}:{text}".encode())
                    line_end = b"\n"
            yield conv_id, int(faults[2]), int(faults[3]), int(faults[1]), illegal, cost, "".join(audit), digest.hexdigest()

    report = together(repair_turns(turns)).mapInArrow(lambda batches: gathered(told(batches), schema), schema)
    return report.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", *names)
