"""Repair of conversation structure: the cheapest edits to an alternating dialogue.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Rows are kept, given another role, deleted, or
turns are inserted. The cost to go from each of the four states of that grammar
is a short vector whose entries differ by a bounded amount, so only a few
vectors exist up to a constant. Tables give, for every such vector and every
block of four rows, the vector before the block (the method of the four Russians):
a conversation is costed from its end to its start one lookup a block. Then its
blocks are expanded row by row from the start, taking at each row the first edit
by letter that is still cheapest, which settles ties.

Conversations are cut into segments of bounded length. Long ones are costed per
segment for each pair of states, and only these few numbers are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import ROW, Scratch

SEGMENT = 4096
BLOCK = 4
SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
NEVER = 1 << 40

# States: nothing yet, after a system, a user, an assistant turn; and where a turn leads from each.
STARTED, DONE = 0, (0, 3)
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
OUTPUT = {0: "u", 1: "u", 2: "a", 3: "u"}  # role of a new or changed turn
ROLES = {"u": "user", "a": "assistant"}
# A row is a symbol: its role (system, user, assistant, other), +4 if it is cut off, or 8 if it must go.
KINDS, MUST_GO, SYMBOLS = "sua-", 8, 9


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[AFTER[OUTPUT[s]][s]]) for s, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row in a state as (letter, cost, next state), in order of the letters."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        extra, kind = CUT_OFF * (symbol // 4), KINDS[symbol % 4]
        if state in AFTER.get(kind, ()):
            found.append(("K", extra, AFTER[kind][state]))
        found.append(("R", extra + REROLE, AFTER[OUTPUT[state]][state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to go before a row, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(4)])


def _normal(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    least = min(costs)
    return tuple(c - least if c < NEVER else NEVER for c in costs), least


class Tables:
    """All normalised cost vectors, their transitions by row and by block, and the edits they imply."""

    def __init__(self) -> None:
        self.end = _with_inserts([0 if s in DONE else NEVER for s in range(4)])
        targets = [_with_inserts([0 if s == t else NEVER for s in range(4)]) for t in range(4)]
        self.vectors = list(dict.fromkeys(_normal(v)[0] for v in (self.end, *targets)))
        self.number = {v: i for i, v in enumerate(self.vectors)}
        to, add = [], []
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                before, least = _normal(_before(symbol, vector))
                if before not in self.number:
                    self.number[before] = len(self.vectors)
                    self.vectors.append(before)
                to.append(self.number[before])
                add.append(least)
        self.row_to = np.array(to).reshape(-1, SYMBOLS)
        block_to, block_add = self.row_to, np.array(add).reshape(-1, SYMBOLS)
        self.row_add, length = block_add, 1
        while length < BLOCK:  # two blocks in a row make one of twice the length; the later one comes first
            later_to, later_add = block_to[:, None, :], block_add[:, None, :]
            earlier = np.arange(block_to.shape[1])[None, :, None]
            joined = block_to[later_to, earlier], later_add + block_add[later_to, earlier]
            block_to, block_add = (x.reshape(len(x), -1) for x in joined)
            length *= 2
        self.block_to, self.block_add = block_to, block_add
        self.choices: dict[tuple[int, int, int], tuple[str, int]] = {}

    def boundaries(self, symbols: np.ndarray, after: int) -> tuple[list[int], int]:
        """Vector after each block, first block first, then the vector before all; and the cost added in all."""
        head = len(symbols) % BLOCK
        blocks = symbols[head:].reshape(-1, BLOCK).astype(np.int64) @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
        found, cost = [after], 0
        for block in blocks[::-1].tolist():
            cost += int(self.block_add[after, block])
            after = int(self.block_to[after, block])
            found.append(after)
        for symbol in symbols[:head][::-1].tolist():
            cost += int(self.row_add[after, symbol])
            after = int(self.row_to[after, symbol])
        return [after, *found[::-1]], cost

    def choice(self, after: int, symbol: int, state: int) -> tuple[str, int]:
        """Edits up to and including a row, and the state they lead to."""
        key = after, symbol, state
        if key not in self.choices:
            vector, letters = self.vectors[after], ""
            before = _before(symbol, vector)
            while not letters or letters[-1] == "I":
                options = [(letter, cost + vector[to], to) for letter, cost, to in _edits(symbol, state)]
                to = AFTER[OUTPUT[state]][state]
                options = sorted([*options, ("I", INSERT + before[to], to)])
                letter, _, state = next(o for o in options if o[1] == before[state])
                letters += letter
            self.choices[key] = letters, state
        return self.choices[key]

    def trace(self, symbols: np.ndarray, after: int, state: int) -> tuple[list[str], int]:
        """The cheapest edits of each row, inserted turns before it included; least by letter among equals."""
        bounds, _ = self.boundaries(symbols, after)
        head, found = len(symbols) % BLOCK, []
        cuts = [0, *range(head, len(symbols) + 1, BLOCK)]
        for begin, stop, vector in zip(cuts, cuts[1:], bounds[1:]):
            own, vectors = symbols[begin:stop].tolist(), [vector]
            for symbol in own[:0:-1]:
                vectors.append(int(self.row_to[vectors[-1], symbol]))
            for symbol, vector in zip(own, reversed(vectors)):
                letters, state = self.choice(vector, symbol, state)
                found.append(letters)
        return found, state


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _symbols(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column("symbols").to_pylist():
        yield np.frombuffer(text.encode(), np.uint8) - 48


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost of each segment from every state to every other."""
    known = tables()
    targets = [_with_inserts([0 if s == t else NEVER for s in range(4)]) for t in range(4)]
    for batch in batches:
        costs = []
        for symbols in _symbols(batch):
            found = []
            for target in targets:
                vector, least = _normal(target)
                bounds, cost = known.boundaries(symbols, known.number[vector])
                found += [min(NEVER, c + cost + least) for c in known.vectors[bounds[0]]]
            costs.append(found)
        yield pa.record_batch([batch.column("talk"), batch.column("segment"), pa.array(costs, pa.list_(pa.int64()))], names=["talk", "segment", "costs"])


def _last_vectors(table: pa.Table) -> pa.Table:
    """Cost vector after each segment of one conversation, from the last segment to the first."""
    table = table.sort_by([("segment", "descending")])
    after, found = tables().end, []
    for costs in table.column("costs").to_pylist():
        found.append(tables().number[_normal(after)[0]])
        after = tuple(min(costs[4 * t + s] + after[t] for t in range(4)) for s in range(4))
    return table.select(["talk", "segment"]).append_column("after", pa.array(found, pa.int32()))


def _arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """State that each segment ends in, by the state it starts in."""
    for batch in batches:
        both = zip(_symbols(batch), batch.column("after").to_pylist())
        ends = [[tables().trace(symbols, after, state)[1] for state in range(4)] for symbols, after in both]
        yield batch.select(["talk", "segment", "after"]).append_column("ends", pa.array(ends, pa.list_(pa.int32())))


def _first_states(table: pa.Table) -> pa.Table:
    """State that each segment of one conversation starts in."""
    table, state, found = table.sort_by("segment"), STARTED, []
    for ends in table.column("ends").to_pylist():
        found.append(state)
        state = ends[state]
    return table.select(["talk", "segment", "after"]).append_column("state", pa.array(found, pa.int32()))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: the row it concerns, its number among that row's edits, its letter and the new role."""
    known = tables()
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("rows", "after", "state", "last")]
        for symbols, rows, after, state, last in zip(_symbols(batch), *columns):
            edits, end = known.trace(symbols, after, state)
            out: tuple[list, ...] = ([], [], [], [])
            while last and end not in DONE:
                edits[-1], end = edits[-1] + "I", AFTER[OUTPUT[end]][end]
            for row, symbol, letters in zip(rows, symbols.tolist(), edits):
                for step, letter in enumerate(letters):
                    role = None if letter in "KD" else ROLES[OUTPUT[state]]
                    if letter == "K":
                        state = AFTER[KINDS[symbol % 4]][state]
                    elif role:
                        state = AFTER[OUTPUT[state]][state]
                    for column, value in zip(out, (row, step, letter, role)):
                        column.append(value)
            yield pa.record_batch(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.string()), pa.array(out[3], pa.string())],
                names=[ROW, "step", "edit", "new_role"],
            )


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def repair_turns(chats: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest edits that make each conversation alternate between user and assistant.

    `chats` needs conv_id, turn, role and text; other columns are ignored. Rows
    are taken by turn (nulls first), then role and text. A null role or text
    counts as empty. A row without text, or with the role and text of an earlier
    one, must be deleted; one that doesn't end in `.`, `!` or `?` costs extra to stay.
    Roles count by their first letter; a null conv_id is a conversation too.
    `segment` is the most rows of a conversation that one task holds at a time.

    Returns one row for each edit, ordered within a conversation by `position`
    and `step`: conv_id, edit (K keep, R other role, D delete, I insert), role and
    text after the edit (null if deleted), cost, and of the row itself turn,
    old_role and fault (blank, duplicate, truncated or null).
    """
    scratch = Scratch(chats.sparkSession, "turn-repair")
    chats = chats.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    by = ["conv_id", "turn", "role", "text"]
    # Equal rows are spread by a number of their own, so no partition has to hold them all.
    ordered = chats.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by, "tie")
    rows = scratch.number_rows(ordered.sortWithinPartitions(*by, "tie").drop("tie"))

    content = F.rtrim("text", F.lit(SPACES))
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    firsts = rows.groupBy(same.alias("same")).agg(F.min(ROW).alias(ROW)).select(ROW, F.lit(True).alias("first"))
    fault = (
        F.when(content == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    kind = F.instr(F.lit(KINDS[:3]), _initial(F.col("role")))
    kind = F.when((F.col("role") == "") | (kind == 0), 3).otherwise(kind - 1)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(kind + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    rows = rows.join(firsts, ROW, "left").withColumn("fault", fault).drop("first")
    rows = scratch.save("rows", rows.withColumn("symbol", symbol.cast("string")))

    # Segments hold symbols and row numbers only.
    talk = F.to_json(F.struct("conv_id")).alias("talk")
    segments = rows.groupBy(talk, F.floor(F.col(ROW) / segment).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct(ROW, "symbol"))).alias("own")
    )
    segments = segments.select(
        "talk", "segment", F.col(f"own.{ROW}").alias("rows"), F.array_join("own.symbol", "").alias("symbols")
    )
    span = segments.groupBy("talk").agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
    segments = scratch.save("segments", segments.join(span, "talk"))
    end = tables().number[tables().end]
    long = segments.where("low < high").select("talk", "segment", "symbols")
    costs = long.mapInArrow(_crossings, "talk string, segment long, costs array<long>").groupBy("talk")
    after = costs.applyInArrow(_last_vectors, "talk string, segment long, after int")
    ends = long.join(after, ["talk", "segment"]).mapInArrow(_arrivals, "talk string, segment long, after int, ends array<int>")
    states = ends.groupBy("talk").applyInArrow(_first_states, "talk string, segment long, after int, state int")
    segments = segments.join(states, ["talk", "segment"], "left").select(
        "rows",
        "symbols",
        F.coalesce("after", F.lit(end)).alias("after"),
        F.coalesce("state", F.lit(STARTED)).alias("state"),
        (F.col("segment") == F.col("high")).alias("last"),
    )
    edits = scratch.save("edits", segments.mapInArrow(_turns, f"{ROW} long, step int, edit string, new_role string"))

    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    price = F.when(inserted, INSERT).when(deleted, DELETE).otherwise(
        F.when(F.col("edit") == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    )
    own = lambda c: F.when(~inserted, F.col(c))
    return edits.join(rows, ROW).select(
        "conv_id",
        F.col(ROW).alias("position"),
        "step",
        "edit",
        F.when(~deleted, F.coalesce("new_role", "role")).alias("role"),
        F.when(inserted, "").when(~deleted, F.col("text")).alias("text"),
        price.cast("long").alias("cost"),
        own("turn").alias("turn"),
        own("role").alias("old_role"),
        own("fault").alias("fault"),
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose edits come in order; a text is hashed and forgotten."""
    talk, count, audit, digest, last, turns, lines = None, None, [], None, None, [], 0

    def report() -> pa.RecordBatch:
        if turns:
            count["gaps"] = turns[1] - turns[0] + 1 - turns[2]
        columns = [[talk], *([count[c]] for c in COUNTS), ["".join(audit)], [digest.hexdigest()]]
        return pa.record_batch(columns, names=["talk", *COUNTS, "audit", "repaired_sha256"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("talk", "edit", "role", "text", "cost", "turn", "old_role", "fault"))):
            own, edit, role, text, cost, turn, old_role, fault = row
            if own != talk:
                if talk is not None:
                    yield report()
                talk, count, audit, digest, last, turns, lines = own, dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), None, [], 0
            audit.append(edit)
            count["cost"] += cost
            if fault:
                count[fault] += 1
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
            if edit != "I":
                if last is not None and last + old_role[:1] not in ("su", "ua", "au"):
                    count["illegal"] += 1
                last = old_role[:1]
                if turn is not None:
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
    if talk is not None:
        yield report()


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of `conversations`: what was wrong, and what `repair_turns` did about it.

    Returns conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated (rows by fault); illegal (neighbours whose roles
    don't follow each other); cost; audit (letters of the edits in order) and
    repaired_sha256 (of the lines `role:text`). A conversation without rows has
    zeros, no edits and the digest of nothing.
    """
    talk = F.to_json(F.struct("conv_id")).alias("talk")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    ordered = edits.withColumn("talk", talk).repartition("talk").sortWithinPartitions("talk", "position", "step")
    ordered = ordered.select("talk", "edit", "role", "text", "cost", "turn", "old_role", "fault")
    found = ordered.mapInArrow(_reports, f"talk string, {counts}, audit string, repaired_sha256 string")
    return conversations.select("conv_id", talk).distinct().join(found, "talk", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
