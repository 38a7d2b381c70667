"""Repair of conversations: the cheapest edits that leave alternating user and assistant turns.

Each row becomes a symbol for its role and fault. Pairs of symbols that recur are
replaced by rules, as in Re-Pair, and every rule has one matrix: for each state
before and after its rows, the lowest cost and the edits behind it. A rule's
matrix is the min-plus product of its two parts, so that conversations which
share a stretch share the work, and a conversation spread over several tasks is
put together from the matrices of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cohortlens.llm.staging import stage

#: Costs of the edits: give a row the other role, delete it, insert an empty row, leave a text cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Before the first kept row, after a system row, after a user row, after an assistant row.
STATES = 4
START, SYSTEM, USER, ASSISTANT = range(STATES)
#: A pair becomes a rule when it occurs this often in one batch.
LEAST_USES = 4
ROPE_LEAF = 64
BATCH_ROWS = 10_000
ROLE_CLASS = {"s": 0, "u": 1, "a": 2}
OTHER = 3
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PART = ("part long, open boolean, low long, high long, turns long, blank long, duplicate long, "
        "truncated long, illegal long, first_role int, last_role int, "
        "paths array<struct<way:int,cost:long,audit:string>>")

# --------------------------------------------------------------- edits as ropes

def join(a, b):
    """Two ropes in a row; a rope is a string or a pair of ropes."""
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= ROPE_LEAF:
        return a + b
    return (a, b)


def spelled(rope) -> str:
    out, left = [], [rope]
    while left:
        x = left.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            left += (x[1], x[0])
    return "".join(out)


def before(a, b) -> bool:
    """Whether ``a`` comes first; stretches that both share are skipped whole."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            left += (x[1], x[0])
            right.append(y)
        elif isinstance(y, tuple):
            right += (y[1], y[0])
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if len(x) > n else []
            right += [y[n:]] if len(y) > n else []
    return bool(right) and not left


# --------------------------------------------------------------- min-plus matrices

Matrix = dict[int, tuple[int, object]]  # start state * STATES + end state -> cost, edits


def _better(out: Matrix, way: int, cost: int, edits) -> None:
    old = out.get(way)
    if old is None or cost < old[0] or (cost == old[0] and before(edits, old[1])):
        out[way] = (cost, edits)


def product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = {}
    for x, (cost, edits) in a.items():
        for y, (more, rest) in b.items():
            if x % STATES == y // STATES:
                _better(out, x - x % STATES + y % STATES, cost + more, join(edits, rest))
    return out


def _one_insert() -> Matrix:
    return {i * STATES + (ASSISTANT if i == USER else USER): (INSERT, "I") for i in range(STATES)}


def _inserts() -> Matrix:
    """Any number of inserted rows; more than one for each state never pays."""
    out: Matrix = {i * STATES + i: (0, "") for i in range(STATES)}
    more = dict(out)
    for _ in range(STATES - 1):
        more = product(more, _one_insert())
        for way, (cost, edits) in more.items():
            _better(out, way, cost, edits)
    return out


INSERTS = _inserts()


def row_matrix(role: int, fault: int) -> Matrix:
    """Insertions before a row, then the edit of the row itself."""
    out: Matrix = {i * STATES + i: (DELETE, "D") for i in range(STATES)}
    if fault in (FINE, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        for i in range(STATES):
            after = ASSISTANT if i == USER else USER
            _better(out, i * STATES + after, REROLE + extra, "R")
            if role == after - 1:
                _better(out, i * STATES + after, extra, "K")
        if role == ROLE_CLASS["s"]:
            _better(out, START * STATES + SYSTEM, extra, "K")
    return product(INSERTS, out)


def finish(matrix: Matrix) -> tuple[int, str]:
    """Lowest cost and first edits from the start to no row at all or a final assistant row."""
    closed, best = product(matrix, INSERTS), {}
    for end in (START, ASSISTANT):
        if end in closed:
            _better(best, 0, *closed[end])
    cost, edits = best[0]
    return cost, spelled(edits)


# --------------------------------------------------------------- rules

class Grammar:
    """Rules for recurring pairs of symbols, with the matrix of every symbol."""

    def __init__(self) -> None:
        self.matrices = [row_matrix(s // 4, s % 4) for s in range(16)]
        self.rules: dict[tuple[int, int], int] = {}

    def _rule(self, a: int, b: int) -> int:
        if (a, b) not in self.rules:
            self.rules[a, b] = len(self.matrices)
            self.matrices.append(product(self.matrices[a], self.matrices[b]))
        return self.rules[a, b]

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the most frequent pair within an owner's symbols until none is frequent."""
        symbols = symbols.astype(np.int64)
        while len(symbols) > 1:
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            pairs, uses = np.unique(symbols[inside] << 32 | symbols[inside + 1], return_counts=True)
            if not len(pairs) or uses.max() < LEAST_USES:
                break
            pair = pairs[uses.argmax()]
            a, b = int(pair >> 32), int(pair & 0xFFFFFFFF)
            at = inside[(symbols[inside] == a) & (symbols[inside + 1] == b)]
            if a == b:
                # Of overlapping pairs in a run, every other one.
                new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                at = at[(np.arange(len(at)) - np.repeat(new, np.diff(np.append(new, len(at))))) % 2 == 0]
            symbols[at] = self._rule(a, b)
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return symbols, owner

    def whole(self, symbols: np.ndarray) -> Matrix:
        out = self.matrices[symbols[0]]
        for s in symbols[1:]:
            out = product(out, self.matrices[s])
        return out


# --------------------------------------------------------------- parts of conversations

@dataclass
class Part:
    """What is known of consecutive rows of one conversation."""

    conv_id: object
    low: int | None
    high: int | None
    turns: int
    faults: np.ndarray
    illegal: int
    first_role: int
    last_role: int
    matrix: Matrix

    def then(self, other: Part) -> Part:
        same_turn = self.high is not None and self.high == other.low
        return Part(self.conv_id, other.low if self.low is None else self.low, self.high if other.high is None else other.high,
                    self.turns + other.turns - same_turn, self.faults + other.faults,
                    self.illegal + other.illegal + (not legal(self.last_role, other.first_role)),
                    self.first_role, other.last_role, product(self.matrix, other.matrix))

    def row(self, part: int, opened: bool) -> tuple:
        """As a row; only parts that may go on in another task keep the whole matrix."""
        paths = [(w, c, spelled(e)) for w, (c, e) in self.matrix.items()] if opened else [(0, *finish(self.matrix))]
        return (self.conv_id, part, opened, self.low, self.high, self.turns, int(self.faults[BLANK]),
                int(self.faults[DUPLICATE]), int(self.faults[TRUNCATED]), int(self.illegal), self.first_role,
                self.last_role, [dict(zip(("way", "cost", "audit"), p)) for p in paths])


def legal(a, b):
    """Whether a role may follow another: a user after a system or assistant row, an assistant after a user."""
    system, user, assistant = ROLE_CLASS.values()
    return ((a == system) | (a == assistant)) & (b == user) | (a == user) & (b == assistant)


def _parts_of(batch: pa.RecordBatch, grammar: Grammar) -> Iterator[Part]:
    """The conversations of a sorted batch, in order."""
    copies = batch.column("n").to_numpy()
    at = np.repeat(np.arange(len(copies)), copies)
    again = np.append(False, at[1:] == at[:-1])
    role = batch.column("role_class").to_numpy()[at]
    fault = batch.column("fault").to_numpy()[at]
    fault = np.where(again & (fault != BLANK), DUPLICATE, fault)
    ids = batch.column("conv_id")
    code = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)[at]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
    turn = batch.column("turn").to_pylist()
    symbols, owners = grammar.compress(role * 4 + fault, owner)
    borders = np.searchsorted(owners, np.arange(len(first) + 1))
    wrong = np.append(False, ~legal(role[:-1], role[1:]) & (owner[1:] == owner[:-1]))
    for i, (a, b) in enumerate(zip(first, np.append(first[1:], len(at)))):
        turns = [t for t in turn[at[a]:at[b - 1] + 1] if t is not None]
        yield Part(ids[at[a]].as_py(), turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)),
                   np.bincount(fault[a:b], minlength=4), int(wrong[a:b].sum()), int(role[a]), int(role[b - 1]),
                   grammar.whole(symbols[borders[i]:borders[i + 1]]))


def _summarise(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, held, number = Grammar(), None, TaskContext.get().partitionId()
        border = True
        for batch in batches:
            rows = []
            for part in _parts_of(batch, grammar) if batch.num_rows else ():
                if held is not None and part.conv_id == held.conv_id:
                    held = held.then(part)
                    continue
                if held is not None:
                    rows.append(held.row(number, border))
                    border = False
                held = part
            yield _batch(rows, schema)
        if held is not None:
            yield _batch([held.row(number, True)], schema)
    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _connect(parts: pd.DataFrame) -> pd.DataFrame:
    """Put the parts of one conversation together."""
    whole = None
    for r in parts.sort_values("part").itertuples(index=False):
        faults = np.zeros(4, np.int64)
        faults[[BLANK, DUPLICATE, TRUNCATED]] = r.blank, r.duplicate, r.truncated
        part = Part(r.conv_id, *(None if pd.isna(t) else int(t) for t in (r.low, r.high)), r.turns, faults, r.illegal,
                    r.first_role, r.last_role, {p["way"]: (p["cost"], p["audit"]) for p in r.paths})
        whole = part if whole is None else whole.then(part)
    return pd.DataFrame([whole.row(0, False)], columns=parts.columns)


# --------------------------------------------------------------- Spark side

def _schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *StructType.fromDDL(columns).fields])


def _ordered(rows: DataFrame) -> DataFrame:
    """Null roles and texts as one space, with the columns that order the rows of a turn."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.left(text, F.lit(100)).alias("opening"), F.md5(text).alias("digest"))


ORDER = ("conv_id", "turn", "role", "opening", "digest")


def _faults() -> Column:
    """First fault of a row by its text alone."""
    return (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(FINE))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation that has a row: ``conv_id`` and the columns of ``COUNTS``."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(OTHER)
    facts = _ordered(rows).withColumn("fault", _faults()).groupBy(*ORDER, "fault").agg(F.count(F.lit(1)).alias("n"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    facts = facts.withColumn("fault", F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    facts = facts.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(
        "conv_id", "turn", role.cast("long").alias("role_class"), F.col("fault").cast("long").alias("fault"), "n")
    schema = _schema(rows, PART)
    parts = stage(facts.mapInArrow(_summarise(to_arrow_schema(schema)), schema), "conversation-parts")
    joined = parts.where("open").groupBy("conv_id").applyInPandas(_connect, schema)
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    return parts.where("not open").unionByName(joined).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal",
        F.col("paths")[0]["cost"].alias("cost"), F.col("paths")[0]["audit"].alias("audit"))


class _Editor:
    """Walks through the edits of one conversation and says which rows are left."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.last = audit, 0, ""

    def _put(self, role: str) -> str:
        self.last = role[:1]
        return role

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._put("assistant" if self.last == "u" else "user"), ""

    def edit(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter == "K":
            yield self._put(role), text
        elif letter == "R":
            yield self._put("assistant" if self.last == "u" else "user"), text


class _Lines:
    """Digest of lines ``role:text``, fed one by one."""

    def __init__(self) -> None:
        self.sha, self.some = hashlib.sha256(), False

    def add(self, role: str, text: str) -> None:
        self.sha.update(f"{chr(10) if self.some else ''}{role}:{text}".encode())
        self.some = True


def _with_edits(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its rows, in order, in one partition."""
    both = plans.withColumn("row", F.lit(0)).unionByName(_ordered(rows).withColumn("row", F.lit(1)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "row", *ORDER[1:]).select(
        *plans.columns, "row", "role", "text")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, str | None, str | None]]:
    """The plan of each conversation (its columns end with the edits), then role and text of every row left."""
    editor = None
    for batch in batches:
        plans = batch.columns[:-3]
        for i, (row, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[-3:]))):
            if row:
                yield from ((None, *left) for left in editor.edit(role, text))
                continue
            if editor is not None:
                yield from ((None, *left) for left in editor.inserted())
            plan = tuple(c[i].as_py() for c in plans)
            editor = _Editor(plan[-1])
            yield plan, None, None
    if editor is not None:
        yield from ((None, *left) for left in editor.inserted())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield _batch(some, schema)


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows that the edits leave: ``conv_id, turn, role, text``, turns counted from 0."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for plan, role, text in _walk(batches):
            if plan is not None:
                conv_id, turn = plan[0], 0
            else:
                yield conv_id, turn, role, text
                turn += 1

    schema = _schema(rows, "turn long, role string, text string")
    arrow = to_arrow_schema(schema)
    return _with_edits(rows, plans.select("conv_id", "audit")).mapInArrow(lambda b: _batches(number(b), arrow), schema)


def repair(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: faults, cost and edits of the repair, and a digest of what it leaves.

    ``rows`` has ``conv_id, turn, role, text``; ``ids`` may name conversations to
    report even if they hold no row. Rows count in order of turn, null first;
    those of one turn in order of role, opening and digest of the text. A null
    role or text counts as one space. A row is blank without a visible character,
    else a duplicate if role and text occurred before in its conversation, else
    truncated if its last visible character ends no sentence. ``audit`` has one
    letter per edit (Keep, Rerole, Delete, Insert): of the cheapest edits that
    leave pairs of user and assistant rows, after a system row or not, the first
    in ASCII order. A null ``conv_id`` is a conversation too. Repeated rows are
    duplicates. ``repaired_sha256`` is the digest of the lines ``role:text``; a
    digest runs in order, so a conversation's texts pass through one task, as a
    stream.
    """
    plans = plan_repairs(rows)
    if ids is not None:
        names = StructType.fromDDL(COUNTS).fields
        empty = ids.select("conv_id").distinct().select(
            "conv_id", *[F.lit("" if f.name == "audit" else 0).cast(f.dataType).alias(f.name) for f in names])
        plans = plans.unionByName(empty).groupBy("conv_id").agg(*[F.max(f.name).alias(f.name) for f in names])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known, lines = None, None
        for plan, role, text in _walk(batches):
            if plan is None:
                lines.add(role, text)
                continue
            if known is not None:
                yield *known, lines.sha.hexdigest()
            known, lines = plan, _Lines()
        if known is not None:
            yield *known, lines.sha.hexdigest()

    schema = _schema(rows, f"{COUNTS}, repaired_sha256 string")
    arrow = to_arrow_schema(schema)
    return _with_edits(rows, plans).mapInArrow(lambda b: _batches(digest(b), arrow), schema)
