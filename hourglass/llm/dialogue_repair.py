"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in pairs. Every turn is
reduced to one symbol, its role's initial with its fault, and equal neighbours to runs. The cost of bringing
a run into shape is a small matrix in min-plus algebra (sums in place of products, minima in place of sums);
a run of any length is passed with the matrix's cached powers of two. The costs found from the end backwards
then guide the choice of edits from the start.

Edits, and their letters in an audit: ``K`` keeps a turn, ``R`` gives it the role user or assistant, ``D``
deletes it, ``I`` inserts an empty turn. Of equally cheap repairs the one whose audit sorts first is made.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm import common

INITIALS = "sua?"
FAULTS = ["none", "truncated", "blank", "duplicate"]
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: What has been read of a sound conversation: nothing, its system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (START, ASSISTANT)
#: The state after a turn with a role's initial, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that a turn may take or an inserted turn has, by the state before it.
WANTED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}

Costs = tuple[float, ...]
Matrix = tuple[Costs, ...]


def options(symbol: int, state: int) -> dict[str, tuple[int, int]]:
    """Edits of one turn: letter -> (cost, next state)."""
    initial, fault = INITIALS[symbol // len(FAULTS)], FAULTS[symbol % len(FAULTS)]
    found = {"D": (DELETE, state)}
    if fault in ("none", "truncated"):
        extra = TRUNCATED * (fault == "truncated")
        if state in AFTER.get(initial, ()):
            found["K"] = extra, AFTER[initial][state]
        found["R"] = REROLE + extra, after_wanted(state)
    return found


def after_wanted(state: int) -> int:
    return AFTER[WANTED[state][0]][state]


def times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def before(matrix: Matrix, costs: Costs) -> Costs:
    return tuple(min(matrix[i][j] + costs[j] for j in STATES) for i in STATES)


@cache
def insertions() -> Matrix:
    """Costs of getting from state to state by inserted turns alone."""
    step = tuple(tuple(0 if i == j else INSERT if j == after_wanted(i) else float("inf") for j in STATES) for i in STATES)
    return times(step, times(step, step))


@cache
def transition(symbol: int, power: int) -> Matrix:
    """Costs of ``2 ** power`` turns with the same symbol, insertions before them included."""
    if power:
        return times(transition(symbol, power - 1), transition(symbol, power - 1))
    turn = [[float("inf")] * len(STATES) for _ in STATES]
    for state in STATES:
        for cost, after in options(symbol, state).values():
            turn[state][after] = min(turn[state][after], cost)
    return times(insertions(), tuple(map(tuple, turn)))


def powers(count: int) -> list[int]:
    return [k for k in range(count.bit_length()) if count >> k & 1]


@lru_cache(10_000)
def letters(symbol: int, power: int, state: int, costs: Costs) -> tuple[str, int]:
    """The edits of ``2 ** power`` equal turns and the state after them, given the costs of what follows."""
    if power:
        middle = relative(before(transition(symbol, power - 1), costs))
        first, state = letters(symbol, power - 1, state, middle)
        second, state = letters(symbol, power - 1, state, costs)
        return first + second, state
    remaining, made = before(transition(symbol, 0), costs), ""
    while True:
        for letter in "DIKR":
            if letter == "I":
                after = after_wanted(state)
                if remaining[state] == INSERT + remaining[after]:
                    made, state = made + "I", after
                    break
            elif letter in (found := options(symbol, state)):
                cost, after = found[letter]
                if remaining[state] == cost + costs[after]:
                    return made + letter, after


def relative(costs: Costs) -> Costs:
    """Only differences of costs matter for a choice, and few different ones occur."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``runs``: pairs of a symbol and how often it stands in a row."""
    costs = before(insertions(), tuple(0 if state in COMPLETE else float("inf") for state in STATES))
    blocks = [(symbol, power) for symbol, count in runs for power in powers(count)]
    following = []
    for symbol, power in reversed(blocks):
        following.append(costs)
        costs = before(transition(symbol, power), costs)
    audit, state = [], START
    for symbol, power in blocks:
        made, state = letters(symbol, power, state, relative(following.pop()))
        audit.append(made)
    while state not in COMPLETE:
        audit.append("I")
        state = after_wanted(state)
    return int(costs[START]), "".join(audit)


@dataclass
class Repair:
    """What is known of one conversation once the symbols of all its turns are read."""

    conv_id: int | None
    runs: list[tuple[int, int]] = field(default_factory=list)
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0

    def read(self, rows: Iterable[tuple]) -> Repair:
        for (symbol, turn), same in itertools.groupby(rows, key=lambda row: row[2:4]):
            count = sum(1 for _ in same)
            if self.runs and self.runs[-1][0] == symbol:
                count += self.runs.pop()[1]
            self.runs.append((symbol, count))
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        self.cost, self.audit = cheapest_edits(self.runs)
        return self

    def count(self, fault: str) -> int:
        return sum(n for symbol, n in self.runs if FAULTS[symbol % len(FAULTS)] == fault)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def illegal(self) -> int:
        """Neighbours whose roles may not follow each other."""
        initials = [INITIALS[symbol // len(FAULTS)] for symbol, _ in self.runs]
        changes = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return changes + sum(n - 1 for _, n in self.runs)

    def edited(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """``turn, role, text, edit`` of all turns, deleted and inserted ones included."""
        edits, state = iter(self.audit), START
        for _, _, _, turn, role, text in rows:
            while (edit := next(edits)) == "I":
                yield None, WANTED[state], "", edit
                state = after_wanted(state)
            if edit == "R":
                role = WANTED[state]
            if edit != "D":
                state = AFTER[role[0]][state]
            yield turn, role, text, edit
        for edit in edits:
            yield None, WANTED[state], "", edit
            state = after_wanted(state)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault, place``: the turns, each with its first fault and its place.

    Turns are ordered by number, those without one first, then by role and text. Blank: no character but white
    space. Duplicate: an earlier turn of the conversation has the same role and text. Truncated: the last such
    character is none of ``.!?``.
    """
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
                        *[F.coalesce(turns[name], F.lit(" ")).alias(name) for name in ("role", "text")])
    rows = rows.repartition("conv_id").withColumn("digest", F.sha2("text", 256))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    end = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5)), -1, 1)
    fault = (F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(*".!?"), "truncated").otherwise("none"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.withColumn("fault", fault).drop("digest").withColumn("place", place)


def _repairs(turns: DataFrame, output, schema: str) -> DataFrame:
    """Streams each conversation twice, first its symbols and then its texts, and never holds its texts."""
    common.text_session(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3) * len(FAULTS)
    code = code + F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    none = F.lit(None).cast("string")
    twice = F.explode(F.array(F.struct(F.lit(0).alias("pass"), none.alias("role"), none.alias("text")),
                              F.struct(F.lit(1).alias("pass"), "role", "text")))
    rows = (with_faults(turns).select("conv_id", "place", code.cast("int").alias("symbol"), "turn", twice.alias("read"))
            .sortWithinPartitions("conv_id", "read.pass", "place")
            .select("conv_id", "read.pass", "symbol", "turn", "read.role", "read.text"))
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        read = itertools.groupby(stream, key=lambda row: row[:2])
        types = None
        made = itertools.chain.from_iterable(
            output(Repair(conv_id).read(symbols), next(read)[1]) for (conv_id, _), symbols in read)
        while part := list(itertools.islice(made, 1000)):
            types = types or [ARROW[x.split()[1]] for x in schema.split(", ")]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names=names)

    return rows.mapInArrow(run, schema)


ARROW = {"long": pa.int64(), "string": pa.string()}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, edit`` for every turn, deleted and inserted ones included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A null role or text reads as one
    space, a null conversation id as an id of its own. An inserted turn has no number. Repeated rows are
    duplicates of each other; an empty table gives an empty result. A long conversation is streamed through one
    task, because every edit depends on all turns; only its audit is held there.
    """
    return _repairs(turns, lambda repair, rows: (
        (repair.conv_id, place, *row) for place, row in enumerate(repair.edited(rows), 1)),
        "conv_id long, place long, turn long, role string, text string, edit string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and audit, and the result's digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in a wrong order of roles. ``repaired_sha256`` is
    taken of the remaining turns as ``role:text``, joined by line feeds. Nulls are read as in ``repaired_turns``.
    """
    def report(repair: Repair, rows: Iterable[tuple]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), ""
        for _, role, text, edit in repair.edited(rows):
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield (repair.conv_id, repair.gaps(), *map(repair.count, ("blank", "duplicate", "truncated")), repair.illegal(),
               repair.cost, repair.audit, digest.hexdigest())

    return _repairs(turns, report, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, repaired_sha256 string")
