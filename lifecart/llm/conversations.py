"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant in alternation, or
it is empty.  Rows are kept, given another role or deleted, and empty turns are inserted, at the
least total cost.  Every way through a conversation is one whole number: its cost stands in the
high digits, the letters of its edits in the low ones, three places for each row.  A row ends its
places with its own letter and the rest are zero, so the smaller of two numbers is the cheaper
way or, at equal cost, the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

SPACE = " \t\n\v\f\r"
#: The roles that may follow the last one, by initial; "" stands for the start.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}
#: Edits in the order in which equal costs are settled: delete, insert, keep, give another role.
LETTERS = "\0DIKR"
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Bits of one letter and of one row's places.
LETTER, PLACES = 3, 9
#: Rows that wait for a decision before those on which all ways agree are settled.
WAITING = 64


class Turn(NamedTuple):
    """One turn of a repaired conversation; a deleted row has neither role nor text."""

    edit: str
    role: str | None
    text: str | None


def supplied(state: str) -> str:
    """The initial of the role that an inserted or changed turn gets after ``state``."""
    return "a" if state == "u" else "u"


def code(letters: str) -> int:
    """The letters as one row's places, filled up with zeros at the end."""
    return sum(LETTERS.index(letter) << PLACES - LETTER * (i + 1) for i, letter in enumerate(letters))


@cache
def ways(initial: str, fault: str) -> list[tuple[str, str, int, int]]:
    """(state before, state after, cost, letters): all ways to deal with a row."""
    found = []
    for before in FOLLOWS:
        state, inserted = before, ""
        while len(inserted) < 3:
            ends = [("D", state, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = CUT_OFF if fault == "truncated" else 0
                ends.append(("R", supplied(state), REROLE + extra))
                if initial in FOLLOWS[state]:
                    ends.append(("K", initial, extra))
            found += [(before, after, cost + INSERT * len(inserted), code(inserted + letter)) for letter, after, cost in ends]
            state, inserted = supplied(state), inserted + "I"
    return found


class Repair:
    """The cheapest repair of one conversation, whose rows come in one by one."""

    def __init__(self):
        self.best, self.rows, self.state, self.cost = {"": 0}, [], "", 0

    def add(self, role: str, text: str, fault: str) -> Iterator[Turn]:
        """Take the next row; yields the turns that are settled by now."""
        self.rows.append((role, text))
        top, best = PLACES * len(self.rows), {}
        for before, after, cost, letters in ways(role[:1], fault):
            if before in self.best:
                value = (self.best[before] << PLACES) + (cost << top) + letters
                best[after] = min(value, best.get(after, value))
        self.best = best
        if len(self.rows) % WAITING == 0:
            yield from self.settle()

    def settle(self) -> Iterator[Turn]:
        """Yield the first rows' turns if all ways left agree on them."""
        top = PLACES * len(self.rows)
        letters = {state: value & (1 << top) - 1 for state, value in self.best.items()}
        least = min(value >> top for value in self.best.values())
        first = next(iter(letters.values()))
        left = -(-max((value ^ first).bit_length() for value in letters.values()) // PLACES)
        agreed, low = len(self.rows) - left, PLACES * left
        yield from self.turns(first >> low, agreed)
        self.best = {state: ((value >> top) - least << low) + (letters[state] & (1 << low) - 1) for state, value in self.best.items()}
        self.cost, self.rows = self.cost + least, self.rows[agreed:]

    def end(self) -> Iterator[Turn]:
        """Yield the remaining turns; the last inserts complete the final exchange."""
        missing = {"": "", "s": "II", "u": "I", "a": ""}
        top = PLACES * (len(self.rows) + 1)
        value = min((value << PLACES) + (INSERT * len(missing[state]) << top) + code(missing[state]) for state, value in self.best.items())
        self.cost += value >> top
        self.rows.append(("", ""))
        yield from self.turns(value & (1 << top) - 1, len(self.rows))

    def turns(self, letters: int, rows: int) -> Iterator[Turn]:
        for row, (role, text) in enumerate(self.rows[:rows]):
            places = letters >> PLACES * (rows - 1 - row)
            for shift in range(PLACES - LETTER, -1, -LETTER):
                edit = LETTERS[places >> shift & (1 << LETTER) - 1]
                if edit == "D":
                    yield Turn(edit, None, None)
                elif edit != "\0":
                    self.state = role[:1] if edit == "K" else supplied(self.state)
                    yield Turn(edit, role if edit == "K" else NAMES[self.state], "" if edit == "I" else text)


class Report:
    """Faults and repair of one conversation, added up while its rows pass by."""

    def __init__(self):
        self.repair, self.counts = Repair(), dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.before = self.first = self.last = None
        self.turns, self.audit, self.digest, self.open = 0, [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.take(self.repair.add(role, text, fault))
        return []

    def take(self, turns: Iterator[Turn]) -> None:
        for edit, role, text in turns:
            self.audit.append(edit)
            if role is not None:
                self.digest.update(f"{chr(10) * self.open}{role}:{text}".encode())
                self.open = True

    def end(self) -> list[tuple]:
        self.take(self.repair.end())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [(gaps, *self.counts.values(), self.repair.cost, "".join(self.audit), self.digest.hexdigest())]


class Repaired:
    """The turns that one conversation's repair leaves, numbered from 0."""

    def __init__(self):
        self.repair, self.number = Repair(), count()

    def rows(self, turns: Iterator[Turn]) -> list[tuple]:
        return [(next(self.number), role, text, edit) for edit, role, text in turns if role is not None]

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        return self.rows(self.repair.add(role, text, fault))

    def end(self) -> list[tuple]:
        return self.rows(self.repair.end())


def in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, turn, role, text, fault) with each conversation's rows one after the other.

    One shuffle by conversation serves both the search for repeats and the order.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    same = Window.partitionBy("key", "role", "text").orderBy("turn")
    mark = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(mark == "", "blank").when(F.col("again") > 1, "duplicate")
             .when(~mark.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.repartition("key").withColumn("again", F.row_number().over(same))
            .sortWithinPartitions("key", "turn", "role", "text", "again").select("key", "turn", "role", "text", fault.alias("fault")))


def by_conversation(rows: DataFrame, reader: type[Report | Repaired], key: str, columns: str) -> DataFrame:
    """What a new ``reader`` returns for the rows of each conversation and at its end."""
    shape = StructType([StructField(key, rows.schema["key"].dataType), *StructType.fromDDL(columns)])
    fields = to_arrow_schema(shape)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = now = None
        for batch in chain(batches, [None]):
            done = []
            for one, *row in zip(*(column.to_pylist() for column in batch.columns)) if batch else ():
                if now is None or one != name:
                    done += [(name, *found) for found in now.end()] if now else []
                    name, now = one, reader()
                done += [(name, *found) for found in now.add(*row)]
            if batch is None and now:
                done += [(name, *found) for found in now.end()]
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in done], fields)

    return rows.mapInArrow(read, shape)


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and what the cheapest repair does and gives.

    Columns: key, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated (rows by their first fault), illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' letters: Keep, Rerole, Delete, Insert), repaired_sha256 (of
    the repaired turns as ``role:text`` lines).  Null roles and texts count as one space; null
    turns come first; equal turns are ordered by role and text.  A null key is a conversation of
    its own.  A conversation's rows pass through one task, as its checksum needs them in order,
    but they wait there only until all ways agree on them.
    """
    return by_conversation(in_order(turns, key, turn, role, text), Report, key,
                           "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, place, role, text, edit): the turns of the repaired conversations, numbered from 0.

    Rows are read as for ``repair_report``; deleted ones are left out, inserted ones are empty.
    """
    return by_conversation(in_order(turns, key, turn, role, text), Repaired, key, "place bigint, role string, text string, edit string")
