"""Conversation repair against a search over all edits.  All turns here are made up for the test."""

import hashlib
import heapq
import random

import pytest

from lifecart.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, edit string, key int"
ROLES, TEXTS = ["system", "user", "user", "assistant", "assistant", "tool", None, ""], ["Yes.", "No!", "Well", " ", None, "Why?", "Then what?", "Fine."]


def faults(rows):
    seen = set()
    for _, role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        yield "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows):
    """(cost, edits, repaired turns) found by trying all edits, cheapest and smallest first."""
    marks, ways = list(faults(rows)), [(0, "", 0, ())]
    while True:
        cost, edits, at, kept = heapq.heappop(ways)
        initials = "".join(role[0] for role, _ in kept)
        if at == len(rows) and initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s":
            return cost, edits, kept
        new = "assistant" if initials.endswith("u") else "user"
        if edits[-2:] != "II":
            heapq.heappush(ways, (cost + 3, edits + "I", at, (*kept, (new, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(ways, (cost + 4, edits + "D", at + 1, kept))
            if marks[at] in ("", "truncated"):
                extra = 3 * (marks[at] == "truncated")
                heapq.heappush(ways, (cost + extra + 3, edits + "R", at + 1, (*kept, (new, text))))
                if role[:1] == new[0] or role[:1] == "s" and not kept:
                    heapq.heappush(ways, (cost + extra, edits + "K", at + 1, (*kept, (role, text))))


def invented(conversation, size, rng):
    turns = [rng.choice([None, *range(9)]) for _ in range(size)]
    return [(conversation, turn, rng.choice(ROLES), rng.choice(TEXTS), "clash", 1) for turn in turns]


@pytest.mark.parametrize("waiting", [64, 2])
def test_repairs_match_the_search(spark, monkeypatch, waiting):
    """Settling after every second row must not change anything."""
    monkeypatch.setattr(conversations, "WAITING", waiting)
    rng = random.Random(waiting)
    rows = [row for number in range(60) for row in invented(number, rng.randrange(1, 8), rng)]
    data = spark.createDataFrame(rows, TURNS)
    reports = {row.conv_id: row for row in conversations.repair_report(data).collect()}
    repaired = conversations.repaired_turns(data).orderBy("conv_id", "place").collect()
    for number, report in reports.items():
        mine = sorted(((row[1], *(" " if value is None else value for value in row[2:4])) for row in rows if row[0] == number),
                      key=lambda row: (row[0] is not None, row))
        cost, edits, kept = cheapest(mine)
        assert (report.cost, report.audit) == (cost, edits)
        assert report.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest()
        assert [(row.role, row.text) for row in repaired if row.conv_id == number] == list(kept)
        marks, turns = list(faults(mine)), {row[0] for row in mine} - {None}
        assert [report.blank, report.duplicate, report.truncated] == [marks.count(fault) for fault in ("blank", "duplicate", "truncated")]
        assert report.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))


def test_long_conversations_and_empty_tables(spark):
    turns = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    report = conversations.repair_report(turns.where("turn != 9000")).collect()[0]
    assert (report.gaps, report.illegal, report.cost, len(report.audit)) == (1, 1, 3, 30_000)
    assert conversations.repair_report(turns.limit(0)).count() == conversations.repaired_turns(turns.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, 0, "user", "Hello.", "", 0), (None, 1, "assistant", "Hello.", "", 0)], TURNS)
    assert [(row.conv_id, row.audit) for row in conversations.repair_report(unnamed).collect()] == [(None, "KK")]
