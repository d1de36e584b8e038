"""Repairs equal the best of all possible edits. The conversations are made up for the tests."""

import hashlib
import random
import re

from hourglass.llm import dialogue_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, symbol string"
BLANK = " \t\n\x0b\x0c\r"


def literal(rows):
    """All that a report says of one conversation, by trying every edit of every turn."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(BLANK)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    repairs = [(0, "", "", [])]
    for (_, role, text), fault in zip(rows, faults):
        edited = []
        for cost, audit, roles, kept in with_insertions(repairs):
            edited.append((cost + 3, audit + "D", roles, kept))
            if fault in ("", "truncated"):
                cost += fault == "truncated"
                edited.append((cost, audit + "K", roles + (role[:1] or "?"), [*kept, f"{role}:{text}"]))
                edited += [(cost + 2, audit + "R", roles + new[0], [*kept, f"{new}:{text}"]) for new in ("user", "assistant")]
        repairs = cheapest(edited)
    cost, audit, _, kept = min(x for x in with_insertions(repairs) if re.fullmatch("(s?(ua)+)?", x[2]))
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def cheapest(repairs):
    """The repairs that may still be completed, without those that are dearer than another with the same last role."""
    possible = [x for x in repairs if re.fullmatch("s?(ua)*u?", x[2])]
    least = {}
    for cost, _, roles, _ in possible:
        least[roles[-1:]] = min(cost, least.get(roles[-1:], cost))
    return [x for x in possible if x[0] == least[x[2][-1:]]]


def with_insertions(repairs):
    found = list(repairs)
    for _ in range(3):
        repairs = [(cost + 2, audit + "I", roles + new[0], [*kept, f"{new}:"]) for cost, audit, roles, kept in repairs
                   for new in ("user", "assistant")]
        found += repairs
    return cheapest(found)


def test_reports_equal_a_search_through_all_edits(spark):
    chosen = random.Random(4)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["Yes.", "No!", "Why", "Is it?", "", " \n", None, "Ünd. ", "end.\x0b"]
    talks = {k: [(chosen.choice([None, *range(9)]), chosen.choice(roles), chosen.choice(texts)) for _ in range(chosen.randint(1, 7))]
             for k in range(400)}
    rows = [(k, *row, "x", None) for k, talk in talks.items() for row in talk]
    found = {row.conv_id: tuple(row)[1:] for row in dialogue_repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: literal(talk) for k, talk in talks.items()}


def test_long_runs_and_long_texts(spark):
    """Runs longer than a batch of rows, passed by powers of their transition."""
    rows = [(1, k, "user" if k < 9001 else "assistant", f"Text {k}.", None, None) for k in range(12_000)]
    rows += [(None, 1, "user", "long " * 400_000 + ".", None, None)]
    found = {row.conv_id: row for row in dialogue_repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Every second turn of a run changes its role; the cheapest end of the first run fits the second.
    assert (found[1].illegal, found[1].cost, found[1].audit.count("R")) == (11_998, 2 * 5999, 5999)
    assert (found[None].cost, found[None].audit) == (2, "KI")
    turns = dialogue_repair.repaired_turns(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("place").collect()
    assert [row.role for row in turns] == ["user", "assistant"] * 6000 and [row.turn for row in turns] == list(range(12_000))


def test_an_empty_table(spark):
    assert dialogue_repair.repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
