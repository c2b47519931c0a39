"""Repair of conversations; all lines are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from tallyframe.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, lines int"


def cheapest(lines):
    """Cost and edits by trying all edits in order of cost, then letters."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(lines) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(queue, (cost + 3, edits + "I", at, due[state]))
        if at < len(lines):
            initial, fault = lines[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state))
            if fault not in ("b", "d"):
                more = 3 * (fault == "t")
                heapq.heappush(queue, (cost + 3 + more, edits + "R", at + 1, due[state]))
                if (state, initial) in after:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, after[state, initial]))


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        ending = text.rstrip(" \t\n\x0b\f\r")
        found.append("b" if not ending else "d" if (role, text) in seen else "." if ending[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


@pytest.mark.parametrize("segment", [2, 64])
def test_repairs_match_trying_all_edits(spark, segment):
    chosen = random.Random(segment)
    rows, talks = [], {}
    for conv in range(150):
        own = talks[conv] = []
        for turn in range(chosen.randrange(1, 12)):
            role = chosen.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            own.append((role, chosen.choice(["One.", "Two!", "three", " \n", "Four? ", f"Turn {turn}."])))
            rows.append((conv, turn, *own[-1], "x", 0))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5, "text")
    found = {r.conv_id: r for r in conversations.summarize(conversations.repair(table, segment)).collect()}
    assert set(found) == set(talks)
    for conv, own in talks.items():
        letters, row = faults(own), found[conv]
        initials = [r[:1] or "?" for r, _ in own]
        cost, audit = cheapest(list(zip(initials, letters)))
        assert (row.cost, row.audit) == (cost, audit)
        assert (row.blank, row.duplicate, row.truncated) == tuple(letters.count(c) for c in "bdt")
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        state, lines, left = "", [], iter(own)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)
            if edit in "IR":
                role = "assistant" if state == "u" else "user"
            if edit != "D":
                state = role[0]
                lines.append(f"{role}:{text}")
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    long = "word " * 200_000 + "end."
    rows = [
        (1, None, "user", "First."), (1, 0, "assistant", "Second."),  # no turn comes first
        (2, 1, None, None), (None, 0, "user", long), (None, 1, "assistant", "Yes."),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Fine."),
        *((4, k, "user" if k % 2 == 0 else "assistant", f"Line {k}.") for k in range(300)),
        *[(5, 0, "user", "Again.")] * 200,
    ]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    repaired = conversations.repair(table)
    found = {r.conv_id: (r.cost, r.audit, r.duplicate) for r in conversations.summarize(repaired).collect()}
    assert found == {
        1: (0, "KK", 0), 2: (4, "D", 0), None: (0, "KK", 0), 3: (4, "KDK", 1), 4: (0, "K" * 300, 0),
        5: (4 * 199 + 3, "K" + "D" * 199 + "I", 199),
    }
    empty = conversations.repair(table.limit(0))
    assert conversations.summarize(empty).count() == 0
