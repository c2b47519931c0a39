"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A conversation is a row of lines, and a lattice has a node for each line and
each way the repaired part before it can end. Keeping, re-attributing, deleting
and inserting lines are its arcs, with whole-number costs. An auction finds the
shortest paths: it extends a path along the best arc, or raises the price of its
last node and draws it back. The prices it ends with show every arc that lies on
a shortest path, and of those paths the one with the least edit letters is taken.

Long conversations are cut into segments that are solved apart, for each way of
entering and leaving them, so that only a few small numbers per segment meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.storage import stored

DELETE, INSERT, REROLE = 4, 3, 3
#: What a line costs that stays although it breaks off.
TRUNCATED = 3
#: Lines in a segment.
SEGMENT = 64

#: A repaired part can end with nothing, a system line, a user or an assistant.
STATES = range(4)
#: By state, where a line leads whose role starts with the letter.
KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: By state, the role that is due, as the state it leads to.
DUE = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: By state, the insertions that complete a conversation that ends there.
CLOSING = ("", "II", "I", "")
#: No two states are further apart in what the rest of a conversation costs.
FURTHEST = 10

SPACE = " \t\n\x0b\f\r"

SEGMENTS = pa.schema(
    {"conv_id": pa.int64(), "place": pa.int64(), "initials": pa.string(), "faults": pa.string()}
    | dict.fromkeys(("roles", "texts", "letters"), pa.list_(pa.string()))
    | dict.fromkeys(("costs", "ranks"), pa.list_(pa.int32()))
)
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
SUMMARY = pa.schema(
    dict.fromkeys(("conv_id", *COUNTS), pa.int64()) | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


def cheapest_edits(initials: str, faults: str, exits: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost, edit letters and last state of the cheapest way through some lines, for each entry state.

    ``initials`` has the first letter of each line's role; ``faults`` has b, d,
    t or a point for blank, duplicate, truncated and sound lines. ``exits`` is
    the cost of ending in each state. Ties go to the least letters.
    """
    end = 4 * len(initials) + 4

    def arcs(node: int) -> list[tuple[str, int, int]]:
        line, state = divmod(node, 4)
        if line == len(initials):
            return [("", end, exits[state])]
        found = [("D", node + 4, DELETE), ("I", 4 * line + DUE[state], INSERT)]
        if faults[line] not in "bd":
            extra = TRUNCATED if faults[line] == "t" else 0
            if initials[line] in KEEP[state]:
                found.append(("K", 4 * line + 4 + KEEP[state][initials[line]], extra))
            found.append(("R", 4 * line + 4 + DUE[state], REROLE + extra))
        return found

    leaving = [arcs(node) for node in range(end)]
    prices = [0] * (end + 1)
    final = {end}
    for origin in reversed(range(end)):  # from the last line on, so that a path soon meets prices that are final
        if origin % 4 == 3:  # a line costs no less than what follows it
            prices[origin - 3 : origin + 1] = [min(prices[origin + 1 : origin + 5])] * 4
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            least, head = min((cost + prices[head], head) for _, head, cost in leaving[node])
            if prices[node] == least:
                path.append(head)
            else:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
        final.update(path)

    found = []
    for entry in STATES:
        node, edits = entry, []
        while node < end - 4:  # an arc lies on a shortest path if the price falls by its cost
            letter, node = next((a, head) for a, head, cost in leaving[node] if prices[node] == cost + prices[head])
            edits.append(letter)
        found.append((prices[entry] - exits[node % 4], "".join(edits), node % 4))
    return found


@lru_cache(100_000)
def ways_through(initials: str, faults: str) -> tuple[list[int | None], list[int], list[str]]:
    """Cost, rank and letters of the cheapest edits for each entry and exit state.

    Ranks order the letters of one entry state. A cost is null where another
    exit is cheaper whatever follows.
    """
    ways = [cheapest_edits(initials, faults, tuple(0 if s == leave else FURTHEST + 1 for s in STATES)) for leave in STATES]
    costs, ranks, letters = [], [], []
    for entry in STATES:
        own = [found[entry] if found[entry][2] == leave else (None, "") for leave, found in enumerate(ways)]
        order = sorted(edits for _, edits, *_ in own)
        costs += [cost for cost, *_ in own]
        ranks += [order.index(edits) for _, edits, *_ in own]
        letters += [edits for _, edits, *_ in own]
    return costs, ranks, letters


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted lines into segments of one conversation and ``most`` lines each."""
    place = TaskContext.get().partitionId() << 33
    key, lines = None, []

    def segment() -> dict:
        initials, faults, roles, texts = zip(*lines)
        costs, ranks, letters = ways_through("".join(initials), "".join(faults))
        return {
            "conv_id": key, "place": place, "initials": "".join(initials), "faults": "".join(faults),
            "roles": roles, "texts": texts, "costs": costs, "ranks": ranks, "letters": letters,
        }

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "?"
            for copy in range(row["copies"]):
                if lines and (key != row["conv_id"] or len(lines) == most):
                    done.append(segment())
                    place, lines = place + 1, []
                key = row["conv_id"]
                fault = "d" if row["fault"] != "b" and (copy or row["repeated"]) else row["fault"]
                kept = fault in ".t"
                lines.append((initial, fault, row["role"] if kept else None, row["text"] if kept else None))
        yield pa.RecordBatch.from_pylist(done, SEGMENTS)
    if lines:
        yield pa.RecordBatch.from_pylist([segment()], SEGMENTS)


def _chain(rows: pa.Table) -> pa.Table:
    """Choose the way through each segment of one conversation."""
    rows = rows.sort_by("place")
    costs, ranks = rows["costs"].to_pylist(), rows["ranks"].to_pylist()
    rest = [[len(closing) * INSERT for closing in CLOSING]]
    for own in reversed(costs):
        totals = [[c + r for c, r in zip(own[4 * s : 4 * s + 4], rest[-1]) if c is not None] for s in STATES]
        rest.append([min(t, default=float("inf")) for t in totals])
    state, ways = 0, []
    for own, rank, after in zip(costs, ranks, rest[-2::-1]):
        open_ways = [w for w in range(4 * state, 4 * state + 4) if own[w] is not None]
        way = min(open_ways, key=lambda w: (own[w] + after[w % 4], rank[w]))
        ways.append(way)
        state = way % 4
    closing = [""] * (len(ways) - 1) + [CLOSING[state]]
    return pa.table({"place": rows["place"], "way": pa.array(ways, pa.int32()), "closing": closing})


def _edited(texts: list, roles: list, edits: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of each line after the edits."""
    lines = zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(lines)
        if edit == "K":
            state = KEEP[state][role[0]]
        elif edit != "D":
            state = DUE[state]
            role = ROLES[state]
        if edit != "D":
            yield role, text


def repair(conversations: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Find the cheapest edits that make user and assistant take turns.

    Takes long ``conv_id`` and ``turn``, ``role`` and ``text``; other columns are
    ignored. Lines are ordered by turn, nulls first, then role and text. A line
    is blank, else a duplicate of an earlier line with the same role and text,
    else truncated when it does not end in ``.``, ``!`` or ``?``. A repaired
    conversation is empty, or has at most one system line at its start and then
    pairs of user and assistant.

    Returns one row per segment of a conversation: ``conv_id``, ``place`` (the
    order of segments), ``initials`` and ``faults`` (a letter for each line),
    ``edits`` (K keep, R re-attribute, D delete, I insert), ``cost``, and
    ``lines``, the repaired roles and texts. A null role or text counts as empty,
    a null conv_id as a conversation. Repeated rows are duplicates. An empty
    table gives an empty result.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    said = conversations.groupBy("conv_id", "turn", role, text).agg(F.count("*").alias("copies"))
    earliest = said.groupBy(
        F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("text").alias("words")
    ).agg(F.min(F.struct("turn"))["turn"].alias("since"))
    ending = F.rtrim("text", F.lit(SPACE))
    fault = F.when(ending == "", "b").when(F.right(ending, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("text") == F.col("words"))
    lines = said.join(earliest, same).select(
        "conv_id", "turn", "role", "text", "copies",
        (~F.col("turn").eqNullSafe(F.col("since"))).alias("repeated"), fault.alias("fault"),
    )
    dealt = lines.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
    cut = ordered.mapInArrow(lambda batches: _segments(batches, segment), from_arrow_schema(SEGMENTS))
    segments = stored(cut, "segments")
    ways = (
        segments.select("conv_id", "place", "costs", "ranks")
        .groupBy("conv_id")
        .applyInArrow(_chain, "place bigint, way int, closing string")
    )

    @F.udf("array<struct<role string, text string>>", useArrow=True)
    def edited(texts, roles, edits, state):
        return list(_edited(texts, roles, edits, state))

    edits = F.concat(F.get("letters", F.col("way")), "closing")
    return segments.join(ways, "place").select(
        "conv_id", "place", "initials", "faults", edits.alias("edits"),
        (F.get("costs", F.col("way")) + F.length("closing") * INSERT).alias("cost"),
        edited("texts", "roles", edits, F.floor(F.col("way") / 4)).alias("lines"),
    )


def summarize(repaired: DataFrame) -> DataFrame:
    """Faults, edits and a digest of each repaired conversation.

    Takes the result of :func:`repair`. Returns ``conv_id``, the number of
    ``blank``, ``duplicate`` and ``truncated`` lines and of ``illegal``
    neighbours (other than system and user, user and assistant, assistant and
    user), ``cost``, ``audit`` (all edits) and ``repaired_sha256`` over the
    repaired lines as ``role:text``. Texts are read one after another, never
    gathered.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None

        def finished() -> dict:
            audit, digest = "".join(own.pop("edits")), own.pop("digest").hexdigest()
            return {**own, "audit": audit, "repaired_sha256": digest}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if own is None or own["conv_id"] != row["conv_id"]:
                    if own:
                        done.append(finished())
                    own = dict.fromkeys(COUNTS, 0) | {"conv_id": row["conv_id"], "edits": [], "digest": hashlib.sha256()}
                    last = between = ""
                for count in ("blank", "duplicate", "truncated"):
                    own[count] += row["faults"].count(count[0])
                own["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in pairwise(last + row["initials"]))
                last = row["initials"][-1]
                own["cost"] += row["cost"]
                own["edits"].append(row["edits"])
                for line in row["lines"]:
                    own["digest"].update(f"{between}{line['role']}:{line['text']}".encode())
                    between = "\n"
            yield pa.RecordBatch.from_pylist(done, SUMMARY)
        if own:
            yield pa.RecordBatch.from_pylist([finished()], SUMMARY)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(read, from_arrow_schema(SUMMARY))
