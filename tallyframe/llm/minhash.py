"""Near-duplicate documents by b-bit MinHash.

Texts are compared as sets of word shingles. Banded minima propose which texts
may be alike, packed low bits of the minima estimate how alike they are, and
the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import stored

SHINGLE_WORDS = 5
#: Two texts are linked if they share at least this many hundredths of their joint shingles.
SIMILAR_PERCENT = 75

BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 2
#: Standard error of an estimate near the threshold, times five: the estimate only rules out
#: pairs that lie further below the threshold than chance explains.
MARGIN = 0.23
#: Shingles that one comparison task holds for one block; larger groups are split into blocks.
BLOCK_SHINGLES = 1_000_000
#: A text counts as this many shingles at least when blocks are sized.
LEAST_WEIGHT = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Hashes of words seen so far; starts afresh when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    low, high = np.iinfo(np.uint64).min, np.iinfo(np.uint64).max
    flips = random.integers(low, high, (MINIMA, 1), dtype=np.uint64)
    factors = random.integers(low, high, (MINIMA, 1), dtype=np.uint64) | np.uint64(1)
    return flips, factors


def shingle_hashes(text: bytes | None, words: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Letters A to Z are lowered and words are what ASCII white space separates.
    A text with fewer words than a shingle has one shingle, all its words; one
    without words has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    if len(tokens) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(hashed.tobytes())], np.uint64)
    count = len(tokens) - SHINGLE_WORDS + 1
    joined = hashed[:count].copy()
    for k in range(1, SHINGLE_WORDS):
        joined *= _MIX
        joined += hashed[k : k + count]
    joined ^= joined >> np.uint64(31)
    joined *= _SPREAD
    joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each random permutation over a non-empty shingle set."""
    flips, factors = _permutations()
    lowest = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(lowest, ((shingles[start : start + 1024] ^ flips) * factors).min(1), out=lowest)
    return lowest


def pack_low_bits(lowest: np.ndarray) -> bytes:
    """The low bits of the minima, one bit plane after the other."""
    planes = [(lowest >> np.uint64(k)) & np.uint64(1) for k in range(LOW_BITS)]
    return np.packbits(np.concatenate(planes).astype(np.uint8)).tobytes()


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to others, corrected for chance agreement."""
    planes = (one ^ others).reshape(len(others), LOW_BITS, -1)
    differing = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(1, dtype=np.int64)
    by_chance = 0.5**LOW_BITS
    return (1 - differing / MINIMA - by_chance) / (1 - by_chance)


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _WordHashes()
    for batch in batches:
        sizes, sets, packed, bands = [], [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            shingles = shingle_hashes(text, words)
            sizes.append(len(shingles))
            if not len(shingles):
                sets.append(None)
                packed.append(None)
                bands.append(None)
                continue
            lowest = minima(shingles)
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in lowest.reshape(BANDS, BAND_ROWS).T:
                keys = (keys ^ column) * _MIX
                keys ^= keys >> np.uint64(32)
            sets.append(_set_id(shingles))
            packed.append(pack_low_bits(lowest))
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.int64()),
                pa.array(packed, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "text_hash", "n_shingles", "node", "packed", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that stand for a node; other texts under the same id are left out."""
    words = _WordHashes()
    for batch in batches:
        sets = [shingle_hashes(t, words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        wanted = [len(s) > 0 and _set_id(s) == n for s, n in zip(sets, batch.column("node").to_pylist())]
        kept = batch.drop_columns(["text"]).filter(pa.array(wanted, pa.bool_()))
        held = [s.view(np.int64) for s, yes in zip(sets, wanted) if yes]
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(held, pa.list_(pa.int64()))], [*kept.schema.names, "shingles"]
        )


def _link_block(rows: pa.Table) -> pa.Table:
    """Links within a block, or between two blocks, that join its texts into components.

    A pair is left out where earlier links already connect it, so a block of n
    texts gives fewer than n links.
    """
    rows = rows.combine_chunks()
    nodes = rows["node"].to_numpy()
    blocks = rows["block"].to_numpy()
    packed = np.frombuffer(b"".join(rows["packed"].to_pylist()), np.uint8).reshape(len(nodes), -1)
    lists = [np.asarray(x.values) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in lists])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, members = np.unique(np.concatenate(lists), return_inverse=True)
    across = len(set(blocks.tolist())) > 1
    group = np.arange(len(nodes))
    found: list[tuple[int, int]] = []
    marked = np.zeros(len(distinct), np.int64)
    for i in range(len(nodes) - 1):
        rest = np.arange(i + 1, len(nodes))
        rest = rest[group[rest] != group[i]]
        if across:
            rest = rest[blocks[rest] != blocks[i]]
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[100 * small >= SIMILAR_PERCENT * large]
        if len(rest):
            rest = rest[estimate(packed[i], packed[rest]) >= SIMILAR_PERCENT / 100 - MARGIN]
        if not len(rest):
            continue
        marked[members[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(marked[members], starts)[rest]
        marked[:] = 0
        for j in rest[100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - shared)]:
            if group[j] != group[i]:
                found.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return pa.table(
        {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are near copies of one another.

    ``docs`` needs a long ``doc_id`` and a string ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles`` (size
    of its shingle set), ``component_id`` (the smallest doc_id that links
    reach, its own included), ``kept`` (whether that is its own) and
    ``text_hash``, which tells texts under one doc_id apart.

    A null text, or one without words, has no shingles and no links. Repeated
    rows are copies and get the same values. A row without doc_id is always
    kept; it is linked through copies that have one, else component_id is null.
    An empty table gives an empty result.

    How it holds at scale: exact copies collapse to one node first. Nodes that
    share a band bucket form groups, found with aggregates and joins rather
    than by listing pairs. Within a group the texts are compared in blocks of
    bounded size, each task returning fewer links than it has texts, so a very
    large group is spread over many tasks and never emits its pairs. A pair at
    the threshold shares no band with probability 5e-6.
    """
    signed = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
            _signatures,
            "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, packed binary, bands array<bigint>",
        ),
        "signatures",
    )
    worded = signed.where("node is not null")
    names = worded.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles")
    )
    members = _blocks(_groups(worded).join(names.where("first_id is not null"), "node"))
    sets = (
        docs.select("doc_id", "text")
        .join(members.withColumnRenamed("first_id", "doc_id"), "doc_id")
        .select("text", "node", "group", "blocks", "block")
        .mapInArrow(_full_sets, "node bigint, group bigint, blocks int, block int, shingles array<bigint>")
    )
    packed = worded.select("node", "packed").dropDuplicates(["node"])
    linked = _with_roots(connected_components(_links(sets.join(packed, "node"))))

    reached = linked.join(names, "node")
    lowest = reached.groupBy("component").agg(F.min("first_id").alias("lowest"))
    labels = names.join(
        reached.join(lowest, "component").select("node", "lowest"), "node", "left"
    ).select("node", F.coalesce("lowest", "first_id").alias("label"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("label"))
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "node")
        .join(labels, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
            "text_hash",
        )
    )


def _with_roots(components: DataFrame) -> DataFrame:
    return components.union(components.select("component", "component").distinct())


def _groups(signed: DataFrame) -> DataFrame:
    """Nodes that a chain of shared band buckets connects; a node that shares none is in no group."""
    in_band = signed.select("node", F.explode("bands").alias("band"))
    shared = (
        in_band.groupBy("band")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .where("pivot != last")
        .select("band", "pivot")
    )
    chained = in_band.join(shared, "band").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return _with_roots(connected_components(chained)).toDF("node", "group")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each group's nodes into as many blocks as its shingles need."""
    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    counts = members.groupBy("group").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return members.join(counts, "group").select("first_id", "node", "group", "blocks", block.alias("block"))


def _links(sets: DataFrame) -> DataFrame:
    """Compare each block with itself and with the other blocks of its group."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = sets.select("*", other).select(
        "group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "block", "node", "packed", "shingles")
    return paired.groupBy("group", "one", "two").applyInArrow(_link_block, "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies, with all its columns.

    The one with the smallest doc_id stays. Rows repeated exactly in doc_id and
    text count as one document; rows without words or without doc_id stay.
    """
    dropped = near_duplicates(docs).where("not kept").select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")
    )
    text_hash = F.xxhash64(docs["text"])
    same = (docs["doc_id"] == dropped["dropped_id"]) & (text_hash == dropped["dropped_hash"])
    rest = docs.join(dropped.distinct(), same, "left_anti")
    return rest.dropDuplicates(["doc_id", "text"])
