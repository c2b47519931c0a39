"""Compression of vectors to a few small numbers, one for each part of a vector.

Each part position has a codebook, and a part is replaced by the number of the
nearest entry. The parts lie in flat blocks along a Hilbert curve, so that those
of a block are close to each other. A block knows the box around its points and
their sum. Entries that are further from the whole box than another one is from
its furthest corner can't be nearest to any point in it; where a single entry is
left, the sum stands for all points. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: Points in a block.
BLOCK = 128
#: Larger components count as this, so that distances fit in 64 bits.
LARGEST = 2**24


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Leading 63 bits of each cell's place on the Hilbert curve.

    ``cells`` has a row for each cell, with one whole number of ``bits`` bits per
    dimension. The turns and flips of the curve are undone from the coarsest cube
    down, then the bits are read as a Gray code (Skilling 2004).
    """
    axes = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for axis in axes:
            flipped = (axis >> bit & 1).astype(bool)
            swapped = np.where(flipped, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(flipped, lower, swapped)
            axis ^= swapped
    for before, axis in pairwise(axes):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    places = np.zeros(len(cells), np.int64)
    for k in range(min(63, bits * len(axes))):
        places = places << 1 | axes[k % len(axes)] >> bits - 1 - k // len(axes) & 1
    return places


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Numbers of the entries that can be nearest to a point in the box, in order."""
    below, above = low - entries, entries - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    most = (np.maximum(high - entries, entries - low) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point, ties to the lower number."""
    if points.shape[1] * (2 * max(abs(points).max(initial=0), abs(entries).max(initial=0))) ** 2 < 2**53:
        points, entries = points.astype(float), entries.astype(float)  # exact there, and much faster
    distances = (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(points)), best].astype(np.int64)


def _packed(points: np.ndarray) -> pa.Array:
    """One binary value for each row of 32-bit numbers."""
    data = np.ascontiguousarray(points, np.int32)
    ends = np.arange(len(data) + 1, dtype=np.int32) * (4 * data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _blocks(vectors: DataFrame, books: list[np.ndarray], block: int) -> DataFrame:
    """The parts of all vectors in blocks: position, boxes, sums, points and the rows they belong to."""
    cuts = [0, *np.cumsum([book.shape[1] for book in books]).tolist()]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, cuts[-1])
            for part, (start, end) in enumerate(pairwise(cuts)):
                own, book = values[:, start:end], books[part]
                bits = max(1, min(8, 63 // max(1, end - start)))
                low, span = book.min(0), np.ptp(book, axis=0) + 1
                cells = np.clip((own - low) * (1 << bits) // span, 0, (1 << bits) - 1)
                places = hilbert_places(cells, bits) if end > start else np.zeros(len(own), np.int64)
                columns = [np.full(len(own), part, np.int32), places, batch["row"], _packed(own)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "place", "row", "point"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, found = batch["part"].to_numpy(), []
            for part in np.unique(of).tolist():
                own = batch.filter(pa.array(of == part))
                for start in range(0, len(own), block):
                    piece = own.slice(start, block)
                    points = np.frombuffer(b"".join(piece["point"].to_pylist()), np.int32)
                    points = points.reshape(len(piece), -1).astype(np.int64)
                    found.append({
                        "part": part, "rows": piece["row"].to_pylist(), "points": points.astype(np.int32).tobytes(),
                        "low": points.min(0), "high": points.max(0), "sums": points.sum(0),
                    })
            if found:
                yield pa.RecordBatch.from_pylist(found)

    placed = vectors.mapInArrow(parts, "part int, place bigint, row bigint, point binary")
    order = ["part", "place", "row"]  # the row keeps copies of one vector from meeting in one task
    numbers = ", ".join(f"{c} array<bigint>" for c in ("low", "high", "sums"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        packed, f"part bigint, rows array<bigint>, points binary, {numbers}"
    )


def _assigned(batch: pa.RecordBatch, books: list[np.ndarray]) -> Iterator[tuple]:
    """Each block with its possible entries, and a function for its points."""
    for block in batch.to_pylist():
        book = books[block["part"]]
        low, high = np.array(block["low"], np.int64), np.array(block["high"], np.int64)
        points = np.frombuffer(block["points"], np.int32).reshape(len(block["rows"]), -1).astype(np.int64)
        yield block, points, shortlist(low, high, book), book


def _improved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Replace each entry by the floored mean of the parts nearest to it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for block, points, able, book in _assigned(batch, books):
                part = block["part"]
                if len(able) == 1:
                    counts[part][able] += len(points)
                    sums[part][able] += np.array(block["sums"], np.int64)
                else:
                    best = able[nearest(points, book[able])[0]]
                    counts[part] += np.bincount(best, minlength=len(book))
                    np.add.at(sums[part], best, points)
        used = [(part, entry) for part, count in enumerate(counts) for entry in np.flatnonzero(count).tolist()]
        if used:
            yield pa.RecordBatch.from_pylist(
                [{"part": p, "entry": e, "count": int(counts[p][e]), "sums": sums[p][e]} for p, e in used]
            )

    widest = max(book.shape[1] for book in books)
    totals = blocks.mapInArrow(tally, "part bigint, entry bigint, count bigint, sums array<bigint>")
    sums = F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(widest)))
    better = [book.copy() for book in books]
    for row in totals.groupBy("part", "entry").agg(F.sum("count").alias("n"), sums.alias("sums")).collect():
        width = books[row.part].shape[1]
        better[row.part][row.entry] = np.array(row.sums[:width], np.int64) // row.n
    return better


def compress(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, block: int = BLOCK
) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn codebooks from all vectors and replace each vector by its codes.

    Takes ``vec_id`` and ``vector``, an array of whole numbers. A vector is cut
    into ``parts`` consecutive parts, equal if its length allows. The codebooks
    start as the parts of the vectors with the smallest ids and are improved
    ``rounds`` times. An entry that no part is nearest to stays.

    Returns the rows with their other columns, ``codes`` (the number of an entry
    for each part) and ``error`` (the squared distance to those entries), and the
    codebooks, an array of entries for each part. Columns of those names are
    replaced. Rows without vector or with a null component are left out, and
    those of another length than the first vector have no codes. Repeated rows
    and ids stay; among equal ids the smaller vector comes first, null ids come
    last. Without vectors there are no rows and no codebooks. Components beyond
    2**24 count as that.
    """
    within = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("bigint"))
    others = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("vector", "codes", "error")]
    usable = vectors.where("forall(vector, x -> x is not null) and size(vector) > 0")
    numbered = stored(
        usable.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("own"), within.alias("vector")),
        "vectors",
    )
    ordered = numbered.orderBy(F.col("own.vec_id").asc_nulls_last(), "vector").select("vector")
    if not (leading := ordered.first()):
        empty = numbered.select("own.*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("bigint").alias("error"))
        return empty, []
    width = len(leading.vector)
    start = np.array([r.vector for r in ordered.where(F.size("vector") == width).limit(entries).collect()], np.int64)
    books = [np.ascontiguousarray(part) for part in np.array_split(start, parts, axis=1)]
    blocks = stored(_blocks(numbered.where(F.size("vector") == width).select("row", "vector"), books, block), "blocks")
    for _ in range(rounds):
        books = _improved(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, points, able, book in _assigned(batch, books):
                best, errors = nearest(points, book[able])
                part = np.full(len(points), found["part"], np.int32)
                columns = [found["rows"], part, able[best].astype(np.int32), errors]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "part", "entry", "error"])

    coded = blocks.mapInArrow(encode, "row bigint, part int, entry int, error bigint").groupBy("row").agg(
        F.array(*(F.max(F.when(F.col("part") == p, F.col("entry"))) for p in range(parts))).alias("codes"),
        F.sum("error").alias("error"),
    )
    return numbered.select("row", "own").join(coded, "row", "left").select("own.*", "codes", "error"), books
