"""Byte-level byte-pair encoding and decoding by a given vocabulary.

Pairs wait in buckets, one per merge rank. A hierarchical bitmap of the filled
buckets finds the lowest rank in a few steps, so a pre-token of any length is
encoded in near-linear time.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files expect a text to be split before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: An encoder sets aside what it has seen once that is longer than this, and forgets what it set aside before.
REMEMBERED_CHARACTERS = 4_000_000
#: Texts are encoded together up to this length; a longer one is encoded by itself.
RUN_CHARACTERS = 300_000
#: Bits of one word of the bitmap, as a power of two; Python's integers are as long as needed.
WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1
#: A byte that no UTF-8 text holds.
GAP = b"\xff"

_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACES = regex.compile(r"\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a line for each token, base64 of its bytes and its rank."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all single bytes, and of all pairs of bytes; -1 where a pair has none."""
    single = [bytes([k]) for k in range(256)]
    pairs = [[ranks.get(a + b, -1) for b in single] for a in single]
    return np.array([ranks[a] for a in single], np.int32), np.array(pairs, np.int32)


def merge(pieces: list[bytes], ranks: dict[bytes, int], starts: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Token ids of pre-tokens, as the bytes of 32-bit numbers.

    In each pre-token the lowest-ranked neighbours are merged, leftmost first,
    until none can be merged. All pre-tokens share one queue. They are joined by
    a byte that UTF-8 never uses, so that no pair reaches across.

    ``buckets`` holds, for each rank, the positions whose pair has that rank.
    The filled buckets are marked in a bitmap of two levels, ``words`` and above
    them ``top``, in which the lowest set bits lead to the lowest rank. A
    position whose pair has changed since it was queued is skipped. ``starts``
    is what :func:`byte_ranks` gives.
    """
    if not pieces:
        return []
    find = ranks.get
    data = GAP + GAP.join(pieces) + GAP
    codes = np.frombuffer(data, np.uint8)
    # Part i runs from i to after[i]; its token is -1 once it was merged into another.
    after = list(range(1, len(data) + 1))
    before = list(range(-1, len(data) - 1))
    tokens = starts[0][codes].tolist()
    first = starts[1][codes[:-1], codes[1:]]
    pairs = [*first.tolist(), -1]
    order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
    filled, cuts = np.unique(first[order], return_index=True)
    filled = filled.tolist()
    buckets = dict(zip(filled, [part.tolist() for part in np.split(order, cuts[1:])]))
    words: defaultdict[int, int] = defaultdict(int)
    top = 0
    filled = list(buckets)
    while True:
        for rank in filled:
            words[rank >> WORD_BITS] |= 1 << (rank & LOW_BITS)
            top |= 1 << (rank >> WORD_BITS)
        if not top:
            break
        word = (top & -top).bit_length() - 1
        marks = words[word]
        rank = (word << WORD_BITS) + (marks & -marks).bit_length() - 1
        words[word] = marks & (marks - 1)
        if not words[word]:
            top &= top - 1
        filled = []
        bucket = buckets.pop(rank)
        bucket.sort()
        lowest = rank
        rest = iter(bucket)
        for i in rest:
            if pairs[i] != rank:
                continue
            middle = after[i]
            end = after[i] = after[middle]
            before[end] = i
            tokens[i], tokens[middle], pairs[middle] = rank, -1, -1
            earlier = before[i]
            for start, found in ((i, find(data[i : after[end]], -1)), (earlier, find(data[earlier:end], -1))):
                pairs[start] = found
                if found < 0:
                    continue
                if found in buckets:
                    buckets[found].append(start)
                else:
                    buckets[found] = [start]
                    filled.append(found)
                    if found < lowest:
                        lowest = found
            if lowest < rank:  # a merge led to a lower rank, which comes first
                break
        if left := list(rest):
            buckets[rank] = left
            filled.append(rank)
    held = np.array(tokens, np.int32)
    kept = np.cumsum(held >= 0)
    ids = held[held >= 0].tobytes()
    gaps = (kept[codes == GAP[0]] * held.itemsize).tolist()
    return [ids[start : end - held.itemsize] for start, end in pairwise(gaps)]


class Encoder(dict):
    """Encodes texts; knows the ids of tokens and of the parts of texts seen lately.

    Parts that were set aside in ``earlier`` are taken back when they occur again,
    so frequent ones are never forgotten.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.starts = byte_ranks(ranks)
        self.set_aside()

    def set_aside(self) -> None:
        """Start afresh with the tokens that a text may hold as a whole match of the split pattern."""
        self.earlier = dict(self)
        self.clear()
        self.characters = 0
        for token, rank in self.ranks.items():
            text = token.decode(errors="ignore")
            if text.encode() == token and len(_SPLIT.findall(text)) == 1:
                self[text] = np.int32(rank).tobytes()
        self[""] = b""

    def learn(self, parts: set[str]) -> None:
        """Encode parts of texts; each match of the split pattern is merged by itself."""
        cut = {part: _SPLIT.findall(part) for part in parts if not part.removeprefix(" ").isalpha()}
        pieces = parts - cut.keys()
        pieces.update(piece for found in cut.values() for piece in found if piece not in self)
        self.update(zip(pieces, merge([piece.encode() for piece in pieces], self.ranks, self.starts)))
        self.update({part: b"".join(map(self.__getitem__, found)) for part, found in cut.items()})
        self.characters += sum(map(len, pieces)) + sum(map(len, cut))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.set_aside()
        parts = [text_parts(text) for text in texts]
        unseen = set().union(*parts).difference(self)
        again = {part: self.earlier[part] for part in unseen if part in self.earlier}
        self.update(again)
        self.characters += sum(map(len, again))
        self.learn(unseen.difference(again))
        return [np.frombuffer(b"".join(map(self.__getitem__, found)), np.int32) for found in parts]


def text_parts(text: str) -> list[str]:
    """Cut a text where the split pattern always starts a match.

    That is at every space that follows anything but white space. A text with
    other spaces is cut by the pattern itself.
    """
    if _SPACES.search(text):
        return _SPLIT.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs that are encoded together; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARACTERS:
            yield run
            run, size = [], 0
    yield run


def _offsets(lengths: Iterable[int]) -> pa.Array:
    return pa.array(np.cumsum([0, *lengths]), pa.int32())


@lru_cache(maxsize=1)
def _encoder(vocabulary: Broadcast) -> Encoder:
    """The encoder of a vocabulary, kept by a worker process from task to task."""
    return Encoder(vocabulary.value)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids (array of int) of a string column; a null or empty text has none.

    No special tokens are used: text that looks like one is ordinary text.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in texts:
            encoded = [(np.concatenate(ids), [*map(len, ids)]) for ids in map(encoder.encode, _runs(batch)) if ids]
            lengths = (size for _, sizes in encoded for size in sizes)
            ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in encoded)])
            yield pa.ListArray.from_arrays(_offsets(lengths), pa.array(ids))

    return token_ids(text)


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes (binary) that an array of token ids stands for; null or no ids give no bytes.

    Fails on an id that the vocabulary lacks.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: token for token, rank in shared.value.items()}
        tokens = pa.array(map(pieces.get, range(max(pieces) + 1)), pa.binary())
        for batch in lists:
            found = tokens.take(batch.flatten())
            if found.null_count:
                raise ValueError("a token id is not in the vocabulary")
            # The tokens lie one after the other, so a text runs from its first token to its last.
            ends = np.frombuffer(found.buffers()[1], np.int32) if len(found) else np.zeros(1, np.int32)
            cuts = np.cumsum([0, *pc.fill_null(pc.list_value_length(batch), 0).to_pylist()])
            yield pa.Array.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(ends[cuts].tobytes()), found.buffers()[2]]
            )

    return decoded(token_ids)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of its text for every row of ``docs``.

    Repeated rows and rows without doc_id are encoded like any other; other
    columns are ignored.
    """
    return docs.select("doc_id", encode(F.col("text"), ranks).alias("token_ids"))
