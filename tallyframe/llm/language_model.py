"""A hashed maximum-entropy language model that scores whole texts.

A word is reached in three choices of one in 16: class, subclass and word. The
most frequent words have a leaf each, all others share leaves by their last
letters and are told apart by how often they occur. Each choice is a softmax over
features of the words before: the last one, the one before that, and both. A
feature's weights lie in a row of a table of fixed size that a hash picks.

Every task trains on its own texts in small batches, starting from the same
weights, and the results are averaged by how often each row was used. What the
tasks and the driver hold is of fixed size; counts of all words stay in a table.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

WAYS, DEPTH = 16, 3
#: Words with a leaf of their own, and leaves that all others share.
OWN, SHARED = 3584, 512
#: Words whose counts every task knows; the others meet theirs in a join.
FREQUENT = 2**18
#: Rows of each weight table, a power of two.
ROWS_BITS = 15
FEATURES = 3
#: Tokens that make a task's weights worth sending, and parts in which a table is sent.
SHARE, SLICES = 2_000_000, 8
#: Tokens in one gradient step, and bytes of text that are read at once.
STEP, CHUNK = 16_384, 2_000_000
#: Largest change of a weight in its first step, and uses of a row after which it slows down.
RATE, CALM = 1.0, 3.0

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: The token that ends every text; a word never has this hash.
END = np.uint64(0)


class Vocabulary(NamedTuple):
    """What every task knows of the training texts' words."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    leaves: np.ndarray  # -1 for words without a leaf of their own
    shared: np.ndarray  # for each shared leaf, the occurrences and words it stands for, and one for unknown words
    priors: np.ndarray  # logarithms of each choice's share, for each class and subclass
    tokens: int
    distinct: int


def read_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield for a few texts at a time: number of the first, word hashes, last letters, and where each text ends.

    Words are separated by white space, A to Z count as small letters, and each
    text ends in a token of its own. Null texts are empty.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
        part = pc.fill_null(texts.slice(start, stop - start), "")
        joined = pc.binary_join_element_wise(part, "\0", "", " ").cast(pa.large_string())
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        letters = LOWER[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        edges = np.flatnonzero(np.diff(SPACES[letters], prepend=True))
        begins, ends = edges[::2], edges[1::2]
        powers, inverse = _powers(len(letters))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * powers)])
        words = (sums[ends] - sums[begins]) * inverse[begins]
        last = letters[ends - 1].astype(np.uint32)
        for back in (2, 3):
            last = last << np.uint32(8) | np.where(ends - begins >= back, letters[np.maximum(ends - back, 0)], 0)
        final = np.searchsorted(begins, offsets[1:] - offsets[0] - 2)
        words[final] = END
        yield start, words, last, final
        start = stop


_POWERS: list[np.ndarray] = []


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, remembered for the longest text so far."""
    if not _POWERS or len(_POWERS[0]) < length:
        for k, factor in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(length, factor, np.uint64)
            steps[0] = 1
            _POWERS[k : k + 1] = [np.multiply.accumulate(steps)]
    return [p[:length] for p in _POWERS]


def _leaves(words: np.ndarray, last: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word's leaf, and its place in the vocabulary or -1."""
    places = np.searchsorted(vocabulary.words, words)
    places[places == len(vocabulary.words)] = 0
    places = np.where(vocabulary.words[places] == words, places, -1) if len(vocabulary.words) else np.full(len(words), -1)
    own = np.where(places >= 0, vocabulary.leaves[places], -1) if len(vocabulary.words) else places
    return np.where(own >= 0, own, OWN + shared_leaf(last)), places


def shared_leaf(last: np.ndarray) -> np.ndarray:
    """One of the shared leaves for a word's last letters."""
    return (last.astype(np.uint64) * MIX >> np.uint64(40)).astype(np.int64) % SHARED


def _contexts(words: np.ndarray, final: np.ndarray) -> list[np.ndarray]:
    """The features of every token: the word before, the one before that, and both."""
    first = np.concatenate([[0], final[:-1] + 1])
    before = np.concatenate([[END], words[:-1]])
    before[first] = END
    earlier = np.concatenate([[END], before[:-1]])
    earlier[first] = END
    return [before * np.uint64(7), earlier * np.uint64(3) + np.uint64(17), before * np.uint64(5) + earlier * np.uint64(BASE)]


def _choices(leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each choice on the way to the leaves: its number among all choices, and what is chosen."""
    passed = 0
    for depth in range(DEPTH):
        below = WAYS ** (DEPTH - depth - 1)
        yield passed + leaves // (below * WAYS), leaves // below % WAYS
        passed += WAYS**depth


def walk(
    leaves: np.ndarray, contexts: list[np.ndarray], priors: np.ndarray, weights: np.ndarray, uses: np.ndarray | None = None
) -> np.ndarray:
    """Logarithm of the probability of each leaf; with ``uses``, also improve the weights by one step.

    ``weights`` has a table for each depth and feature, and ``uses`` how often its rows were used.
    """
    total = np.zeros(len(leaves))
    ones, ways, size = np.ones((WAYS, 1), np.float32), np.arange(WAYS), weights.shape[1]
    shift = np.uint64(64 - size.bit_length() + 1)
    for depth, (choice, chosen) in enumerate(_choices(leaves)):
        odds = np.take(priors, choice, axis=0)
        key = (choice + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        rows = []
        for feature, context in enumerate(contexts):
            mixed = context + key
            mixed ^= mixed >> np.uint64(31)
            rows.append((mixed * MIX >> shift).astype(np.int64))
            odds += np.take(weights[depth * FEATURES + feature], rows[-1], axis=0)
        np.exp(odds, out=odds)
        odds /= odds @ ones
        flat, at = odds.ravel(), np.arange(len(leaves)) * WAYS + chosen
        total += np.log(flat[at])
        if uses is None:
            continue
        flat[at] -= 1  # now the gradient
        for feature, own in enumerate(rows):
            table, used = weights[depth * FEATURES + feature], uses[depth * FEATURES + feature]
            now = np.bincount(own, minlength=size).astype(np.float32)
            used += now
            pace = -RATE / (np.sqrt(np.maximum(now, 1) * (used + 1)) + CALM)
            change = odds * np.take(pace, own)[:, None]
            np.add.at(table.ravel(), ((own * WAYS)[:, None] + ways).ravel(), change.ravel())
    return total


def _counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, with its shared leaf."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, last, _ in read_words(batch["text"]):
                found, first, counts = np.unique(words, return_index=True, return_counts=True)
                columns = [found.view(np.int64), shared_leaf(last[first]), counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "leaf", "n"])

    counted = texts.select("text").mapInArrow(count, "word bigint, leaf bigint, n bigint")
    return stored(counted.groupBy("word", "leaf").agg(F.sum("n").alias("n")), "word-counts")


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words, and what the shared leaves stand for."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    sizes = np.zeros((2, SHARED), np.int64)
    for row in counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        sizes[:, row.leaf] = row.n, row.distinct
    tokens, distinct = sizes.sum(1).tolist()
    own = top["leaf"].to_numpy()[:OWN]
    sizes[0] -= np.bincount(own, n[:OWN], SHARED).astype(np.int64)
    sizes[1] -= np.bincount(own, minlength=SHARED)
    shares = np.concatenate([n[:OWN], np.zeros(OWN - len(own)), sizes[0]]) + 0.5
    priors = []
    for depth in range(DEPTH):
        level = shares.reshape(WAYS**depth, WAYS, -1).sum(2)
        priors.append(np.log(level / level.sum(1, keepdims=True)))
    leaves = np.where(np.arange(len(words)) < OWN, np.arange(len(words)), -1)
    order = np.argsort(words)
    return Vocabulary(
        words[order], n[order], leaves[order], sizes.sum(0) + 1, np.concatenate(priors).astype(np.float32), tokens, distinct
    )


def _trained(texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """Weights after one pass over all texts."""
    own = vocabulary.leaves >= 0
    known = vocabulary._replace(**{c: getattr(vocabulary, c)[own] for c in ("words", "counts", "leaves")})
    tasks = math.ceil((vocabulary.tokens + 1) / SHARE)
    groups = math.ceil(math.sqrt(tasks))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        better, uses = weights.copy(), np.zeros(weights.shape[:2], np.float32)
        for batch in batches:
            for _, words, last, final in read_words(batch["text"]):
                leaves, contexts = _leaves(words, last, known)[0], _contexts(words, final)
                for k in range(0, len(words), STEP):
                    walk(leaves[k : k + STEP], [c[k : k + STEP] for c in contexts], known.priors, better, uses)
        group = TaskContext.get().partitionId() % groups
        for table in np.flatnonzero(uses.any(1)).tolist():
            weighted = np.column_stack([better[table] * uses[table][:, None], uses[table]])
            for k, own in enumerate(np.split(weighted, SLICES)):
                part = table * SLICES + k
                yield pa.RecordBatch.from_pylist([{"part": part, "group": group, "sums": zlib.compress(own.tobytes(), 1)}])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(zlib.decompress(row["sums"]), np.float32)
                sums[row["part"]] = sums.get(row["part"], 0) + own
        for part, own in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "group": 0, "sums": zlib.compress(own.tobytes(), 1)}])

    kinds = "part bigint, group bigint, sums binary"
    changed = texts.select("text").coalesce(tasks).mapInArrow(learn, kinds)
    for keys in (["part", "group"], ["part"]):  # in two steps, so that no task reads what all others send
        changed = changed.repartition(*keys).mapInArrow(add_up, kinds)
    better = weights.copy()
    for row in changed.collect():
        sums = np.frombuffer(zlib.decompress(row["sums"]), np.float32).reshape(-1, WAYS + 1)
        table, k = divmod(row["part"], SLICES)
        own, used = np.split(better[table], SLICES)[k], sums[:, -1] > 0
        own[used] = sums[used, :-1] / sums[used, -1:]
    return better


def score_texts(texts: DataFrame, training: DataFrame, passes: int = 1) -> DataFrame:
    """Learn a model from the training texts and score others.

    Both tables have a ``text`` column, and the texts to score a ``doc_id``;
    other columns are ignored. A text's tokens are its words, split at white
    space with A to Z in lower case, and an end.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts
    have), ``train_tokens`` (all tokens of those), ``base_score`` (the sum over
    tokens of log10 of their share, each count raised by one) and ``score`` (log10
    of the text's probability by the model). There is one row for each row to
    score, repeated ones too. Null texts are empty, and an empty text is an end
    alone. Without training texts no word is known and all weights are zero.
    """
    counts = _counts(training)
    vocabulary = _vocabulary(counts)
    weights = np.zeros((DEPTH * FEATURES, 2**ROWS_BITS, WAYS), np.float32)
    for _ in range(passes):
        weights = _trained(training, vocabulary, weights)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))
    total = vocabulary.tokens + vocabulary.distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        for batch in batches:
            for start, words, last, final in read_words(batch["text"]):
                leaves, places = _leaves(words, last, known)
                contexts = _contexts(words, final)
                steps = [slice(k, k + STEP) for k in range(0, len(words), STEP)]
                model = np.concatenate([walk(leaves[s], [c[s] for c in contexts], known.priors, weights) for s in steps])
                counted = np.where(places >= 0, np.log10(known.counts[places] + 1), 0) if len(known.words) else places * 0.0
                inside = leaves >= OWN
                among = np.where(inside, counted - np.log10(known.shared[np.where(inside, leaves - OWN, 0)]), 0)
                begins = np.concatenate([[0], final[:-1] + 1])
                lengths = final - begins + 1
                scores = np.add.reduceat(model / np.log(10) + among, begins)
                bases = np.add.reduceat(counted, begins) - lengths * np.log10(total)
                ids = batch["doc_id"].slice(start, len(final))
                rare = np.flatnonzero(places < 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "n_tokens": lengths, "n_known": np.add.reduceat((places >= 0).astype(np.int64), begins),
                    "base_score": bases, "score": scores,
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare, np.append(begins, len(words))).astype(np.int32), words[rare].view(np.int64)
                    ),
                })

    kinds = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, {kinds}")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = counts.join(scored.select("row", F.explode("rare").alias("word")), "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
