"""Find benchmark items inside training texts.

The items form a BM25 inverted index. Every passage of every text is a query;
block-max WAND retrieves the items that score above a threshold, skipping
blocks whose best possible score is too low. What is retrieved counts only if
the item's question and answer really occur around the passage. Long items are
indexed in pieces, so that a passage can hold what it has to match.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a passage; passages overlap by half, so a piece of half the size lies whole in one of them.
PASSAGE_WORDS = 128
#: Most words of an indexed piece; the pieces of a longer item overlap by half.
PIECE_WORDS = PASSAGE_WORDS // 2
#: An item is retrieved if a passage reaches this share of the score of one of the item's pieces.
LEAST_SCORE = 0.6
#: Share of a question's or answer's word n-grams that must occur in the text around the passage.
LEAST_OVERLAP = 0.6
GRAM = 3
K1, B = 1.2, 0.75
#: Pieces in a block of the index.
BLOCK_ITEMS = 4
#: Characters of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_CHARACTERS = 20_000_000

#: Characters around a word that do not belong to it.
_EDGES = string.punctuation + "¡¿«»“”„‘’…–—"


def words_of(text: str) -> list[str]:
    """Lower-case words between white space, without the punctuation around them."""
    return [word for word in (token.strip(_EDGES) for token in text.lower().split()) if word]


class _TermNumbers(dict):
    """Term number of each token seen in a text; words that no item has share the number after the last."""

    def __init__(self, terms: dict[str, int]) -> None:
        super().__init__()
        self.terms = terms

    def __missing__(self, token: str) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        number = self[token] = self.terms.get(token.strip(_EDGES), len(self.terms))
        return number


def split_item(text: str) -> tuple[str, str]:
    """Split an item given as one text into question and answer: its last sentence is the answer.

    A text of one sentence is all question.
    """
    parts = regex.split(r"(?<=[.?!])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text.strip(), "")


def pieces_of(words: list[str]) -> list[list[str]]:
    """An item's words in overlapping pieces of at most :data:`PIECE_WORDS`; a short item is one piece."""
    step = PIECE_WORDS // 2
    return [words[k : k + PIECE_WORDS] for k in range(0, max(1, len(words) - step), step)]


class ItemIndex:
    """BM25 index of the pieces of benchmark items; a piece's scores are shares of what its own text scores."""

    def __init__(self, items: list[tuple[int, str, str]]) -> None:
        words = [words_of(f"{question} {answer}") for _, question, answer in items]
        held = [k for k, own in enumerate(words) if own]
        self.items = [items[k] for k in held]
        self.sizes = [len(words[k]) for k in held]
        pieces = [(item, piece) for item, k in enumerate(held) for piece in pieces_of(words[k])]
        #: Number of the item that each piece belongs to.
        self.owners = [item for item, _ in pieces]
        words = [piece for _, piece in pieces]
        self.longest = max(map(len, words), default=0)
        mean = sum(map(len, words)) / max(1, len(words))
        frequency = Counter(w for own in words for w in set(own))
        terms = {w: k for k, w in enumerate(frequency)}
        self.numbers = _TermNumbers(terms)
        rarity = {w: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        blocks = max(1, math.ceil(len(words) / BLOCK_ITEMS))
        self.block_best = np.zeros((len(terms) + 1, blocks), np.float32)
        for piece, own in enumerate(words):
            norm = K1 * (1 - B + B * len(own) / mean)
            score = {w: rarity[w] * n * (K1 + 1) / (n + norm) for w, n in Counter(own).items()}
            whole = sum(score.values())
            for w, value in score.items():
                term = terms[w]
                postings[term].append((piece, value / whole))
                best = self.block_best[term, piece // BLOCK_ITEMS]
                self.block_best[term, piece // BLOCK_ITEMS] = max(best, value / whole)
        self.postings = dict(postings)
        self.parts = [[words_of(part) for part in item[1:]] for item in self.items]

    def reachable(self, terms: np.ndarray) -> np.ndarray:
        """Passages of a text, by number, in which some block may reach the threshold.

        Adds up the blocks' best scores over the distinct terms of each half
        passage; a term in both halves counts twice, which only loosens the bound.
        """
        step = PASSAGE_WORDS // 2
        width = len(self.block_best)
        keys = np.unique(np.arange(len(terms)) // step * width + terms)
        halves, starts = np.unique(keys // width, return_index=True)
        best = np.zeros((-(-len(terms) // step) + 1, self.block_best.shape[1]), np.float32)
        best[halves] = np.add.reduceat(self.block_best[keys % width], starts)
        return np.flatnonzero((best[:-1] + best[1:]).max(1) >= LEAST_SCORE - 1e-4)

    def search(self, terms: np.ndarray, least: float = LEAST_SCORE) -> dict[int, float]:
        """All pieces that the distinct ``terms`` score at least ``least``, with their scores."""
        reachable = np.flatnonzero(self.block_best[terms].sum(0) >= least - 1e-4)
        found: dict[int, float] = {}
        for block in reachable.tolist():
            found |= self._search_block(terms, block, least)
        return found

    def _search_block(self, terms: np.ndarray, block: int, least: float) -> dict[int, float]:
        """WAND within a block: move to the first piece where the lists' best scores can reach ``least``."""
        first, end = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
        lists = []
        for term in terms.tolist():
            own = [(piece, value) for piece, value in self.postings.get(term, ()) if first <= piece < end]
            if own:
                lists.append([own, 0, float(self.block_best[term, block])])
        found: dict[int, float] = {}
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for own, at, best in lists:
                bound += best
                if bound >= least - 1e-4:
                    pivot = own[at][0]
                    break
            if pivot is None:
                break
            if lists[0][0][lists[0][1]][0] == pivot:
                score = sum(own[at][1] for own, at, _ in lists if own[at][0] == pivot)
                if score >= least:
                    found[pivot] = score
                pivot += 1
            for entry in lists:
                while entry[1] < len(entry[0]) and entry[0][entry[1]][0] < pivot:
                    entry[1] += 1
            lists = [x for x in lists if x[1] < len(x[0])]
        return found


def overlap(part: list[str], words: list[str]) -> float | None:
    """Share of the part's distinct word n-grams that ``words`` hold; null for a part without words."""
    size = min(GRAM, len(part))
    if not size:
        return None
    own, there = ({tuple(x[k : k + size]) for k in range(len(x) - size + 1)} for x in (part, words))
    return len(own & there) / len(own)


def find_items(text: str | None, index: ItemIndex) -> list[tuple[int, float, float | None, float | None]]:
    """Items that occur in ``text``: (item, score, question overlap, answer overlap), best passage each.

    An item without question or answer has a null overlap there, and the other
    part decides.
    """
    tokens = (text or "").lower().split()
    terms = np.fromiter(map(index.numbers.__getitem__, tokens), np.int64, len(tokens))
    best: dict[int, tuple] = {}
    if not tokens or not index.items:
        return []
    for start in (index.reachable(terms) * (PASSAGE_WORDS // 2)).tolist():
        own = np.unique(terms[start : start + PASSAGE_WORDS])
        for piece, score in index.search(own).items():
            item = index.owners[piece]
            if item in best and best[item][1] >= score:
                continue
            reach = max(index.longest, index.sizes[item])
            around = tokens[max(0, start - reach) : start + PASSAGE_WORDS + reach]
            around = words_of(" ".join(around))
            shares = [overlap(part, around) for part in index.parts[item]]
            if all(x is None or x >= LEAST_OVERLAP for x in shares):
                best[item] = (index.items[item][0], score, *shares)
    return list(best.values())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that training documents contain.

    ``benchmark`` has ``item_id``, ``question`` and ``answer``; ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored. Returns a row for each
    document and item found: ``doc_id``, ``item_id``, ``score`` (0 to 1, the
    best passage's share of the BM25 score of the item, or of a piece of it if
    it is long), ``question_overlap``
    and ``answer_overlap``.

    Items without words are never found, nor is anything in texts without
    words. Repeated rows give repeated results, and a row without doc_id gives
    a null there. An empty table on either side gives an empty result.
    """
    sized = benchmark.select(
        "item_id", "question", "answer",
        (F.coalesce(F.length("question"), F.lit(0)) + F.coalesce(F.length("answer"), F.lit(0))).alias("size"),
    )
    passes = max(1, math.ceil((sized.agg(F.sum("size")).first()[0] or 0) / INDEX_CHARACTERS))
    found = [
        _search_slice(docs, sized.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k))
        for k in range(passes)
    ]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _search_slice(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search with one index, which is small enough to be sent to every executor."""
    items = [(r.item_id, r.question or "", r.answer or "") for r in benchmark.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            rows = [
                (doc_id, *hit)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for hit in find_items(text, index)
            ]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that contain no benchmark item, with all their columns.

    Rows without doc_id or text stay.
    """
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")
