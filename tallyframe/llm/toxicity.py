"""Toxicity scores from a weighted lexicon.

Texts and lexicon are folded alike, so that look-alike letters and digits used
in place of letters do not hide a word. An Aho-Corasick automaton finds all
terms in one pass over the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: Insults that count where there are no labels to learn from, each with the same weight.
BASE_TERMS = (
    "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "worthless",
)
BASE_WEIGHT = 5.0
#: Phrases in which a term is harmless, where there are no labels.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "circus clown")

#: Cyrillic and Greek letters that look like Latin ones, and the digits used for letters.
#: l, 1 and i are all read as i, since 1 stands for either letter.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeikvoptux"))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "l": "i"}
SYMBOLS = {"$": "s", "@": "a", "!": "i"}

#: Labelled rows that a lexicon is learned from at most; each is picked by a hash of its id.
FIT_ROWS = 20_000
#: A learned term occurs in this many distinct toxic texts, and in this share of them, at least.
LEAST_ROWS, LEAST_SHARE = 5, 0.01
#: Least log-odds of a learned term.
LEAST_WEIGHT = 3.0
#: Lengths of the stems that are learned beside whole words, to catch any ending.
STEM_LETTERS = (4, 5, 6)
#: Summed weight at which a short text counts as toxic.
TOXIC_LEVEL = 4.0
#: Words after which the summed weight counts half; in much longer texts its rate counts.
LONG_TEXT_WORDS = 1_000

_FOLD = str.maketrans(LOOK_ALIKES | DIGITS)
_IN_WORD = regex.compile(r"(?<=\w)[$@!]+(?=\w)")
_WORD = regex.compile(r"\w+")


def fold(text: str) -> str:
    """Lower-case, and read look-alike letters, digits and symbols within words as plain letters."""
    text = text.lower()
    if "$" in text or "@" in text or "!" in text:
        text = _IN_WORD.sub(lambda m: "".join(map(SYMBOLS.__getitem__, m[0])), text)
    return text.translate(_FOLD)


def _terms(text: str) -> set[str]:
    """A text's distinct folded words, and their stems marked with a star."""
    words = set(_WORD.findall(fold(text)))
    return words | {word[:size] + "*" for word in words for size in STEM_LETTERS if len(word) > size}


def _phrases(text: str, terms: set[str]) -> set[str]:
    """Pairs of neighbouring words of which one is a term."""
    words = _WORD.findall(fold(text))
    return {f"{a} {b}" for a, b in pairwise(words) if a in terms or b in terms}


def _counts(batches: Iterator[pa.RecordBatch], found: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each term occurs that ``found`` gives for a text."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(found(text or ""))
        terms = list(counts[0] | counts[1])
        columns = [terms, *([count[t] for t in terms] for count in (counts[1], counts[0]))]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["term", "toxic", "clean"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, float | None]:
    """Learn which words and stems mark toxic texts; returns folded terms with their weights.

    Phrases of two words that are commoner in clean texts although one of them is
    a term are harmless: they have no weight, and hide the term.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with null are left
    out). A term's weight is its log-odds of occurring in a toxic text; copies of
    a text count once. At most about ``fit_rows`` labelled rows are read, so the
    lexicon costs the same at any scale. Without toxic and clean labels it has
    :data:`BASE_TERMS` and :data:`EXCEPTIONS`.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    usable = usable.dropDuplicates(["doc_id"])
    slices = max(1, math.ceil(usable.count() / fit_rows))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(slices)) == 0)
    rows = stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic").distinct(), "labelled")
    counts = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return {fold(term): BASE_WEIGHT for term in BASE_TERMS} | dict.fromkeys(map(fold, EXCEPTIONS))

    def counted(found: Callable[[str], set[str]]) -> DataFrame:
        counts = rows.mapInArrow(lambda batches: _counts(batches, found), "term string, toxic bigint, clean bigint")
        return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    odds = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / clean)
    marked = (
        counted(_terms).where(F.col("toxic") >= max(LEAST_ROWS, LEAST_SHARE * toxic))
        .select("term", odds.alias("weight"))
        .where(F.col("weight") >= LEAST_WEIGHT)
    )
    lexicon = {row.term: row.weight for row in marked.collect()}
    harmless = counted(lambda text: _phrases(text, set(lexicon))).where((F.col("clean") >= LEAST_ROWS) & (odds < 0))
    return lexicon | {row.term: None for row in harmless.select("term").collect()}


def _automaton(lexicon: dict[str, float | None]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        stem = term.removesuffix("*")
        if stem == term or stem not in lexicon:
            found.add_word(stem, (len(stem), weight, stem != term))
    found.make_automaton()
    return found


def text_score(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Score one text from 0 to 1: its terms' weights against its length."""
    folded = fold(text or "")
    hits: dict[int, tuple[int, float]] = {}
    harmless = []
    for last, (size, weight, is_stem) in automaton.iter(folded):
        start, end = last + 1 - size, last + 1
        if start and folded[start - 1].isalnum():
            continue
        if not is_stem and end < len(folded) and folded[end].isalnum():
            continue
        if weight is None:
            harmless.append((start, end))
        else:
            hits[start] = (end, max(weight, hits.get(start, (0, 0))[1]))
    total = sum(w for s, (e, w) in hits.items() if not any(a <= s and e <= b for a, b in harmless))
    if not total:
        return 0.0
    words = 1 + folded.count(" ")
    level = total / (1 + words / LONG_TEXT_WORDS)
    return level / (level + TOXIC_LEVEL)


def toxicity(text: Column, lexicon: dict[str, float | None]) -> Column:
    """Toxicity of a string column, from 0 to 1; 0 for a text that is null, empty or free of terms.

    From 0.5 on a text counts as toxic. Only the text itself is looked at.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon)
        for batch in texts:
            yield batch.map(lambda text: text_score(text, automaton)).astype(float)

    return score(text)


def drop_toxic(docs: DataFrame, lexicon: dict[str, float | None]) -> DataFrame:
    """Keep the documents that score under 0.5, with all their columns.

    Each row is judged by itself, so repeated rows and rows without doc_id or
    text are treated like any other.
    """
    return docs.where(toxicity(docs["text"], lexicon) < 0.5)
