"""Remove lines and passages that repeat across documents, by hashing lines and their sentences.

Each line and each sentence is normalised and hashed, and digests are grouped
over the whole corpus. Of a repeated line only the earliest occurrence stays,
however short it is; so does that of a long run of sentences in lines that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: A run of repeated sentences inside lines that differ is removed only if it has this many words, so
#: that short sentences that recur by chance stay. Whole lines need no least length.
LEAST_WORDS = 30

_LINE = regex.compile(r"\S[^\n]*")
#: A sentence ends with its line at the latest.
_SENTENCE = regex.compile(r"\S(?:[^\n]*?[.!?](?=\s)|[^\n]*)")
_DROPPED = regex.compile(r"[^\w\s]+")
_UNITS = (
    "doc_id bigint, text_hash bigint, start int, end int, place int, last int, words int, digest bigint, "
    "sentence_again boolean, line_again boolean"
)
_UNIT_KINDS = [pa.int64(), pa.int64(), *[pa.int32()] * 5, pa.int64(), pa.bool_(), pa.bool_()]
_PASSAGES = "doc_id bigint, text_hash bigint, start int, end int, words bigint"


def _text_units(text: str) -> Iterator[tuple]:
    """Sentences and lines of a text; a line of one sentence is a single unit.

    ``place`` and ``last`` number the first and last sentence of a unit. The last
    two values tell whether the text has the same sentence, or line, earlier;
    they are null for a unit that is no sentence, or no whole line.
    """
    sentences: set[int] = set()
    lines: set[int] = set()
    place = 0
    for line in _LINE.finditer(text):
        own = []
        for sentence in _SENTENCE.finditer(text, line.start(), line.end()):
            words = _DROPPED.sub("", sentence[0].lower()).split()
            if words:
                own.append((sentence.start(), sentence.end(), words))
        if not own:
            continue
        whole = [word for _, _, words in own for word in words]
        line_digest = xxhash.xxh3_64_intdigest(" ".join(whole)) - (1 << 63)
        line_again = line_digest in lines
        lines.add(line_digest)
        if len(own) > 1:
            yield own[0][0], own[-1][1], place, place + len(own) - 1, len(whole), line_digest, None, line_again
        for start, end, words in own:
            digest = line_digest if len(own) == 1 else xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)
            yield start, end, place, place, len(words), digest, digest in sentences, line_again if len(own) == 1 else None
            sentences.add(digest)
            place += 1


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "start", "end", "place", "last", "words", "digest", "sentence_again", "line_again"]
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
            rows.extend((doc_id, text_hash, *unit) for unit in _text_units(text or ""))
            if len(rows) > 100_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _UNIT_KINDS)), names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _UNIT_KINDS)), names)


def _joined(units: list[dict]) -> Iterator[tuple[int, int, int]]:
    """Join a document's repeated units to passages: (start, end, words).

    A run of neighbouring units is one passage if it is long enough; of a
    shorter one only the whole lines are.
    """
    lines = {u["place"]: u for u in units if u["line"]}
    covered = {place for u in lines.values() for place in range(u["place"], u["last"] + 1)}
    parts = lines | {u["place"]: u for u in units if not u["line"] and u["place"] not in covered}
    runs: list[list[dict]] = []
    for _, unit in sorted(parts.items()):
        if not runs or unit["place"] > runs[-1][-1]["last"] + 1:
            runs.append([])
        runs[-1].append(unit)
    for run in runs:
        long = sum(u["words"] for u in run) >= LEAST_WORDS
        for removed, own in groupby(run, lambda u: long or u["line"]):
            if removed:
                passage = list(own)
                yield passage[0]["start"], passage[-1]["end"], sum(u["words"] for u in passage)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (doc_id, text_hash, *passage)
            for doc_id, text_hash, units in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "units")))
            for passage in _joined(units)
        ]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        names = ["doc_id", "text_hash", "start", "end", "words"]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find the lines and passages that occurred earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier
    means in a document with a smaller doc_id, or before in the same one. Every
    line that is an earlier line again counts, and so does every run of
    neighbouring sentences that all occurred earlier and that have
    :data:`LEAST_WORDS` words in all. Case and punctuation do not matter.
    Returns a row for each passage: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text), ``start`` and ``end`` (in characters, end exclusive) and ``words``. Neighbouring repeated lines are one
    passage, and passages do not overlap.

    Null and empty texts have no passages. Rows without doc_id neither have nor
    cause any. Texts that share a doc_id do not count as earlier than each other;
    each has its own passages, and equal rows have them once.
    """
    units = stored(docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(_units, _UNITS), "units")
    first = units.groupBy("digest").agg(
        F.expr("min(doc_id) filter (where sentence_again is not null)").alias("first_sentence"),
        F.expr("min(doc_id) filter (where line_again is not null)").alias("first_line"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    shared = first.where("first_id != last_id").select("digest", "first_sentence", "first_line")
    unit = ["doc_id", "text_hash", "place", "last", "start", "end", "words"]
    within = units.where("sentence_again or line_again").select(*unit, F.expr("coalesce(line_again, false)").alias("line"))
    across = (
        units.where("not coalesce(line_again, sentence_again)")
        .join(shared, "digest")
        .withColumn("line", F.expr("line_again is not null and doc_id > first_line"))
        .where("line or (sentence_again is not null and doc_id > first_sentence)")
    )
    repeats = within.union(across.select(within.columns)).groupBy("doc_id", "text_hash")
    return repeats.agg(F.collect_list(F.struct(*within.columns[2:])).alias("units")).mapInArrow(_passages, _PASSAGES)


def _without(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
    """Each text without its removed spans, and the spans that stay."""
    results = []
    for text, spans in zip(texts, removed):
        kept, at = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
            kept.append((at, start))
            at = max(at, end)
        kept = [(a, b) for a, b in [*kept, (at, len(text or ""))] if a < b]
        results.append((text and "".join(text[a:b] for a, b in kept), [{"start": a, "end": b} for a, b in kept]))
    return pd.DataFrame(results, columns=["text", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from every text the lines and passages that occurred earlier in the corpus.

    Returns the input rows with their columns, ``text`` without the passages,
    and two more: ``kept``, the offsets that the remaining parts have in the
    original text, and ``removed_words``. Columns of those names are replaced. A
    null text stays null; see :func:`repeated_passages` for what counts as repeated.
    """
    removed = repeated_passages(docs).groupBy(F.col("doc_id").alias("_from"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("start", "end")).alias("_removed"), F.sum("words").alias("_words")
    )
    without = F.pandas_udf(_without, "text string, kept array<struct<start:int,end:int>>")
    same = (F.col("doc_id") == F.col("_from")) & (F.xxhash64("text") == F.col("_hash"))
    columns = [c for c in docs.columns if c not in ("kept", "removed_words")]
    joined = docs.select(*columns).join(removed, same, "left").withColumn("_rest", without("text", "_removed"))
    return joined.select(
        *(F.col("_rest.text") if c == "text" else F.col(f"`{c}`") for c in columns),
        "_rest.kept",
        F.coalesce("_words", F.lit(0)).alias("removed_words"),
    )
