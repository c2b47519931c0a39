"""The language model on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import language_model

SCHEMA = "doc_id bigint, text string, word string, row int"


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def sentences(seed, count):
    """Texts in which each word depends on the one before."""
    chosen = random.Random(seed)
    for _ in range(count):
        word, text = chosen.randrange(60), []
        for _ in range(chosen.randrange(5, 60)):
            text.append(f"Word{word}")
            word = (7 * word + chosen.randrange(3)) % 60
        yield " ".join(text)


def test_words_are_told_apart():
    texts = ["One TWO\tthree\x0b\x0cÉ x", None, "", "  a\x00 a \r\n", "one " * 3, "b" * 3_000_000, "end"]
    found = {}
    for start, words, _, final in language_model.read_words(pa.array(texts)):
        for k, own in enumerate(np.split(words, final + 1)[:-1], start):
            assert len(own) == len(tokens(texts[k]))
            for token, word in zip(tokens(texts[k]), own.tolist()):
                assert found.setdefault(token, word) == word
    assert len(set(found.values())) == len(found) and found[None] == 0


def test_shares_match_counting_and_the_model_beats_them(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 40)  # the rest is found by a join
    training = [*enumerate(sentences(1, 400)), (400, None), (401, "rare Rare"), (402, "copy copy"), (402, "copy copy")]
    others = [*enumerate(sentences(2, 50)), (50, None), (51, "rare unknown"), (None, ""), (52, "copy"), (52, "copy"), (53, "x" * 100_000)]
    tables = [spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA) for rows in (training, others)]
    found = language_model.score_texts(tables[1], tables[0]).collect()
    counts = Counter(t for _, text in training for t in tokens(text))
    total = sum(counts.values())
    expected = []
    for i, text in others:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        expected.append((i, len(own), sum(t in counts for t in own), total, pytest.approx(base)))
    key = lambda r: (r[0] is None, r[0])
    rows = sorted((tuple(r)[:5] for r in found), key=key)
    assert rows == sorted(expected, key=key)
    assert all(r.score < 0 for r in found)
    plain = [r for r in found if r.doc_id is not None and r.doc_id < 50]
    assert sum(r.score for r in plain) > 0.8 * sum(r.base_score for r in plain)


def test_choices_add_up_to_one():
    chosen = np.random.default_rng(3)
    weights = chosen.normal(size=(9, 2**8, 16)).astype(np.float32)
    priors = np.log(np.full((273, 16), 1 / 16, np.float32))
    for context in chosen.integers(0, 2**63, (5, 3)).astype(np.uint64):
        leaves = np.arange(16**3)
        found = language_model.walk(leaves, [np.full(len(leaves), c) for c in context], priors, weights)
        assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "some text", "x", 0)], SCHEMA)
    assert language_model.score_texts(table.limit(0), table).count() == 0
    row = language_model.score_texts(table, table.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert math.isfinite(row.score)
