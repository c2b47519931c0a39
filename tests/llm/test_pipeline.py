"""The whole preparation of a corpus, on documents built here whose fate is known at each stage."""

import random

import pytest

import corpus_pipeline
from tallyframe.llm import jobs

COLUMNS = "doc_id bigint, text string, lang string, source string, score string, spans string, component_id string"


def _texts(seed, number, words=60):
    """Made-up texts of words that no other seed has."""
    draw = random.Random(seed)
    known = ["".join(draw.choices("bcdfghklmnprstvw", k=2)) + f"a{draw.choice('eiou')}" + draw.choice("lmnrst") for _ in range(400)]
    return [" ".join(draw.choices(known, k=words)) + "." for _ in range(number)]


@pytest.fixture()
def corpus(spark, store):
    ordinary, copied, item = _texts(1, 80), _texts(2, 1, 100)[0], _texts(3, 1, 40)[0]
    clean = ordinary[:40]
    rude = [f"{text} You utter blatherskite, blatherskite." for text in ordinary[40:]]  # made up for the test
    texts = dict(enumerate(clean)) | dict(enumerate(rude, 100))
    texts |= {200: copied, 201: copied, 202: copied.replace(copied.split()[50], "changed", 1), 203: None, 204: ""}
    texts[300] = f"{clean[0]} {item} {clean[1]}"
    texts[301] = "Log in with password = Xk29fjQm77zz and read on."  # made up for the test
    rows = [(i, text, "en", None, "mine", "mine", "mine") for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{store}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{store}/labels.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string").write.parquet(f"{store}/benchmark.parquet")
    return store, texts


def test_each_stage_removes_what_it_should(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left, removed = docs.columns, set(texts), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        rows = {row.doc_id: row for row in docs.collect()}
        assert len(rows) == docs.count()
        removed[name], left = left - set(rows), set(rows)
        if name != "tokens":
            assert docs.columns == columns and all(row.score == row.component_id == "mine" for row in rows.values())
    copies = removed.pop("near duplicates")
    assert copies < {200, 201, 202} and len(copies) == 2
    assert removed == {"toxicity": set(range(100, 140)), "benchmark leaks": {300}, "secrets": set(), "tokens": set()}

    names = {rank: token for token, rank in jobs.vocabulary().items()}
    decoded = {i: b"".join(names[token] for token in row.token_ids).decode() for i, row in rows.items()}
    secret = decoded.pop(301)
    assert "Xk29fjQm77zz" not in secret and secret.startswith("Log in with ") and secret.endswith(" and read on.")
    assert decoded == {i: texts[i] or "" for i in decoded}


def test_empty_corpus_gives_no_rows(spark, corpus, store):
    folder = f"{store}/empty"
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
