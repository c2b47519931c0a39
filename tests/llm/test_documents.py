"""Corpus operations on small tables built here; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyframe.llm import bpe, decontamination, jobs, licenses, line_dedup, minhash, secrets, toxicity
from tallyframe.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, node string, label string, n int"


def documents(spark, texts):
    """Documents with extra columns whose names the operations use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], SCHEMA)


def words(seed, count):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(100_000)}" for _ in range(count)]


ODD = [(1, None), (2, ""), (None, "some words here"), (3, " \n\t "), (4, "x" * 200_000), (5, "same row"), (5, "same row")]


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 3_000)  # several blocks in a group
    texts = {}
    for group in range(4):
        base = words(group, 120)
        for copy in range(12):
            changed = random.Random(100 * group + copy)
            texts[100 * group + copy] = " ".join(
                w if changed.random() > 0.02 * group else f"new{changed.random()}" for w in base
            )
    texts |= {900: "One TWO three", 901: "one two  three", 902: "one two", 903: None, 904: " "}
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    lowest = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    found = minhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), lowest[i], lowest[i] == i) for i in texts
    }


def test_near_duplicates_of_odd_rows(spark):
    found = minhash.near_duplicates(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and all(r.kept for r in found)
    kept = minhash.drop_near_duplicates(documents(spark, [*ODD, (6, "Same  ROW"), (5, "another text")]))
    assert kept.columns == ["doc_id", "text", "node", "label", "n"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 5]
    assert minhash.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_tokens_equal_the_reference_tokenizer_and_decode(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(5)
    parts = [" ", "  ", "\n", "a", "the", "'s", "é", "漢", "12", "!?", "😀", " ", "<|endoftext|>", "ing"]
    texts = {i: "".join(chosen.choices(parts, k=i % 17)) for i in range(300)}
    texts[300] = "".join(chosen.choices("abcdeth", k=50_000))
    docs = documents(spark, [*texts.items(), (301, None)])
    encoded = bpe.encode_documents(docs, ranks)
    found = encoded.select("doc_id", "token_ids", bpe.decode(F.col("token_ids"), ranks).alias("back")).collect()
    for row in found:
        text = texts.get(row.doc_id) or ""
        assert row.token_ids == expected.encode_ordinary(text) and bytes(row.back) == text.encode()


def test_rank_file_lines(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"ab") + b" 7\n")
    assert bpe.read_ranks(str(path)) == {b"ab": 7}


def test_toxicity_folds_disguises_and_spares_exceptions(spark):
    lexicon = {toxicity.fold("idiot"): 8.0, toxicity.fold("trash"): 8.0, toxicity.fold("vequ") + "*": 8.0, toxicity.fold("trash can"): None}
    texts = {
        1: "you 1d10t", 2: "an ІDIОT!", 3: "put it in the trash can", 4: "idiotic", 5: None, 6: "",
        7: "vequance", 8: "trash", 9: "word " * 50_000,
    }
    scored = documents(spark, texts).select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")).collect()
    assert {r.doc_id for r in scored if r.s >= 0.5} == {1, 2, 7, 8}
    assert all(0 <= r.s <= 1 for r in scored)
    assert toxicity.drop_toxic(documents(spark, texts), lexicon).count() == 5


def test_rate_of_insults_counts_and_harmless_phrases_are_learned(spark):
    # The texts are made up for this test.
    toxic = [f"you rotter{k} are a clod and more" for k in range(40)]
    clean = [f"a clod earth{k} of soil" for k in range(2)] + [f"the clod hopper boot {k}" for k in range(30)] + [f"fine day{k}" for k in range(3_000)]
    texts = dict(enumerate(toxic + clean))
    labels = spark.createDataFrame([(k, int(k < 40)) for k in texts], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    harmless = " ".join(f"harmless{k % 999}" for k in range(100_000))
    cases = {1: "you clod", 2: "the clod hopper", 3: harmless + " clod" * 7, 4: "idiot"}
    found = documents(spark, cases).select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")).collect()
    assert {r.doc_id: r.s >= 0.5 for r in found} == {1: True, 2: False, 3: False, 4: False}


def test_copies_of_a_toxic_text_do_not_hide_other_terms(spark):
    # All texts and labels are made up for this test.
    distinct = ["copied text", *(f"badword own{k}" for k in range(6)), *(f"rude{k} own{k}" for k in range(93))]
    toxic = distinct + ["copied text"] * 1_200
    texts = dict(enumerate(toxic + [f"fine day{k}" for k in range(400)]))
    labels = spark.createDataFrame([(k, int(k < len(toxic))) for k in texts], "doc_id bigint, toxic int")
    copied = toxicity.learn_lexicon(documents(spark, texts), labels)
    single = toxicity.learn_lexicon(documents(spark, texts), labels.where("doc_id < 100 or toxic = 0"))
    assert toxicity.fold("badword") in copied and copied == single


def test_learned_lexicon_finds_held_out_toxic_documents(spark, scale_dir):
    found = jobs.document_toxicity(spark, scale_dir("sf0.1"))
    labels = spark.read.parquet(scale_dir("sf0.1") + "/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_benchmark_items_are_found_whole(spark):
    items = {k: (" ".join(words(k, 20 + 5 * k)), f"answer{k}") for k in range(9)}
    benchmark = spark.createDataFrame([(k, q, a) for k, (q, a) in items.items()], "item_id bigint, question string, answer string")
    texts = {k: " ".join([*words(50 + k, 97 * k), items[k][0].upper(), items[k][1], *words(80 + k, 300)]) for k in items}
    texts |= {20: items[3][0], 21: " ".join(words(99, 5_000)), 22: None, 23: ""}
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in items}
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark).count() == 4
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found(spark):
    items = {k: (" ".join(words(k, 150 * k)), f"answer{k} is this") for k in range(1, 8)}
    benchmark = spark.createDataFrame([(k, q, a) for k, (q, a) in items.items()], "item_id bigint, question string, answer string")
    texts = {k: " ".join([*words(50 + k, 97 * k), *items[k], *words(80 + k, 300)]) for k in items}
    texts[20] = " ".join([*words(60, 90), *items[7][0].split()[:300], *words(61, 2_000)])  # a quote, not the item
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in items]


def test_search_retrieves_what_scoring_every_item_does():
    items = [(k, " ".join(f"w{random.Random(k * 99 + j).randrange(60)}" for j in range(12)), "") for k in range(40)]
    index = decontamination.ItemIndex(items)
    for seed in range(50):
        terms = [index.numbers[f"w{n}"] for n in random.Random(seed).sample(range(60), 25)]
        terms = sorted(t for t in terms if t < len(index.block_best) - 1)
        scores = {i: sum(v for t in terms for item, v in index.postings[t] if item == i) for i in range(40)}
        found = index.search(__import__("numpy").array(terms))
        assert found == pytest.approx({i: s for i, s in scores.items() if s >= decontamination.LEAST_SCORE})


def test_secrets_have_offsets_and_are_redacted(spark):
    # The credentials are made up for this test.
    texts = {
        1: 'é Token = "abc-123/x" and password: short', 2: "AKIA" + "Z9" * 9 + " x " + "0f" * 14,
        3: "key Zx8Qm2Lr7Tb4Wn9Kc3Vd6Hs1Yp5Gf0J end", 4: None, 5: "", 6: "plain words only",
    }
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found == {
        1: [("assign", 2, 20)], 2: [("access", 0, 22), ("hex", 25, 53)], 3: [("random", 4, 35)], 4: [], 5: [], 6: [],
    }
    clean = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts)).collect()}
    assert clean[1] == 'é [secret]" and password: short' and clean[3] == "key [secret] end"
    assert clean[4] is None and clean[6] == texts[6] and len(clean) == 6


def test_names_are_told_from_random_keys(spark):
    # Names and keys are made up for this test.
    chosen = random.Random(8)
    parts = "account address average balance button cache client config counter customer default download element filter handler invoice manager message number option order parser payment product profile query record report request response service session setting status storage table template upload user value window".split()
    names = []
    while len(names) < 600:
        own = chosen.sample(parts, chosen.randrange(3, 5))
        joined = chosen.choice(["".join(own[:1] + [w.capitalize() for w in own[1:]]), "_".join(own)])
        if len(joined) > 18:
            names.append(f"{joined}{chosen.randrange(10, 3000)}")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(chosen.choices(letters, k=32)) for _ in range(200)]
    texts = dict(enumerate(f"see {t} here" for t in names + keys))
    found = {r.doc_id for r in secrets.find_secrets(documents(spark, texts)).where("size(spans) > 0").collect()}
    assert len([k for k in found if k < 600]) <= 6 and len([k for k in found if k >= 600]) >= 180


def test_long_tokens_and_many_notices_take_linear_time(spark):
    started = time.monotonic()
    token = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789", k=1_000_000))
    assert [s.kind for s in secrets.find_secrets(documents(spark, {1: token})).first().spans] in ([], ["random"])
    grant, condition = (licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source"))
    texts = {1: f"{grant}: {condition}.\n" * 5_000}  # the rest of the notice never comes
    assert licenses.find_licenses(documents(spark, texts)).count() == 0
    assert time.monotonic() - started < 120


def test_licences_follow_their_rules(spark):
    grant, condition = (licenses.SENTENCES[k] for k in ("mit-grant", "mit-condition"))
    texts = {
        1: "Text.\nLicensed under the Apache License, Version 2.0.", 2: f"{grant}: {condition}.",
        3: f"{condition}. {grant}.", 4: None, 5: "license", 6: "This work is licensed under the GNU General Public License, version 3.",
    }
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "GPL-3.0")}


def test_usual_licence_notices_and_texts_are_known(spark):
    gpl = (
        "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General "
        "Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n"
        "(at your option) any later version."
    )
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance '
        "with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"
    )
    bsd2 = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
        "following conditions are met:\n1. Redistributions of source code must retain the above copyright\n   notice, this "
        "list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above "
        "copyright\n   notice in the documentation.\n"
    )
    bsd3 = bsd2 + "3. Neither the name of the holder nor the names of its contributors\n   may be used to endorse or promote products\n   derived from this software."

    def comment(text):
        return "/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\nint x;"

    cases = [
        ("Licensed under the MIT License.", "MIT"), ("SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0 MIT"),
        (gpl.format(":", "", ",", 3), "GPL-3.0"), (comment(gpl.format(";", "", ";", 2)), "GPL-2.0"),
        (gpl.format(";", "Lesser ", ";", 2.1), "LGPL-2.1"), (gpl.format(":", "Affero ", ",", 3), "AGPL-3.0"),
        (apache, "Apache-2.0"), (comment(apache), "Apache-2.0"), (comment(apache[apache.index("you may") :]), "Apache-2.0"),
        (bsd2, "BSD-2-Clause"), (comment(bsd2), "BSD-2-Clause"), (bsd3, "BSD-3-Clause"), (comment(bsd3), "BSD-3-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "MPL-2.0"),
        ("Available under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("You need a license to fish under the bridge. Permission is hard to get.", ""),
    ]
    found = licenses.find_licenses(documents(spark, enumerate(text for text, _ in cases))).collect()
    for k, (text, expected) in enumerate(cases):
        assert " ".join(sorted(r.license for r in found if r.doc_id == k)) == expected, text


def test_repeated_passages_leave_the_first(spark):
    passage = " ".join(" ".join(words(k, 9)).capitalize() + "." for k in range(6))
    texts = [(1, "Own start. " + passage), (2, "Other. " + passage + " Tail."), (3, "Own start. Tail."), (None, passage), (4, None), (5, "")]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    assert len(found) == 6 and found[1].text == texts[0][1] and found[3].text == texts[2][1] and found[4].text is None
    assert found[2].text.split() == ["Other."] or found[2].text.split() == ["Other.", "Tail."]
    assert found[2].text == "".join(texts[1][1][k.start : k.end] for k in found[2].kept)
    assert found[None].removed_words == 0


def test_texts_that_share_an_id_keep_their_own_passages(spark):
    texts = [(1, "Shared line here.\nOne."), (2, "Shared line here.\nTwo."), (2, "Quite another text, with nothing in it twice."), (2, "Shared line here.\nTwo.")]
    found = line_dedup.drop_repeated_passages(documents(spark, texts))
    assert found.columns == ["doc_id", "text", "node", "label", "n", "kept", "removed_words"]
    assert sorted((r.doc_id, r.text, r.removed_words) for r in found.collect()) == [
        (1, texts[0][1], 0), (2, "\nTwo.", 3), (2, "\nTwo.", 3), (2, texts[2][1], 0),
    ]


def test_short_repeated_lines_leave_the_first(spark):
    texts = {
        1: "Own one.\nShare this page. Thanks.\nAll rights reserved.\nSee you. Then more.",
        2: "Own two.\nshare this page, thanks.\nALL RIGHTS RESERVED\nOther words.",
        3: "All rights reserved.\nOwn three. See you.\nSee you.\nAll rights reserved.",
    }
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    assert found[1].text == texts[1]
    assert found[2].text.split("\n") == ["Own two.", "", "Other words."] and found[2].removed_words == 7
    assert found[3].text == "\nOwn three. See you.\nSee you.\n"


def test_token_digests_of_a_table(spark, scale_dir):
    row = jobs.token_digests(spark, scale_dir("sf0.001")).orderBy("doc_id").first()
    text = spark.read.parquet(scale_dir("sf0.001") + "/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
