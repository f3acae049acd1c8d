"""Text operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nodestar.llm import (bpe, exact_dedup, licenses, line_dedup, main_text, near_dedup, neighbours, packing,
                          secret_scan, toxicity)
from nodestar.llm.graph import connect
from nodestar.llm.words import shingles_of, weighted_jaccard, words_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, label int"
LONG = "word " * 30_000


def docs_of(spark, texts, ids=None):
    rows = [(i, t, None, "a", None, 1.0, 2) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long, equal and repeated rows, with extra columns."""
    texts = [None, "", " \n\n", "same line of text\nown one", "same line of text\nother one", LONG, LONG, "x", None]
    return docs_of(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, None])


def test_page_text_keeps_only_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
            "<article><h1>A  &amp; B</h1><script>var t='</p>'</script><p>One <b>t</b>wo<br>three"
            "<div class=share>Share</div><p>Four</p><section id=comments><p>Nice</p></section></article>"
            "<footer>&copy;</footer></body></html>")
    assert main_text.main_text(page) == "A & B\nOne two three\nFour"
    plain = "<body><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul><nav>x</nav><div>" + "<p>Long text here.</p>" * 9
    assert main_text.main_text(plain) == "\n".join(["Long text here."] * 9)
    assert main_text.main_text(None) == main_text.main_text("<p") [:0] == main_text.main_text("<nav>x</nav>") == ""


def test_short_paragraphs_beside_left_out_elements_stay():
    long = "<p>" + "A long paragraph of the article. " * 40 + "</p>"
    page = f"<body><p>Opening.</p><div class=ad>Buy</div>{long * 5}<div class=share>Share</div><p>The end.</p></body>"
    text = main_text.main_text(page).split("\n")
    assert text[0] == "Opening." and text[-1] == "The end." and len(text) == 7


@pytest.mark.parametrize("page,text", [
    ('<article class="post comments-open"><p>One</p></article>', "One"),
    ('<article><div class="has-sidebar"><p>One</p><div class="share-box">Share</div></div></article>', "One"),
    ("<article><p>One</p><ul><li class=share>Share<li>Two</ul><p>Three</article>", "One\nTwo\nThree"),
    ("<article><p>One</p><ul><li>Two<li class=share>Share <b>now</b></ul><p>Three</article>", "One\nTwo\nThree"),
    ("<article><p class=ad>Buy<p>One</article>", "One"),
    ("<article><div class=ad>Buy<p>now</div>One</article>", "One"),
    ("<p>A first paragraph.</p><p><a href=/x>The whole second one.</a></p><p>A third paragraph.</p>",
     "A first paragraph.\nThe whole second one.\nA third paragraph."),
    ('<article>One <span class="ad">x</span> two</article>', "One two"),
    ("<article>As <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</article>", "As a=2 holds")])
def test_article_text_is_not_lost(page, text):
    assert main_text.main_text(f"<body>{page}</body>") == text


def test_text_sums_choose_among_marked_articles():
    long = "<p>" + "A long paragraph of the article. " * 40 + "</p>"
    page = f"<article>{long * 5}</article><p>One<p>Two<p>Three<article>Read more</article>"
    assert main_text.main_text(page).count("\n") == 4 and "Read more" not in main_text.main_text(page)


def test_license_phrases_and_templates():
    scanner = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES)
    assert scanner.scan(b"Released under the MIT License. under the mit license")[:6] == (9, 2, 1, 5, "mit", "mit")
    found = scanner.scan(b"This work is licensed under the GNU General Public License, version 3.")
    assert found[1:6] == (0, None, None, "", "gpl-3") and found[6] == 1
    assert scanner.scan(b"under the mit licenses")[5] == "" and scanner.scan(None) == (0, 0, None, None, "", "", 0.0)


GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
       "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
       "any later version.")


@pytest.mark.parametrize("label,notice", [
    ("gpl-3", GNU.format("General", "3")), ("gpl-2", GNU.format("General", "2").replace(", either", "; either")),
    ("gpl-2", "under the terms of the GNU General Public License version 2 as\n * published by the Free Software Foundation."),
    ("gpl-2", "under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation."),
    ("lgpl-2", GNU.format("Library General", "2")), ("lgpl-2.1", GNU.format("Lesser General", "2.1")),
    ("lgpl-3", GNU.format("Lesser General", "3")), ("agpl-3", GNU.format("Affero General", "3")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 3.0 United States License."),
    ("cc-by", "This work is licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")])
def test_public_notices_get_their_license(label, notice):
    found = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES).scan(notice.encode())
    assert found[1:6] == (0, None, None, "", label)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
NO_ENDORSEMENT = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission.")


@pytest.mark.parametrize("label,notice", [
    ("mit", MIT.format("")), ("", MIT.format("The Software shall be used for Good, not Evil.")), ("", MIT[:200]),
    ("bsd", BSD.format("")), ("bsd", BSD.format(NO_ENDORSEMENT)), ("bsd", BSD.format("").replace("1. ", "* ").replace("2. ", "* ")),
    ("", BSD.format("3. The end-user documentation included with the redistribution, if any, must include the following "
                    "acknowledgment: This product includes software developed by the Foundation."))])
def test_added_conditions_make_another_license(label, notice):
    assert licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES).scan(notice.encode())[5] == label


def sql_rows(query, path):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{path}/documents.parquet'")
    return Counter(map(tuple, con.execute(query).fetchall()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", [(line_dedup.document_line_dedup, line_dedup.LINE_DEDUP_SQL),
                                       (exact_dedup.document_exact_copies, exact_dedup.EXACT_COPIES_SQL)])
def test_native_dedup_matches_sql(spark, scale, job, query):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert Counter(map(tuple, job(spark, path).collect())) == sql_rows(query, path)


def test_encoder_matches_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    mine, library = bpe.WordEncoder(path), Tokenizer.from_file(path)
    random = np.random.default_rng(3)
    letters = list("abcdeghist' ÉéΣσİ漢́\x1c\x85　\n\t!?.,19½😀") + ["'ll", "the", "<|endoftext|>"]
    for text in ["", LONG, *("".join(random.choice(letters, n)) for n in random.integers(1, 60, 2_000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = mine.encode(text)
        assert np.frombuffer(coded, "<u4").tolist() == ids
        assert mine.decode(coded).decode() == library.decode(ids, skip_special_tokens=False)


def test_signatures_estimate_weighted_overlap():
    a, b = b"a b c d e " * 9 + b"f g h i j k l m n o p q", b"a b c d e " * 5 + b"f g h i j k l m n o p z"
    x, y = shingles_of(a), shingles_of(b)
    points = near_dedup.signatures([x, y], 4_000)
    assert abs((points[0] == points[1]).mean() - weighted_jaccard(x, y)) < 0.04


def test_near_copies_match_brute_force(spark):
    random = np.random.default_rng(5)
    texts = []
    for _ in range(12):
        words = [f"w{n}" for n in random.integers(0, 5_000, 120)]
        for edits in range(9):
            copy = list(words)
            for at in random.integers(0, 120, edits):
                copy[at] = f"v{random.integers(9_999)}"
            texts.append(" ".join(copy))
    shingles = [shingles_of(t.encode()) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if weighted_jaccard(shingles[a], shingles[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.class_id for r in near_dedup.group_near_copies(docs_of(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    assert {r.id: r.root for r in connect(links).collect()} == {**{i: 0 for i in range(1, 41)}, 91: 90}


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(900, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist()), (950, None), (1000, [0.0] * 16),
                                                       (1050, [float("nan")] * 16), (1100, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 50).collect()
    u = np.vstack([x, x[:1]]) / np.linalg.norm(np.vstack([x, x[:1]]), axis=1, keepdims=True)
    got = {(r.query_id, r.vec_id) for r in found}
    want = {(q, int(v)) for q in range(0, 901, 50)
            for v in sorted((v for v in range(901) if v != q), key=lambda v: (-round(u[q] @ u[v], 12), v))[:5]}
    assert len(got & want) >= 0.9 * len(want) and (0, 900) in got and max(q for q, _ in got) == 900


def test_neighbours_in_a_large_group_of_nearly_equal_vectors(spark):
    random = np.random.default_rng(6)
    x = np.vstack([random.normal(size=(2_000, 32)), random.normal(size=32) + 0.003 * random.normal(size=(3_000, 32))])
    found = neighbours.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                                     "vec_id long, embedding array<double>"), 50).collect()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, int(v)) for q in range(2_000, 5_000, 50) for v in np.argsort(-(u @ u[q]), kind="stable") [:6] if v != q}
    got = {(r.query_id, r.vec_id): r.score for r in found}
    assert len(want & got.keys()) >= 0.9 * len(want)
    assert all(abs(score - u[q] @ u[v]) < 1e-12 for (q, v), score in got.items())


def test_toxicity_learns_words_and_beginnings(spark):
    random = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = [f"w{n}" for n in random.integers(0, 300, 40)] + (["grumblenose", "grumbletop"][i % 12 // 6:][:1] if toxic else [])
        rows.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = docs_of(spark, rows)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 480"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, ("doc_id",)).collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 6 == 0) for i in range(480, 600)]) > 0.95
    assert toxicity.train(docs, labels.limit(0)).score(set()) < 0.01


def test_toxic_features_do_not_depend_on_the_partitions(spark):
    random = np.random.default_rng(8)
    texts = [" ".join([*(f"w{n}" for n in random.integers(0, 60, 8)), *["grumblenose"] * (i % 10 == 0)]) for i in range(300)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int")
    whole, scattered = (toxicity.train(d, labels).weights.keys() for d in (docs.coalesce(1), docs.repartition(150)))
    assert scattered == whole and b"grumblenose" in whole


def test_toxicity_learns_from_confirmed_and_unlabelled_texts_alone(spark):
    random = np.random.default_rng(12)
    texts = [" ".join([*(f"w{n}" for n in random.integers(0, 300, 40)), *["grumblenose"] * (i % 6 == 0)]) for i in range(900)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 600, 12)], "doc_id long, toxic int")   # half of the toxic ones
    for prior in (None, 1 / 6):
        model = toxicity.train(docs, labels, prior)
        score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, ("doc_id",)).collect()}
        assert np.mean([(score[i] >= 0.5) == (i % 6 == 0) for i in range(600, 900)]) > 0.97


def test_equal_digests_of_unequal_texts_are_told_apart(spark, monkeypatch):
    def by_length(docs):
        text = F.coalesce("text", F.lit("")).cast("binary")
        return docs.select("doc_id", text.alias("content"), F.octet_length(text).cast("string").alias("text_sha256"))

    monkeypatch.setattr(exact_dedup, "with_digest", by_length)
    found = exact_dedup.find_exact_copies(docs_of(spark, ["ab", "cd", "ab", "x", "cd", "cd", "long", "long"])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (0, 2, 2, False), (1, 5, 3, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 3, False), (5, 5, 3, True),
        (6, 7, 2, False), (7, 7, 2, True)]


def test_exact_dedup_keeps_columns_with_names_of_its_own(spark):
    docs = docs_of(spark, ["a", "a", "b"]).selectExpr("*", "1 as kept_id", "2 as copies", "3 as text_sha256")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_packed_pieces_make_up_the_whole_text(spark):
    texts = ["", None, " Ünï, cödé! " * 7, "one two  three\n", "no-break\u00a0space, x" * 5]
    rows = packing.pack_documents(docs_of(spark, texts), capacity=4, with_text=True).collect()
    assert [b"".join(p.text.encode() for p in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)).decode()
            for i in range(len(texts))] == [t or "" for t in texts]
    assert all(len(words_of(r.text.encode())) == r.size <= 4 and (r.bin_id is None) == (r.size == 0) for r in rows)


def test_bins_hold_neither_source_nor_cluster_twice(spark):
    random = np.random.default_rng(4)
    rows = [(i, f"s{min(i % 9, 5)}", i % 70, int(n)) for i, n in enumerate(random.integers(1, 101, 500))]
    pieces = spark.createDataFrame(rows, "id long, source string, cluster long, size long")
    packed = packing.pack(pieces, capacity=100, group_pieces=200).toPandas()
    assert sorted(packed["id"]) == list(range(500))
    for _, rows_of_bin in packed.groupby("bin_id"):
        assert rows_of_bin["size"].sum() <= 100 and rows_of_bin["source"].is_unique and rows_of_bin["cluster"].is_unique


def test_secrets_are_masked_and_other_numbers_stay(spark):
    # Keys and numbers are made up for this test.
    texts = [f'log {i} token = "{i:040x}9f" and card {4000000000000000 + i} end' for i in range(60)] + [None, ""]
    texts = [t and t.replace("0" * 20, "a7c3e91b5d02f8446bde") for t in texts]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs_of(spark, texts)).collect()}
    assert masked[7] == 'log 7 token = "[secret]" and card 4000000000000007 end'
    assert masked[60] is None and masked[61] == "" and len(masked) == 62


def test_named_values_of_any_form_are_masked(spark):
    # Passwords and keys are made up for this test.
    passwords = ["correct-horse-battery", "hunter2", "a!b$c d%e^f&9"]
    texts = [f'password = "{p}" and order {4000000000000000 + i} end' for i, p in enumerate(passwords * 20)]
    texts += [f"the key point of order {5000000000000000 + i}" for i in range(60)] + ["login with password: hunter2, then go"]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs_of(spark, texts)).collect()}
    assert [masked[i] for i in range(3)] == [f'password = "[secret]" and order {4000000000000000 + i} end' for i in range(3)]
    assert masked[60] == texts[60] and masked[120] == "login with password: [secret], then go"


def test_odd_and_empty_tables(spark, odd):
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert licenses.scan_licenses(docs, keep=("doc_id",)).count() == n
        assert bpe.encode_texts(docs, keep=("doc_id",)).count() == n
        assert line_dedup.drop_shared_lines(docs).count() == n
        assert exact_dedup.find_exact_copies(docs).count() == n
        assert near_dedup.group_near_copies(docs).count() == n
        assert packing.pack_documents(docs).selectExpr("count(distinct struct(doc_id))").first()[0] == n
        assert secret_scan.mask_secrets(docs).columns == docs.columns
        assert toxicity.drop_toxic(docs, toxicity.Model()).count() == n
    kept = exact_dedup.drop_exact_copies(odd)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [1, 2, 3, 4, 6, 7]
    assert kept.columns == odd.columns
