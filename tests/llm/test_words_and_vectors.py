"""Exact search, spelling groups and whitening against SQL and brute force. All rows are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from nodestar.llm import exact_search, spelling, whitening

VECTORS = "vec_id long, embedding array<double>, rank int, n string"   # with clashing names
ODD = [(None, [1.0, 2.0, 3.0]), (40, None), (60, [None, 1.0, 1.0]), (80, [float("nan"), 0.0, 1.0]),
       (100, [float("inf"), 0.0, 1.0]), (120, []), (140, [1.0])]


def vectors_of(spark, x, extra=()):
    rows = [*((i, [float(c) for c in v]) for i, v in enumerate(x)), *extra]
    return spark.createDataFrame([(*r, 1, None) for r in rows], VECTORS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_match_sql(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"create view embeddings as select * from '{path}/embeddings.parquet'")
    expected = Counter(con.execute(exact_search.TOP_PRODUCTS_SQL).fetchall())
    assert Counter(map(tuple, exact_search.embedding_top_products(spark, path).collect())) == expected


@pytest.mark.parametrize("kind", [float, np.longdouble])
def test_blocks_find_the_best_among_ties(kind):
    random = np.random.default_rng(1)
    x = random.integers(-3, 9, (5_000, 6))
    x[1_000:3_000] = x[0]                       # many equal rows
    ids = np.arange(len(x))
    best = exact_search.search_block(ids, x.astype(kind), ids[::500], x[::500].astype(kind), 20)
    for row, query in enumerate(ids[::500]):
        order = np.lexsort((ids, -(x @ x[query])))
        assert list(best.ids[row]) == list(order[order != query][:20])


def test_top_products_of_odd_and_few_rows(spark):
    x = [[1, 0, 0], [0.5, 1, -0.0], [1e300, -1, 0]]
    found = exact_search.top_products(vectors_of(spark, x, ODD), query_every=20).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 1)]
    assert found[0].score == 2 ** 63 - 1024 and found[1].score == 64 * 32
    assert exact_search.top_products(vectors_of(spark, [[1, 0, 0]]), query_every=20).count() == 0
    assert exact_search.top_products(vectors_of(spark, []), query_every=20).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("slots", [spelling.SLOTS, 16])
def test_spelling_groups_match_brute_force(spark, monkeypatch, slots):
    monkeypatch.setattr(spelling, "SLOTS", slots)      # few slots take several rounds
    random = np.random.default_rng(7)
    words = ["".join(random.choice(list("abcé"), random.integers(5, 9))) for _ in range(150)]
    texts = [" ".join(random.choice(words, 40, p=np.arange(1, 151) ** 3 / (np.arange(1, 151) ** 3).sum())) for _ in range(90)]
    texts += [None, "", "Straße STRASSE strasse, stra", "x" * 30_000]
    got = spelling.group_spellings(spark.createDataFrame([(t,) for t in texts], "text string"), min_count=2).collect()
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t.replace("STRASSE", "strasse").replace("S", "s")))
    n = {w: c for w, c in n.items() if c >= 2}
    expected = {}
    for word in n:
        others = sorted((w for w in n if near(word, w)), key=lambda w: (-n[w], w))
        form = others[0] if others and n[others[0]] >= 5 * n[word] else None
        expected[word] = [form, word, n[word], len(others), n.get(form)]
    for row in expected.values():
        while expected[row[1]][0]:
            row[1] = expected[row[1]][0]
    assert {r.word: [*r][1:] for r in got} == expected and len(got) == len(expected)
    assert any(r.form for r in got) and "strasse" in expected


def test_no_words_no_groups(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(spark.createDataFrame([], "text string"), times=1)


@pytest.mark.parametrize("values", [[5, 3, 3, 2, 1, 0], [1] * 6, [4, 4, 4, 4, 1e-9, 0], [1e8, 1, 1e-4, 0, 0, 0]])
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = basis * np.array(values, dtype=float) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, values[:4], rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(values)


def test_whitened_rows_match_a_plain_computation(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(400, 5)) * [3, 2, 1, 0.5, 0.2] + 7
    x[100:300] = x[0]                           # repeated vectors count once
    table, model = whitening.whiten(vectors_of(spark, x, [(i, None if v is None else v * 2) for i, v in ODD[1:]]), 3)
    rows = {r.vec_id: r for r in table.collect()}
    whole = np.floor(256 * x).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - sums / n) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([rows[i].whitened for i in range(400)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-10)
    assert [int(rows[i].deviation) for i in range(400)] == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert len(rows) == 400 and model.n == n and model.identity_error < 1e-12


def test_whitening_without_two_different_vectors(spark):
    assert whitening.whiten(vectors_of(spark, [[1, 2, 3]] * 3, ODD[1:]))[0].count() == 0
    assert whitening.whiten(vectors_of(spark, []))[0].count() == 0
    huge, _ = whitening.whiten(vectors_of(spark, [[1e300, 0, 0], [0, 1, 0]]))
    assert [int(r.deviation) for r in huge.collect()] == [(2 ** 63 - 1) ** 2 + 256 ** 2] * 2   # held at 64 bits before
