"""The corpus pipeline from documents to packed texts. Texts, keys and numbers are made up for the test."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_of(spark, texts, toxic):
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, t, "en", f"s{i % 40}", len(t or "")) for i, t in enumerate(texts)], DOCS).write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(0, len(texts), 2)], "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_stages_take_effect_and_clean_texts_stay_whole(spark):
    random = np.random.default_rng(9)
    key = "a7c3e91b5d02f8446bde"
    texts = [" ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in random.integers(0, 600, 60)) for _ in range(240)]
    toxic = set(range(0, 240, 6))
    texts = [f"{t} grumblenose" if i in toxic else t for i, t in enumerate(texts)]
    texts[1:60:6] = [f'{t} token = "{key}{i:06x}" and card {4000000000000000 + i}' for i, t in enumerate(texts[1:60:6])]
    texts += [texts[2], texts[3] + " more", None, ""]
    rows = corpus_pipeline.run(spark, folder_of(spark, texts, toxic)).collect()
    packed = {r.doc_id: r.text for r in rows}
    assert len(rows) == len(packed) and not packed.keys() & toxic
    assert packed[7].endswith(' token = "[secret]" and card 4000000000000001') and not any(key in t for t in packed.values())
    assert 2 not in packed and packed[240] == texts[2]
    assert len(packed.keys() & {3, 241}) == 1 and len(packed.keys() & {242, 243}) == 1
    clean = set(range(60, 240)) - toxic
    assert {i: packed.get(i) for i in clean} == {i: texts[i] for i in clean}


def test_empty_tables(spark):
    root = folder_of(spark, ["x"], set())
    empty = tempfile.mkdtemp(prefix="corpus-")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
