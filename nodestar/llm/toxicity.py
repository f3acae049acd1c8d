"""Toxicity scores by non-negative positive-unlabelled learning.

Labels confirm toxic texts; all other text is unlabelled, toxic or not. With the
share of toxic text (the class prior) known, the risk on clean text is estimated
as the risk on unlabelled text less the prior's part of it, and kept from going
below zero. Texts known to be clean aren't needed, but sharpen the estimate. The classifier is linear over words and word beginnings, which also
catches inflected and compound forms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import Memo, map_columns, read, staged
from nodestar.llm.words import words_of

TRAIN_ROWS = 12_000          # confirmed and unlabelled texts used for fitting, at most, each taken by hash of their id
PRIOR = 0.1                  # share of toxic texts where the labels don't tell it
MAX_FEATURES = 3_000
MIN_TOXIC_TEXTS = 3          # a feature occurs in so many toxic texts at least
MIN_EXCESS = 4.0             # and in so many standard deviations more of them than by chance
BEGINNINGS = range(3, 9)     # bytes of a word that count as its beginning
STEPS, RATE, DECAY = 600, 0.03, 1e-4
PARTS = "toxic", "unlabelled", "clean"
TOXIC = 0.5                  # score from which a text is rejected


def features_of(word: bytes) -> list[bytes]:
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if n <= len(word))]


@dataclass(frozen=True)
class Model:
    """Weight of each feature, and the score of a text with none of them."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = -20.0

    def score(self, features: set[bytes]) -> float:
        margin = self.bias + sum(self.weights[f] for f in features)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit_nonnegative(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray,
                    clean: np.ndarray, n_features: int, prior: float) -> tuple[np.ndarray, float]:
    """Fit a linear classifier; entry i says that text ``rows[i]`` has feature ``columns[i]``.

    ``toxic`` marks the confirmed texts and ``unlabelled`` those of the fair sample; a
    text may be in both. Texts known to be ``clean``, if any, estimate half of the clean
    risk. When that risk falls below zero, the step goes the other way, which undoes
    the overfitting.
    """
    n, prior_share = len(toxic), prior * toxic / toxic.sum()
    clean_share = unlabelled / unlabelled.sum() - prior_share
    if clean.any():
        clean_share = (clean_share + (1 - prior) * clean / clean.sum()) / 2
    weights, bias = np.zeros(n_features), float(np.log(prior / (1 - prior)))
    speed, speed_bias = np.zeros(n_features), 0.0
    for _ in range(STEPS):
        margin = bias + np.bincount(rows, weights[columns], n)
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_risk = (clean_share * np.logaddexp(0, margin)).sum()   # logistic loss for the label "clean"
        clean_slope = clean_share * p
        slope = clean_slope - prior_share * (1 - p) if clean_risk >= 0 else -clean_slope
        gradient = np.bincount(columns, slope[rows], n_features) + DECAY * weights
        # Steps adapt to each feature, as rare ones have small gradients.
        speed = 0.99 * speed + 0.01 * gradient ** 2
        speed_bias = 0.99 * speed_bias + 0.01 * slope.sum() ** 2
        weights = weights - RATE * gradient / (np.sqrt(speed) + 1e-8)
        bias -= RATE * slope.sum() / (np.sqrt(speed_bias) + 1e-8)
    return weights, bias


def sample_texts(docs: DataFrame, known: DataFrame, max_rows: int) -> DataFrame:
    """Toxic and clean texts by ``known(doc_id, toxic)`` and a fair sample of ``docs``, at most ``max_rows`` of each.

    The columns ``PARTS`` tell which of these a text belongs to. A repeated ``doc_id`` counts once.
    """
    def part(ids: DataFrame, name: str) -> DataFrame:
        first = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        return first.select("doc_id", *(F.lit(p == name).alias(p) for p in PARTS))

    chosen = part(known.where("toxic = 1"), "toxic").unionByName(part(known.where("toxic != 1"), "clean")).unionByName(
        part(docs, "unlabelled")).groupBy("doc_id").agg(*(F.max(p).alias(p) for p in PARTS))
    # The limits bound this side, so it may be sent to every executor.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    return staged(texts.groupBy("doc_id", *PARTS).agg(F.min("text").alias("text")), "toxicity-sample")


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = TRAIN_ROWS) -> Model:
    """Fit a model to the toxic texts named by ``labels(doc_id, toxic)`` and to unlabelled texts of ``docs``.

    ``prior`` is the share of toxic texts in ``docs``. Without it, labels of both kinds are
    taken as a fair sample that tells the share; if all are toxic, it is ``PRIOR``. Rows with a null label or id are ignored. Without any toxic text the model scores
    every text 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = known.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not totals.toxic:
        return Model()
    if prior is None:
        prior = totals.toxic / totals.n if totals.toxic < totals.n else PRIOR
    texts = sample_texts(docs, known, max_rows)
    sizes = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if("unlabelled").alias("unlabelled")).first()
    if not sizes.toxic:
        return Model()

    def count(columns: dict[str, list]) -> dict[str, list]:
        toxic, unlabelled = Counter(), Counter()
        for text, confirmed, sampled in zip(columns["text"], columns["toxic"], columns["unlabelled"]):
            found = {f for w in set(words_of(text)) for f in features_of(w)}
            if confirmed:
                toxic.update(found)
            if sampled:
                unlabelled.update(found)
        features = list(toxic.keys() | unlabelled.keys())
        return {"feature": features, "toxic": [toxic[f] for f in features], "unlabelled": [unlabelled[f] for f in features]}

    # A feature's texts count wherever they lie, so it is judged only by its sums over all slices.
    counts = map_columns(texts, count, "feature binary, toxic long, unlabelled long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")).where(F.col("toxic") >= MIN_TOXIC_TEXTS)
    overall = (F.col("toxic") + F.col("unlabelled")) / (sizes.toxic + sizes.unlabelled)
    chance = F.sqrt(overall * (1 - overall) * (1 / sizes.toxic + 1 / sizes.unlabelled))
    excess = (F.col("toxic") / sizes.toxic - F.col("unlabelled") / sizes.unlabelled) / chance
    picked = [bytes(r.feature) for r in counts.where((overall < 1) & (excess >= MIN_EXCESS)).orderBy(
        excess.desc(), "feature").limit(MAX_FEATURES).select("feature").collect()]
    if not picked:
        return Model(bias=float(np.log(prior / (1 - prior))))
    index = {f: i for i, f in enumerate(picked)}

    def rows_of(columns: dict[str, list]) -> dict[str, list]:
        return {"found": [sorted({index[f] for w in set(words_of(t)) for f in features_of(w) if f in index})
                          for t in columns["text"]]}

    sample = map_columns(texts, rows_of, ", ".join(f"{p} boolean" for p in PARTS) + ", found array<int>").collect()
    found = [np.array(r.found, np.int64) for r in sample]
    rows = np.repeat(np.arange(len(sample)), [len(f) for f in found])
    weights, bias = fit_nonnegative(rows, np.concatenate(found), *(np.array([r[p] for r in sample]) for p in PARTS),
                                    len(picked), prior)
    return Model({f: float(w) for f, w in zip(picked, weights)}, float(bias))


def train_on_given(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of all documents and labels but those held out."""
    return train(*(df.where(~held_out("doc_id")) for df in (docs, labels)))


def scores(texts: list[bytes | None], model: Model) -> list[float]:
    known = Memo(lambda word: [f for f in features_of(word) if f in model.weights])
    return [model.score({f for w in set(words_of(t)) for f in known[w]}) for t in texts]


def score_toxicity(docs: DataFrame, model: Model, keep: tuple[str, ...] = (),
                   name: str = "score") -> DataFrame:
    """``keep`` columns with the score (0 to 1) of every row in the column ``name``.

    Only the text is read. Null and empty texts get the score of a text without
    any known feature.
    """
    chosen = docs.select(*keep, F.col("text").cast("binary").alias("__text"))
    schema = chosen.drop("__text").schema.add(name, "double")
    return map_columns(chosen, lambda columns: {name: scores(columns["__text"], model)}, schema)


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows whose text scores ``TOXIC`` or more, all columns unchanged."""
    scored = score_toxicity(docs, model, tuple(docs.columns), "__score")
    return scored.where(F.col("__score") < TOXIC).drop("__score")


def held_out(doc_id) -> Column:
    """Whether a document's label is kept from training, for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the rows and labels that aren't held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    return score_toxicity(docs, train_on_given(docs, labels), ("doc_id",)).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
