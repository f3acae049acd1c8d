"""Near-duplicate texts by weighted minhashing (BagMinHash).

A text is the multiset of its five-word shingles. Its signature comes from random
points in time: each shingle has a Poisson process for every part of its count,
cut at powers of two, and each signature place keeps its earliest point. Two texts
agree in a place with the probability of their weighted Jaccard similarity. Texts
that agree in a whole band of places become candidates, whose true similarity is
then computed; links of at least ``SIMILARITY`` join texts into groups.

No bucket is expanded into all its pairs. First every text meets only the leader of
its buckets; then only texts still apart from their leader's group meet the rest.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.graph import connect
from nodestar.llm.tables import map_columns, read, staged
from nodestar.llm.words import mix, shingles_of, weighted_jaccard, words_of

SIMILARITY = 0.8
# A link of similarity 0.8 shares no band in 3 of a million cases; one of 0.4 shares one in 1 of 6.
BANDS, BAND_PLACES = 42, 6
PLACES = BANDS * BAND_PLACES
# Texts still apart are told from similar ones by one bit of each of many more places. Of
# these, texts of similarity 0.8 differ in 307 on average, and in more than MOST_APART in
# less than 1 of 100,000 cases; texts below 0.74 hardly ever differ in fewer.
FINE_PLACES, MOST_APART = 3072, 379
STEP, PLACE, PART = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def signatures(shingles: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """Earliest point of each place, one row a text; every text needs a shingle."""
    owner = np.repeat(np.arange(len(shingles), dtype=np.uint64), [len(s) for s in shingles])
    # A shingle keeps 48 bits and its text's number goes above them: one sort counts all repeats.
    keys, counts = np.unique(np.concatenate(shingles) >> np.uint64(16) | owner << np.uint64(48), return_counts=True)
    text, shingle = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
    sizes = np.array([len(s) for s in shingles], float)
    # Counts from low + 1 to low + rate form one process, of that rate.
    parts = [(text, shingle, counts, 0, 1)]
    low = 1
    while low < counts.max():
        more = counts > low
        parts.append((text[more], shingle[more], counts[more], low, low))
        low *= 2
    out = np.full((len(shingles), places), np.inf)
    horizon = places * (np.log(places) + 3) / sizes    # leaves one text in 20 with an empty place
    todo = np.ones(len(shingles), bool)
    while todo.any():
        for text, shingle, count, low, rate in parts:
            chosen = todo[text]
            draw(out, text[chosen], mix(shingle[chosen] + mix(np.full(1, low, np.uint64))), count[chosen], low, rate, horizon)
        todo = np.isinf(out).any(axis=1)
        horizon = horizon * 2
    return out


def draw(out: np.ndarray, text: np.ndarray, seed: np.ndarray, count: np.ndarray, low: int, rate: int,
         horizon: np.ndarray) -> None:
    """Enter the points of processes up to their text's horizon."""
    time, state = np.zeros(len(text)), seed
    while len(text):
        state = mix(state + STEP)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / rate
        early = time < horizon[text]
        text, time, state, count = text[early], time[early], state[early], count[early]
        place = (mix(state ^ PLACE) % np.uint64(out.shape[1])).astype(np.int64)
        if rate == 1:
            np.minimum.at(out, (text, place), time)
        else:  # a point belongs to one of the counts, and holds if the shingle has that many
            held = low + 1 + (mix(state ^ PART) % np.uint64(rate)).astype(np.int64) <= count
            np.minimum.at(out, (text[held], place[held]), time[held])


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``bands`` of every text.

    Texts without words have no bands; their digest is that of the whole text.
    """
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    weights = np.arange(1, PLACES + 1, dtype=np.uint64) * STEP | np.uint64(1)

    def run(columns: dict[str, list]) -> dict[str, list]:
        texts = columns["text"]
        found = [shingles_of(t) for t in texts]
        full = [i for i, s in enumerate(found) if len(s)]
        bands: list = [None] * len(texts)
        if full:
            points = mix(signatures([found[i] for i in full]).view(np.uint64))
            keys = mix((points * weights).reshape(len(full), BANDS, BAND_PLACES).sum(axis=2, dtype=np.uint64)
                       + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            for i, k in zip(full, keys):
                bands[i] = k
        digests = [xxhash.xxh3_128_digest(b" ".join(words_of(t)) if len(s) else b"\0" + (t or b""))
                   for t, s in zip(texts, found)]
        return {"digest": digests, "bands": bands}

    return map_columns(chosen, run, "doc_id long, digest binary, bands array<long>")


def similar(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The ``pairs(a, b)`` whose texts have at least the similarity ``least``."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def run(columns: dict[str, list]) -> dict[str, list]:
        known: dict[int, np.ndarray] = {}
        for i in ("a", "b"):
            for key, text in zip(columns[i], columns[f"text_{i}"]):
                if key not in known:
                    known[key] = shingles_of(text)
        rows = [(a, b) for a, b in zip(columns["a"], columns["b"]) if weighted_jaccard(known[a], known[b]) >= least]
        return {"a": [r[0] for r in rows], "b": [r[1] for r in rows]}

    return map_columns(both, run, "a long, b long")


def fine_bits(texts: DataFrame) -> DataFrame:
    """``id`` and one bit of each of ``FINE_PLACES`` signature places."""

    def run(columns: dict[str, list]) -> dict[str, list]:
        points = mix(signatures([shingles_of(t) for t in columns["text"]], FINE_PLACES).view(np.uint64))
        return {"bits": list(np.packbits((points & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64))}

    return map_columns(texts, run, "id long, bits array<long>")


def still_apart(placed: DataFrame) -> DataFrame:
    """Pairs of members of a bucket in different groups that may be similar, each pair once.

    At least one of them is outside its leader's group (``apart``). Signatures too
    different for ``SIMILARITY`` rule a pair out before it becomes a row, and of the
    bands that two texts share only the one with the lowest key brings them together.
    """
    a, b = placed.where("apart").alias("a"), placed.alias("b")
    differing = F.aggregate(F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    shared_before = F.exists(F.zip_with("a.bands", "b.bands", lambda x, y: (x == y) & (x < F.col("a.band"))),
                             lambda x: x)
    return a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.root") != F.col("b.root"))
                  & (~F.col("b.apart") | (F.col("a.id") < F.col("b.id"))) & ~shared_before
                  & (differing <= MOST_APART)).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def group_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its group, for every row.

    Texts with the same words always share a group; texts without words do only when
    equal. Null counts as empty. Rows without a ``doc_id`` belong to the group of
    texts with their words, or to none (null).
    """
    sketches = staged(sketch(docs), "sketches")
    classes = staged(sketches.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    leaders = classes.where("id is not null").select("id")
    one_each = sketches.join(leaders, sketches["doc_id"] == leaders["id"], "left_semi").select(
        F.col("doc_id").alias("id"), "bands").dropDuplicates(["id"])
    entries = one_each.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where(
        "leader < last").drop("last")
    members = staged(entries.join(buckets, "band"), "members")
    involved = members.select("id").distinct()
    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = staged(wanted.join(involved, "id", "left_semi").dropDuplicates(["id"]), "texts")

    first = staged(similar(members.where("id > leader").select(
        F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), texts, least), "links")
    groups = connect(first)

    placed = members.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id")).join(
        groups.select(F.col("id").alias("leader"), F.col("root").alias("leader_root")), "leader", "left").withColumn(
        "apart", F.col("root") != F.coalesce("leader_root", "leader")).where("id != leader")
    placed = staged(placed.select("band", "id", "root", "apart"), "placed")
    open_bands = placed.groupBy("band").agg(F.bool_or("apart").alias("open"), F.count("*").alias("n")).where(
        "open and n > 1").select("band")
    placed = staged(placed.join(open_bands, "band", "left_semi"), "placed")
    fine = staged(fine_bits(texts.join(placed.select("id").distinct(), "id", "left_semi")), "bits").join(
        one_each, "id", "right").where("bits is not null")
    rest = still_apart(staged(placed.join(fine, "id"), "signed"))
    second = staged(similar(rest, texts, least), "links")
    groups = connect(first.unionByName(second))
    return sketches.select("doc_id", "digest").join(classes, "digest").join(groups, "id", "left").select(
        "doc_id", F.coalesce("root", "id").alias("class_id"))


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group, all columns unchanged.

    Rows without a ``doc_id`` stay unless a text with their words has one.
    """
    kept = group_near_copies(docs, least).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("__id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of every row of ``documents``."""
    return group_near_copies(read(spark, root, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
