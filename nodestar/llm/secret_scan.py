"""Secrets in texts: candidate strings, sorted out by a random forest.

Every long string with a digit in it is a candidate; most are numbers, ids or
addresses. So is whatever is assigned to a name like ``password`` or stands beside
one, however short and whatever its characters. A forest trained on labelled findings removes those false positives
by the candidate's length, how its characters follow each other, how much of it
consists of dictionary words, the path it stands in and the words beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from nodestar.llm.tables import map_columns, read, staged

CANDIDATE = re.compile(r"(?<![\w+/=.@-])[A-Za-z0-9+/=_.-]*[0-9][A-Za-z0-9+/=_.-]*")
MIN_LENGTH = 12
NAME = re.compile(r"(?:token|secret|passw(?:or)?d|passphrase|pwd|key|credential|bearer)\w*", re.I)
# What follows a name: a sign of assignment, if any, and a quoted value or one up to the next space.
VALUE = re.compile(
    r"""["'`\])]*\s*(?P<sign>(?::=|=>|==?|:|is\b)\s*)?"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'|(?P<bare>[^\s"'`]\S*))""", re.I)
WORD_BEFORE = re.compile(r"(?<!\S)\S+(?=\s+\Z)")
CONTEXT = 60              # characters read on either side
TRAIN_FINDINGS = 20_000   # labelled findings used for training, at most
DICTIONARY_WORDS = 5_000
TREES, DEPTH = 20, 6
SECRET = 0.5              # score from which a finding counts as a secret
MASK = "[secret]"

SECRET_WORDS = frozenset("token secret password passwd pwd key apikey credential credentials auth bearer private".split())
PLAIN_WORDS = frozenset("phone tel fax mail isbn order invoice version commit sha md5 checksum uuid build page".split())
TEST_PATHS = frozenset("test tests example examples sample samples demo doc docs fixture fixtures mock".split())
LETTERS = re.compile(r"[^\W\d_]+")
FINDING = "doc_id long, text_key long, path string, start long, length long, value string, before string, after string"


def spans_of(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in order; candidates may overlap."""
    spans = {m.span() for m in CANDIDATE.finditer(text) if len(m[0]) >= MIN_LENGTH}
    for name in NAME.finditer(text):
        value = VALUE.match(text, name.end())
        if value:
            start, end = value.span(value.lastgroup)
            if value["bare"]:
                end = start + len(value["bare"].rstrip(",;.)]}>\"'`"))
            if end > start:
                spans.add((start, end))
        if not value or not value["sign"]:
            at = max(0, name.start() - CONTEXT)
            if before := WORD_BEFORE.search(text[at:name.start()]):
                spans.add((at + before.start(), at + before.end()))
    return sorted(spans)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Candidate strings of every text with their place (from 0) and surroundings.

    ``text_key`` tells rows with the same or no ``doc_id`` apart. Null and empty
    texts have no candidates.
    """
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                         F.col(path_column).cast("string").alias("path"), "text")
    names = [part.split()[0] for part in FINDING.split(", ")]

    def find(columns: dict[str, list]) -> dict[str, list]:
        rows = [(doc_id, key, path, start, end - start, text[start:end], text[max(0, start - CONTEXT):start],
                 text[end:end + CONTEXT])
                for doc_id, key, path, text in zip(*(columns[c] for c in ("doc_id", "text_key", "path", "text")))
                for start, end in spans_of(text or "")]
        return {name: [r[i] for r in rows] for i, name in enumerate(names)}

    return map_columns(chosen, find, FINDING)


def is_confirmed(findings: DataFrame) -> DataFrame:
    """``findings`` with the label ``is_secret`` where their form alone decides it.

    A quoted value assigned to a name like ``token`` is a secret; a plain number, an
    address, a version or a word of letters that is not assigned is none. All others get null.
    """
    assigned = F.col("before").rlike(r"""(?i)(token|secret|passw(or)?d|key|credential)\w*\s*[:=]\s*["']$""")
    plain = F.col("value").rlike(r"^[0-9.+/=_-]+$") | F.col("value").rlike(r"(?i)^[\w.-]+\.(com|org|net|html?)$")
    word = F.col("value").rlike(r"^\p{L}+$") & ~F.col("before").rlike(r"""(?i)([:=>"'`]|\bis)\s*$""")
    return findings.withColumn("is_secret", F.when(plain | word, F.lit(0.0)).when(
        assigned & F.col("value").rlike(r"[A-Za-z]"), F.lit(1.0)))


class Language:
    """Frequent words and character pairs of ordinary text."""

    def __init__(self, texts: list[str]):
        words = Counter(w.lower() for t in texts for w in LETTERS.findall(t))
        self.words = {w for w, _ in words.most_common(DICTIONARY_WORDS) if len(w) > 2}
        pairs: Counter = Counter()
        for word, n in words.items():
            for pair in zip(word, word[1:]):
                pairs[pair] += n
        total = sum(pairs.values()) + 1
        self.pairs = {pair: math.log(n / total) for pair, n in pairs.items()}
        self.unseen = math.log(0.5 / total)

    def features(self, value: str, path: str, before: str, after: str) -> list[float]:
        low, length = value.lower(), len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
        counts = Counter(value)
        in_words = sum(len(w) for w in LETTERS.findall(low) if w in self.words)
        near = {w.lower() for w in LETTERS.findall(before)[-4:] + LETTERS.findall(after)[:3]}
        return [
            float(length),
            -sum(n / length * math.log2(n / length) for n in counts.values()),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / length,
            sum(self.pairs.get(p, self.unseen) for p in zip(low, low[1:])) / length,
            kinds.count("d") / length,
            in_words / length,
            float(bool(TEST_PATHS & set(re.split(r"[^a-z]+", path.lower())))),
            float(bool(near & SECRET_WORDS)),
            float(bool(near & PLAIN_WORDS)),
            float(before.rstrip("\"' ")[-1:] in (":", "=")),
        ]


def score_findings(findings: DataFrame, labelled: DataFrame, max_findings: int = TRAIN_FINDINGS) -> DataFrame:
    """``findings`` with the forest's ``score`` that each is a secret.

    ``labelled`` has findings with ``is_secret`` (0 or 1; null rows are ignored), of which
    ``max_findings`` at most are used, half of each label if there are as many. If
    they all have one label, that is every finding's score; without any, it is 0.
    """
    known = labelled.where("is_secret is not null")
    order = [F.xxhash64("text_key", "start"), F.col("text_key"), F.col("start")]
    sample = known.where("is_secret = 1").orderBy(*order).limit(max_findings // 2).unionByName(
        known.where("is_secret = 0").orderBy(*order).limit(max_findings // 2)).collect()
    seen = {r.is_secret for r in sample}
    if len(seen) < 2:
        return findings.withColumn("score", F.lit(max(seen, default=0.0)))
    language = Language([f"{r.before} | {r.after}" for r in sample])

    def features(columns: dict[str, list]) -> dict[str, list]:
        return {"features": [language.features(v, p or "", b, a) for v, p, b, a in zip(
            *(columns[c] for c in ("value", "path", "before", "after")))]}

    spark = findings.sparkSession
    rows = [(r.is_secret, language.features(r.value, r.path or "", r.before, r.after)) for r in sample]
    train = spark.createDataFrame(rows, "label double, features array<double>").withColumn(
        "features", array_to_vector("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(train)
    described = map_columns(findings, features, StructType([*findings.schema.fields, StructField("features", ArrayType(DoubleType()))]))
    return forest.transform(described.withColumn("features", array_to_vector("features"))).withColumn(
        "score", vector_to_array("probability")[1]).select(*findings.columns, "score")


def find_secrets(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """All candidates of ``docs`` with ``score``, trained on those whose form decides."""
    findings = staged(find_candidates(docs, path_column), "findings")
    return score_findings(findings, is_confirmed(findings))


def mask_secrets(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; all rows and columns stay."""
    spans = find_secrets(docs, path_column).where(F.col("score") >= SECRET).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("__spans")).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "__spans")
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__key")),
                       "left").drop("__id", "__key")

    def mask(columns: dict[str, list]) -> dict[str, list]:
        texts = []
        for text, found in zip(columns["text"], columns["__spans"]):
            parts, at = [], 0
            for span in sorted(found or (), key=lambda s: s["start"]):
                if not parts or span["start"] >= at:
                    parts += [text[at:span["start"]], MASK]
                at = max(at, span["start"] + span["length"])
            texts.append("".join([*parts, text[at:]]) if parts else text)
        return {"text": texts}

    return map_columns(joined, mask, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate in ``documents`` with its score; values appear only as hashes."""
    return find_secrets(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "score",
        (F.col("score") >= SECRET).alias("is_secret"))
