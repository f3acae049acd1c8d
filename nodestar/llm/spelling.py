"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Every word makes all its neighbours by deletion and by replacement (an inserted letter is
a deleted one, seen from the longer word) and looks them up in Bloom filters of the whole
vocabulary, one for each word length, which all tasks hold. Only those found there cross
the network, to a join with the vocabulary that drops the filters' few false finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.line_dedup import LOWER, UPPER
from nodestar.llm.tables import read, staged
from nodestar.session import ship_package

LETTERS = "[A-Za-zÀ-ÿ]{%d,}"
WORDS_AT_ONCE = 200_000      # different ones that a task counts before it passes them on
WORDS_A_SLOT = 3             # at most so many words share 64 bits of a filter, on average
SLOTS = 1 << 22              # of the filters that are sent at once: 32 MB; more words take more rounds
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(0).integers(0, 64, (5, 4_096), np.uint64))


def count_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """``word`` and ``n``, its places in all texts: runs of Latin letters, with A-Z lower-cased."""
    ship_package(docs.sparkSession)
    runs, lower = re.compile(LETTERS % min_letters), str.maketrans(UPPER, LOWER)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array([w.translate(lower) for w in counts], pa.string()),
                                pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def letter_hash(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Share of a letter at a place in its word's hash, which is the sum over all letters."""
    return mixed(place.astype(np.uint64) * np.uint64(1 << 21) + letter + np.uint64(1))


def by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of each length, and their letters as rows of numbers."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = [words[i] for i in np.flatnonzero(lengths == length)]
        yield same, np.frombuffer("".join(same).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)


class Filters:
    """Blocked Bloom filters by word length, for one of ``rounds`` equal shares of all hashes.

    A word sets one of ``MASKS`` in one slot of 64 bits. Numbers of slots and rounds are powers of two.
    """

    def __init__(self, slots: dict[int, int], rounds: int = 1, turn: int = 0):
        self.slots, self.rounds, self.turn = slots, rounds, turn
        self.bits = {length: np.zeros(n, np.uint64) for length, n in slots.items()}

    def locate(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each hash: whether it is of this round, its slot and its mask."""
        h = mixed(hashes)
        share = lambda shift, n: (h >> np.uint64(shift) & np.uint64(n - 1)).astype(np.int64)
        return share(44, self.rounds) == self.turn, share(12, self.slots[length]), MASKS[share(0, len(MASKS))]

    def hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in self.slots:
            return np.zeros(hashes.shape, bool)
        now, slot, mask = self.locate(hashes, length)
        return now & (self.bits[length][slot] & mask == mask)


def likely_neighbours(words: list[str], alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[str, str]]:
    """Each word with all words, likely ones of the vocabulary, that one deletion or replacement makes of it.

    Of two words that differ in one letter, only the smaller one finds the other.
    """
    for same, letters in by_length(words):
        length = letters.shape[1]
        place = np.arange(length)
        here = letter_hash(place, letters)
        before = np.cumsum(here, axis=1) - here
        moved = letter_hash(place[1:] - 1, letters[:, 1:])      # a letter after the deleted one moves up
        after = np.zeros_like(here)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
        first = np.ones(letters.shape, bool)                    # deleting any of equal letters gives the same word
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        for i, at in zip(*np.nonzero(filters.hold(before + after, length - 1) & first)):
            yield same[i], same[i][:at] + same[i][at + 1:]
        others = here.sum(axis=1, keepdims=True) - here
        for letter in alphabet:
            found = filters.hold(others + letter_hash(place, letter), length) & (letter > letters)
            for i, at in zip(*np.nonzero(found)):
                yield same[i], same[i][:at] + chr(letter) + same[i][at + 1:]


def power_of_two(n: int) -> int:
    """The smallest one that is at least ``n``."""
    return 1 << max(0, n - 1).bit_length()


def build_filters(words: DataFrame, slots: dict[int, int], rounds: int, turn: int) -> Filters:
    """Filters of all ``words``; their bits are joined in Spark and only those come to the driver."""
    empty = Filters(slots, rounds, turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, letters in by_length(batch.column("word").to_pylist()):
                length = letters.shape[1]
                now, slot, bits = empty.locate(letter_hash(np.arange(length), letters).sum(axis=1), length)
                yield pa.record_batch([pa.array(np.full(now.sum(), length, np.int32)), pa.array(slot[now]),
                                       pa.array(bits[now].view(np.int64))], ["length", "slot", "bits"])

    table = words.select("word").mapInArrow(run, "length int, slot long, bits long").groupBy("length", "slot").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    length, slot, bits = (table[name].to_numpy() for name in table.column_names)
    for of_length in np.unique(length):
        here = length == of_length
        empty.bits[int(of_length)][slot[here]] = bits[here].view(np.uint64)
    return empty


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all pairs of near words of ``words(word, n)``, each pair both ways."""
    spark = words.sparkSession
    ship_package(spark)
    slots = {length: power_of_two(n // WORDS_A_SLOT) for length, n in words.groupBy(F.length("word")).agg(
        F.count("*")).collect()}
    rounds = power_of_two(-(-sum(slots.values()) // SLOTS))
    slots = {length: max(1, n // rounds) for length, n in slots.items()}
    letter = F.explode(F.array_distinct(F.split("word", ""))).alias("letter")
    alphabet = np.array(sorted(ord(r.letter) for r in words.select(letter).distinct().collect() if r.letter), np.uint64)
    found = None
    for turn in range(rounds):
        filters = spark.sparkContext.broadcast(build_filters(words, slots, rounds, turn))

        def run(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1_024):
                    pairs = [*likely_neighbours(batch.column("word").slice(at, 1_024).to_pylist(), alphabet, filters.value)]
                    yield pa.record_batch([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["word", "near"])

        # Words of one length are hashed together.
        part = words.select("word").sortWithinPartitions(F.length("word")).mapInArrow(run, "word string, near string")
        found = part if found is None else found.unionByName(part)
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = staged(found.join(other, "near").join(words, "word"), "near-words")
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the last form that a chain of at most ``steps`` of ``forms(word, form)`` leads to."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while steps > 1:                        # each turn doubles how far every word has come
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = staged(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
        steps = -(-steps // 2)
    return reached


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The more common form of each word that is likely a variant of it.

    Words are the runs of Latin letters in the column ``text`` of ``docs``; those of fewer
    than ``min_letters`` letters or ``min_count`` places are left out. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is its most
    frequent near word (the first in code-point order of equal ones), if that is at
    least ``times`` as frequent, else null. ``root`` follows the forms to the last.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    words = staged(count_words(docs, min_letters).where(F.col("n") >= min_count), "vocabulary")
    # Frequent first, then in order: a minimum that combines before the shuffle.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    chosen = staged(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ``times`` as frequent as the one before, which bounds the length of a chain.
    steps, most = 0, (chosen.agg(F.max("n")).first()[0] or 0) // max(1, min_count)
    while most >= times:
        steps, most = steps + 1, most // times
    roots = follow_forms(chosen.where("form is not null"), steps)
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return group_spellings(read(spark, root, "documents"))
