"""Pack texts into training sequences of fixed length by constrained best fit.

Bins are ordered by the room they have left. Each carries the sources and
duplicate clusters already in it, as bitmaps, and a text goes into the fullest
bin that has room and shares neither with it: from the tightest fit on, the
search moves to the next larger room until a compatible bin is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import map_columns, read, staged
from nodestar.llm.words import WORD_BYTES, words_of
from nodestar.session import ship_package

CAPACITY = 2048          # words in a bin
GROUP_PIECES = 8_192     # pieces packed together, on average


class Bins:
    """Open bins by room left, each a bit in the bitmaps of sources and clusters."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.rooms: list[int] = []                         # distinct rooms, ascending
        self.with_room: dict[int, int] = defaultdict(int)  # room: bitmap of bins
        self.with_source: dict = defaultdict(int)
        self.with_cluster: dict = defaultdict(int)

    def put(self, size: int, source, cluster) -> int:
        """The bin for a piece; a null source or cluster conflicts with nothing."""
        taken = (self.with_source[source] if source is not None else 0) | (
            self.with_cluster[cluster] if cluster is not None else 0)
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[at]
            if fitting := self.with_room[room] & ~taken:
                bit = fitting & -fitting
                self.with_room[room] ^= bit
                if not self.with_room[room]:
                    self.rooms.pop(at)
                break
        else:
            room, bit = self.capacity, 1 << self.count
            self.count += 1
        if left := room - size:
            if not self.with_room[left]:
                insort(self.rooms, left)
            self.with_room[left] |= bit
        if source is not None:
            self.with_source[source] |= bit
        if cluster is not None:
            self.with_cluster[cluster] |= bit
        return bit.bit_length() - 1


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``bin_id`` each one goes to.

    Needs ``size`` (1 to ``capacity``), ``source`` and ``cluster``. Pieces are dealt by
    hash into groups of about ``group_pieces``, whatever their source or cluster, and
    each group is packed largest piece first; bins never span groups, so no bin
    breaks a constraint. Pieces as large as a bin have one to themselves.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    groups = max(1, -(-pieces.count() // group_pieces))
    order = [c for c in pieces.columns if c != "size"]
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = pieces.schema.add("bin_id", "string")

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), *((c, "ascending") for c in order)])
        bins, group = Bins(capacity), table["__group"][0].as_py()
        ids = [f"{group}-{bins.put(*row)}" for row in zip(
            *(table[c].to_pylist() for c in ("size", "source", "cluster")))]
        return table.drop_columns("__group").append_column("bin_id", pa.array(ids, pa.string()))

    return dealt.groupBy("__group").applyInArrow(pack_group, schema)


def split_text(text: bytes, capacity: int) -> list[bytes]:
    """``text`` cut before every ``capacity``-th word but the first; the parts together are the text."""
    letters = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 0x20
    starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))[capacity::capacity]
    return [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)])]


def cut(docs: DataFrame, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """Every text as pieces of at most ``capacity`` words: ``piece``, ``first_word``, ``size`` and maybe ``text``.

    ``cluster`` is equal for texts with the same words. A text without words has
    no piece to pack and gets one row of size 0.
    """
    schema = "doc_id long, source string, cluster long, piece int, first_word long, size long" + ", text binary" * with_text
    names = [column.split()[0] for column in schema.split(", ")]

    def pieces(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {n: [] for n in names}
        for doc_id, source, text in zip(columns["doc_id"], columns["source"], columns["text"]):
            words = words_of(text)
            cluster = int(np.array(xxhash.xxh3_64_intdigest(b" ".join(words)), np.uint64).astype(np.int64))
            parts = split_text(text or b"", capacity) if with_text else None
            for piece, first in enumerate(range(0, max(1, len(words)), capacity)):
                row = doc_id, source, cluster, piece, first, min(capacity, len(words) - first)
                for name, value in zip(names, (*row, parts[piece]) if with_text else row):
                    out[name].append(value)
        return out

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                         F.col("text").cast("binary").alias("text"))
    return map_columns(chosen, pieces, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """The bin of every piece of every text; ``bin_id`` is null where a text has no words.

    No bin holds two pieces of one source or of texts with the same words.
    Repeated rows are packed as often as they occur. ``with_text`` adds each piece's ``text``; the
    pieces of a document together are its whole text.
    """
    # Numbers tell repeated rows apart, so that these don't all go to one group.
    pieces = staged(cut(docs, capacity, with_text).withColumn("number", F.monotonically_increasing_id()), "pieces")
    sizes = pieces.drop("text")   # texts are joined afterwards, so that a group stays small
    packed = pack(sizes.where("size > 0"), capacity).unionByName(
        sizes.where("size = 0").withColumn("bin_id", F.lit(None).cast("string")))
    if with_text:
        packed = packed.join(pieces.select("number", F.col("text").cast("string").alias("text")), "number")
    return packed.drop("number")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence of every piece of every row of ``documents``."""
    return pack_documents(read(spark, root, "documents"))
