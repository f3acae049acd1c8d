"""Byte-pair encoding of whole texts, and decoding back to token strings.

A word is encoded by taking the longest vocabulary token at each place and
checking each pair of neighbours against a table of compatible pairs; when no
token fits, the last one is given up for a shorter one. A sequence whose
neighbours are all compatible is exactly what repeated merging yields, and
places that proved dead are never tried again, so the time is linear in the
word. Candidate tokens come from an Aho-Corasick automaton of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import Memo, map_columns, read

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
NEVER = 1 << 40     # rank of a merge that isn't in the vocabulary
ID_RANGE = 1 << 20
LAST = 0x10000      # added to the code of a word's last character, which has tokens of its own
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters that Python takes for white space and the tokenizer doesn't.
NOT_SPACES = "\x1c\x1d\x1e\x1f"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordEncoder:
    """Encoder of a vocabulary file with word ends, lower-casing and dropped white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        self.ids = {self.symbols(token): i for token, i in model["vocab"].items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # The left part of a merge never ends a word, so its plain spelling is its key.
        self.ranks = {(self.symbols(a), self.symbols(b)): rank for rank, (a, b) in enumerate(merges)}
        self.edges = Memo(self.edges_of, 1 << 30)
        self.tokens = {i: token for token, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self.edges[token]:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.compatible = Memo(self.is_compatible, 500_000)
        self.byte_characters = byte_characters()
        split = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split.replace(r"\s", SPACES))
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        self.chunks = Memo(self.encode_chunk)
        self.words = Memo(self.encode_word, 300_000)
        spelled = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        blobs = [spelled.get(i, "").encode() + b" " for i in range(max(spelled, default=-1) + 1)]
        self.blob = np.frombuffer(b"".join(blobs), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(b) for b in blobs]))).astype(np.int64)

    @staticmethod
    def symbols(token: str) -> str:
        """A token as one character a symbol: the last of a word is shifted by ``LAST``."""
        body = token.removesuffix(WORD_END)
        return token if body == token or not body else body[:-1] + chr(ord(body[-1]) + LAST)

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a token; None if merging never yields it."""
        parts = list(token)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return token, ""

    def edges_of(self, token: str) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of a token while it is being merged.

        Each list has the part at that edge and the rank of the merge that takes it in,
        in order; None if merging never yields the token.
        """
        merge = self.last_merge(token)
        if merge is None:
            return None
        if len(token) == 1:
            return [(token, NEVER)], [(token, NEVER)]
        rank = self.ranks[merge]
        left, right = self.edges[merge[0]][0], self.edges[merge[1]][1]
        return ([*left[:-1], (merge[0], rank), (token, NEVER)], [*right[:-1], (merge[1], rank), (token, NEVER)])

    def is_compatible(self, pair: int) -> bool:
        """Whether merging never joins anything across the border of two neighbours.

        ``pair`` is the first token's id times ``ID_RANGE`` plus the second one's.
        A merge across the border comes first if its rank is below that of the merges
        waiting on either side; of equal ranks the leftmost comes first.
        """
        first, second = divmod(pair, ID_RANGE)
        left, right = self.edges[self.tokens[first]][1], self.edges[self.tokens[second]][0]
        i = j = 0
        while True:
            (a, a_rank), (b, b_rank) = left[i], right[j]
            across = self.ranks.get((a, b), NEVER)
            if across < a_rank and across <= b_rank and across < NEVER:
                return False
            if a_rank == b_rank == NEVER:
                return True
            if a_rank <= b_rank:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        symbols = "".join(self.byte_characters[b] for b in word.encode())
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        starts: list[list[tuple[int, int]]] = [[] for _ in symbols]
        for end, token in self.automaton.iter(symbols):
            starts[end + 1 - token[0]].append(token)  # shorter tokens come first
        taken: list[int] = []
        path: list[tuple[int, list]] = []
        dead: set[int] = set()
        at, end, options = 0, len(symbols), starts[0]
        while at < end:
            before = taken[-1] * ID_RANGE if taken else None
            while options:
                size, token = options.pop()
                if at + size not in dead and (before is None or self.compatible[before + token]):
                    path.append((at, options))
                    taken.append(token)
                    at += size
                    options = starts[at] if at < end else []
                    break
            else:
                dead.add(at)
                taken.pop()
                at, options = path.pop()
        return struct.pack(f"<{len(taken)}I", *taken)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without white space; capital sigma has one small form here."""
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join(self.words[w] for w in self.pieces.findall(chunk))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self.special_pattern and any(s in text for s in self.special):
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.encode_plain(p)
                            for p in self.special_pattern.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if any(c in text for c in NOT_SPACES):
            return b"".join(map(self.encode_chunk, regex.split(f"[{SPACES}]+", text)))
        return b"".join(map(self.chunks.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The token strings of ``ids`` with a space between them, in UTF-8, by the offset table."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        starts, sizes = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(sizes)
        return self.blob[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])][:-1].tobytes()


ENCODERS = Memo(WordEncoder, 4)


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, text_column: str = "text",
                 keep: tuple[str, ...] = (), with_ids: bool = True) -> DataFrame:
    """``keep`` columns with ``n_tokens``, ``ids`` (little-endian 32-bit integers) and ``decoded``.

    Null and empty texts have no tokens. ``with_ids=False`` returns only hashes of
    ids and decoded text. ``tokenizer_file`` lies at the same path on every machine.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chosen = docs.select(*keep, F.col(text_column).alias("__text"))
    schema = chosen.drop("__text").schema.add("n_tokens", "long")
    for name in ("ids", "decoded") if with_ids else ("ids_sha256", "decoded_sha256"):
        schema = schema.add(name, "binary" if name == "ids" else "string")

    def encode(columns: dict[str, list]) -> dict[str, list]:
        coder = ENCODERS[path]
        out: dict[str, list] = {f.name: [] for f in schema if f.name not in keep}
        for text in columns["__text"]:
            ids = coder.encode(text or "")
            decoded = coder.decode(ids)
            out["n_tokens"].append(len(ids) // 4)
            if with_ids:
                out["ids"].append(ids)
                out["decoded"].append(decoded.decode())
            else:
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
        return out

    return map_columns(chosen, encode, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and hashes of ids and decoded text of every row of ``documents``."""
    return encode_texts(read(spark, root, "documents"), keep=("doc_id",), with_ids=False)
