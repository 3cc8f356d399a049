"""Byte-level byte-pair encoding by longest matches and backtracking.

Byte-pair encoding merges the pair of lowest rank again and again.  Its result
is the only sequence of tokens for a text in which each two neighbours are
compatible: encoded by themselves, they stay as they are.  So a text can be
encoded from left to right: take the longest token that matches and is
compatible with the one before, and step back where none is.  An automaton over
all tokens finds the matches, compatibility is remembered for each pair, and a
place that was left once is never tried again, which makes the time linear.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package

#: Cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces and token pairs that a Python worker remembers.
REMEMBERED = 400_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def merge(text: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge the neighbours of lowest rank, leftmost first, until none can be merged."""
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairCoder(dict):
    """Encodes and decodes whole texts; as a dict, it remembers the ids of pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.compatible: dict[tuple[bytes, bytes], bool] = {}
        # The automaton works on characters, so each byte stands as the Latin-1 character of its value.
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), None) for t in ranks}

    def _fits(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        if (known := self.compatible.get(pair)) is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            known = self.compatible[pair] = merge(left + right, self.ranks) == [left, right]
        return known

    def tokenize(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece."""
        if piece in self.ranks:
            return [piece]
        longest: list[bytes | None] = [None] * len(piece)
        # Matches come by their ends, so the last one seen for a start is the longest.
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end - len(token) + 1] = token
        found: list[bytes] = []
        left = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            while token and (left[at + len(token)] or found and not self._fits(found[-1], token)):
                token = self.shorter[token]
            if token:
                found.append(token)
                at += len(token)
                token = longest[at] if at < len(piece) else None
            elif found:
                left[at] = 1
                token = found.pop()
                at -= len(token)
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return found

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = array("I", [self.ranks[t] for t in self.tokenize(piece.encode())]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _coder(rank_file: bytes, pattern: str) -> BytePairCoder:
    return BytePairCoder(read_ranks(rank_file), pattern)


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    ``rank_file`` is the content of a rank file.  Returns, for each row, doc_id,
    n_tokens, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``
    (the bytes that the ids stand for).  A null text is empty and has no ids.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [coder.encode(text.as_py() or "") for text in rows.column("text")]
                decoded = pa.array([coder.decode(x) for x in ids], pa.binary())
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.record_batch(
                    [rows.column("doc_id"), sizes, pa.array(ids, pa.binary()), decoded], names=["doc_id", "n_tokens", "ids", "decoded"]
                )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
