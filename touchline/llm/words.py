"""Words of whole texts as 64-bit hashes, computed for many documents at once.

The text column of an Arrow batch is one run of UTF-8 bytes.  Words are runs of
word bytes in it, so splitting and hashing are a few array operations for each
batch and no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; a longer document is a slice of its own.
SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (SplitMix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_word(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words end at ASCII white space only.
PRINTED = _is_word(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN = _is_word(bytes(c for c in range(128) if not chr(c).isalnum()))

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWERED]


@dataclass
class Words:
    """Words of ``n`` documents: document ``d`` has words ``first[d]`` to ``first[d + 1]``.

    ``starts`` and ``ends`` are byte offsets in ``raw``.
    """

    raw: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one document, and the runs' hashes."""
        left = self.first[1:][self.doc_of_word()] - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= size)
        return at, run_hashes(self.hashes, size)[at]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (by doubling, as for a power)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, out_size, part, part_size = None, 0, hashes, 1
    while True:
        if size & part_size:
            factor = np.uint64(pow(int(_MULTIPLIER), part_size, 1 << 64))
            out = part if out is None else out[: len(part) - out_size] * factor + part[out_size:]
            out_size += part_size
        if out_size == size:
            return mix(out[:n])
        factor = np.uint64(pow(int(_MULTIPLIER), part_size, 1 << 64))
        part = part[:-part_size] * factor + part[part_size:]
        part_size *= 2


def split_words(raw: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, lower: bool = False) -> Words:
    """Words of the documents whose bytes are ``raw[bounds[d]:bounds[d + 1]]``."""
    inside = is_word[raw]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    lengths = ends - starts
    if len(starts):
        firsts = np.cumsum(lengths) - lengths
        letters = (_LOWER_VALUES if lower else _BYTE_VALUES)[raw[inside]]
        place = np.arange(len(letters)) - np.repeat(firsts, lengths)
        weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
        hashes = mix(np.add.reduceat(letters * weights[place], firsts))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(raw, np.searchsorted(starts, bounds), starts, ends, hashes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of its rows (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batch: pa.RecordBatch, column: str, is_word: np.ndarray, lower: bool = False, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut a batch into row slices of about ``size`` bytes of text, with their words."""
    raw, bounds = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        end = min(end, batch.num_rows)
        part = bounds[row : end + 1]
        yield batch.slice(row, end - row), split_words(raw[part[0] : part[-1]], part - part[0], is_word, lower)
        row = end


def join_words(words: Words, at: np.ndarray) -> bytes:
    """The words at these places, joined by one space."""
    if not len(at):
        return b""
    # Words that follow each other are copied in one piece when one space parts them.
    starts, ends = words.starts[at], words.ends[at]
    glued = (starts[1:] - ends[:-1] == 1) & (words.raw[np.minimum(ends[:-1], len(words.raw) - 1)] == 32)
    edges = np.flatnonzero(~glued)
    firsts, lasts = np.append(starts[0], starts[edges + 1]), np.append(ends[edges], ends[-1])
    return b" ".join(words.raw[a:b].tobytes() for a, b in zip(firsts.tolist(), lasts.tolist()))
