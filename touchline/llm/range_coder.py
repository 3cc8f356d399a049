"""Static range asymmetric numeral system (rANS) for arrays of token ids.

One frequency table, made from the whole corpus, serves all blocks.  A block is
coded by many interleaved coders (lanes): token ``t`` belongs to lane
``t % lanes``, so each step codes one token in every lane with a few array
operations.  Checkpoints keep all lane states every few steps, so that a reader
can start inside a block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

# Frequencies add up to 2**SCALE_BITS; a vocabulary must be smaller than that.
SCALE_BITS = 20
# Lane states lie between 2**31 and 2**63 and are refilled 32 bits at a time.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_SLOTS = np.uint64((1 << SCALE_BITS) - 1)

LANES = 1024
# Steps between two checkpoints: 2**18 tokens at 1024 lanes.
CHECKPOINT_STEPS = 256


class FrequencyTable:
    """Frequencies of all token ids, scaled to a sum of ``2**SCALE_BITS``."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts[i]`` is how often id ``i`` occurs; ids with count 0 cannot be coded."""
        counts = np.asarray(counts, dtype=np.float64)
        present = counts > 0
        spare = (1 << SCALE_BITS) - int(present.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} distinct token ids")
        freq = np.where(present, np.floor(counts / max(counts.sum(), 1) * spare) + 1, 0).astype(np.uint64)
        if present.any():
            freq[np.argmax(counts)] += np.uint64((1 << SCALE_BITS) - int(freq.sum()))
        self.freq = freq
        self.start = np.cumsum(freq) - freq
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))


@dataclass
class Block:
    """A coded block: ``words`` for all lanes, and lane states by checkpoint."""

    n_tokens: int
    words: np.ndarray
    states: np.ndarray
    places: np.ndarray

    def checksum(self) -> int:
        """CRC-32 over everything a reader needs."""
        crc = zlib.crc32(self.n_tokens.to_bytes(8, "little"))
        for part in (self.words, self.states, self.places):
            crc = zlib.crc32(part.tobytes(), crc)
        return crc


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code ``ids``; an empty array gives an empty block."""
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW)
    limit = table.freq << np.uint64(63 - SCALE_BITS)
    chunks, states = [], []
    for step in range(steps - 1, -1, -1):
        mine = ids[step * LANES : (step + 1) * LANES]
        freq, x = table.freq[mine], state[: len(mine)]
        full = x >= limit[mine]
        chunks.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        high = x // freq
        state[: len(mine)] = (high << _SCALE) + (x - high * freq) + table.start[mine]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    chunks.reverse()
    sizes = np.array([0, *map(len, chunks)], dtype=np.uint32).cumsum(dtype=np.uint32)
    return Block(
        len(ids),
        np.concatenate([*chunks, np.zeros(0, np.uint32)]),
        np.array(states[::-1], dtype=np.uint64).reshape(-1, LANES),
        sizes[:steps:CHECKPOINT_STEPS].copy(),
    )


def decode(block: Block, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Token ids ``first`` to ``last`` (exclusive), read from the nearest checkpoint on."""
    last = block.n_tokens if last is None else min(last, block.n_tokens)
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    checkpoint = first // LANES // CHECKPOINT_STEPS
    begin, end = checkpoint * CHECKPOINT_STEPS, -(-last // LANES)
    state, at = block.states[checkpoint].copy(), int(block.places[checkpoint])
    out = np.empty((end - begin) * LANES, dtype=np.uint32)
    for step in range(begin, end):
        n = min(LANES, block.n_tokens - step * LANES)
        x = state[:n]
        slot = x & _SLOTS
        ids = table.symbol[slot]
        x = table.freq[ids] * (x >> _SCALE) + slot - table.start[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | block.words[at : at + len(low)]
        at += len(low)
        state[:n] = x
        out[(step - begin) * LANES : (step - begin) * LANES + n] = ids
    return out[first - begin * LANES : last - begin * LANES]
