"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch with a smallest period of ``q`` words (words ``q`` apart are
identical) that is at least four periods long and that no neighbouring word
extends.  Runs are found in time that grows almost linearly with the text, by
string synchronising sets:

1. At each scale, every run of ``context`` words has a hash, and a position is
   selected if its hash is the least nearby.  Selection depends on the words
   alone, so inside a run it repeats with the run's period.
2. Two selected positions that follow each other with equal contexts propose
   their distance as a period.  A context is at least as long as the periods of
   its scale, so no shorter distance hides the true one.
3. A proposal is extended word by word as far as the period holds.

Highly periodic regions have no lone least hash, so periods of up to ``DIRECT``
words are looked up separately, by comparing the text with itself.

All documents of a batch are one sequence, parted by values that equal nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import PRINTED, join_words, mix, run_hashes, slices

# Periods looked up directly.
DIRECT = 8
# A run has at least so many periods, and at least so many words.
PERIODS, LEAST_WORDS = 4, 6

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUNS = "array<struct<start: long, length: long, period: long>>"


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """Context lengths 12, 16, 24, 32, 48, ... with the longest period of the scale before."""
    below, context = DIRECT, DIRECT * 3 // 2
    while below < longest:
        yield context, below
        below, context = context, 2 * below if context % 3 == 0 and 2 * below > context else context * 3 // 2


def _least_nearby(hashes: np.ndarray, radius: int) -> np.ndarray:
    """The least hash at most ``radius`` places away, by doubling."""
    least, span, done = np.pad(hashes, radius, constant_values=np.uint64(2**64 - 1)), 2 * radius + 1, 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def proposals(values: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Places and periods above ``DIRECT`` that equal contexts propose, once for each run."""
    for context, below in scales(longest):
        hashes = run_hashes(values, context)
        if not len(hashes):
            return
        # Small enough for two neighbouring selected positions to fit into four periods.
        chosen = np.flatnonzero(hashes == _least_nearby(hashes, context // 6))
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        apart = np.diff(chosen)
        fits = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (apart > below) & (apart <= context)
        at, period = chosen[:-1][fits], apart[fits]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        # Proposals of one period that lie within it belong to the same run.
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(period) != 0) | (np.diff(at) > period[1:])
        yield from zip(at[new].tolist(), period[new].tolist())


def _extend(values: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``at`` that keeps the period."""
    low, high, last = at, at, len(values) - period
    size = 64
    while high < last:
        end = min(high + size, last)
        other = np.flatnonzero(values[high:end] != values[high + period : end + period])
        if len(other):
            high += int(other[0])
            break
        high, size = end, 2 * size
    size = 64
    while low > 0:
        start = max(0, low - size)
        other = np.flatnonzero(values[start:low] != values[start + period : low + period])
        if len(other):
            low = start + int(other[-1]) + 1
            break
        low, size = start, 2 * size
    return low, high + period


def find_runs(values: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of all runs whose period is at most ``longest``."""
    found = []
    for period in range(1, min(DIRECT, longest) + 1):
        same = np.concatenate(([False], values[:-period] == values[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        long = length >= max(LEAST_WORDS, PERIODS * period)
        found.append(np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1))
    more = [(low, high - low, period) for at, period in proposals(values, longest) for low, high in [_extend(values, at, period)]]
    found.append(np.array([run for run in more if run[1] >= PERIODS * run[2]], dtype=np.int64).reshape(-1, 3))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's smallest period has the same extent.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _strongest(runs: np.ndarray) -> int:
    """Which run has the greatest exact ratio of length to period; the first of equal ones."""
    return max(range(len(runs)), key=lambda i: (Fraction(int(runs[i, 1]), int(runs[i, 2])), -i))


def _emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in slices(batch, "text", PRINTED):
            docs = len(words)
            # A value of its own follows each document.
            place = np.arange(len(words.hashes)) + words.doc_of_word()
            values = mix(np.arange(len(words.hashes) + docs, dtype=np.uint64) ^ np.uint64(0x5EED << 40))
            values[place] = words.hashes
            first = words.first[:-1] + np.arange(docs)
            runs = find_runs(values, int(words.counts.max()) // PERIODS)
            of_run = np.searchsorted(first, runs[:, 0], side="right") - 1
            dropped = np.zeros(len(values) + 1, dtype=np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(dropped)[place] == 0)
            bounds = np.searchsorted(kept, words.first)
            runs[:, 0] -= first[of_run]
            ends = np.searchsorted(of_run, np.arange(docs + 1))
            best = [_strongest(runs[a:b]) if b > a else None for a, b in zip(ends.tolist(), ends[1:].tolist())]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"]))
            texts = [join_words(words, kept[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.record_batch(
                [rows.column("doc_id"), lists.cast(RUN_TYPE), pa.array(best, pa.int32()), pa.array(texts, pa.binary())],
                names=["doc_id", "runs", "strongest", "kept"],
            )


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All periodic runs of each document, and its words without the repetitions.

    Returns, for each row, doc_id, ``runs`` (start, length and period in words, by
    start and period), ``strongest`` (index of the run with the most periods;
    null without a run) and ``kept`` (UTF-8): the words that no run repeats,
    joined by one space.  Words are runs of characters other than ASCII white
    space.  A null text has no words.  Each row is handled alone, so repeated
    rows and ids give repeated results, and null ids stay.  Other columns are not
    read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_emit_runs, f"doc_id long, runs {RUNS}, strongest int, kept binary")
