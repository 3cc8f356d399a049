"""Document quality by a factorisation machine.

A document's features are its hashed words, binned statistics of its structure
(symbols, capitals, repetition, line lengths) and of its size.  The score adds a
weight for each feature and an interaction for each pair of features: the dot
product of two short vectors.  All pairs together need only linear time, as half
of the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import labelled_sample
from touchline.llm.words import PLAIN, Words, slices
from touchline.session import ship_package

# Buckets of hashed words, and length of a feature's vector.
WORD_BUCKETS = 1 << 14
RANK = 6
# Training documents of each label.
PER_LABEL = 4000

#: Bounds between the bins of a share, and of a count's logarithm (base 2).
SHARES = np.array([0.001, 0.003, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])
LOGS = np.arange(1.0, 14.0)
BINS = len(SHARES) + 1

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "marks": np.isin(_BYTES, list(b".,;:!?\"'()-")),
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>@\\^_`{}~=+/[]")),
    "stops": np.isin(_BYTES, list(b"!?")),
    "other": _BYTES >= 128,
}


def _statistics(words: Words, bounds: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Bin numbers, a row for each document and a column for each statistic."""
    size, n = np.diff(bounds), words.counts

    def per_doc(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[ends])

    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    lines = per_doc(words.raw == 10, bounds) + 1
    shares = [per_doc(flags[words.raw], bounds) / np.maximum(size, 1) for flags in _CLASSES.values()]
    shares += [distinct / np.maximum(n, 1), per_doc(again, words.first) / np.maximum(n, 1)]
    logs = [np.log2(1 + n), np.log2(1 + lines), np.log2(1 + n / lines), np.log2(1 + size / np.maximum(n, 1))]
    # How many words are new depends on the length, so compare with what is usual for it.
    logs.append(2 * np.log2(1 + distinct**2 / np.maximum(n, 1)))
    return np.stack([np.digitize(x, SHARES) for x in shares] + [np.digitize(x, LOGS) for x in logs], axis=1)


N_STATISTICS = len(_CLASSES) + 7
N_FEATURES = WORD_BUCKETS + N_STATISTICS * BINS


def features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of the documents of a batch, some at a time.

    Yields first features of the documents (and the end), feature numbers and
    values.  Word counts are scaled to length 1 for each document.
    """
    for rows, words in slices(batch, "text", PLAIN, lower=True):
        lengths = rows.column("text").cast(pa.large_binary()).fill_null(b"")
        sizes = np.array([len(x.as_buffer()) for x in lengths], dtype=np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        doc = words.doc_of_word().astype(np.int64)
        keys, counts = np.unique(doc * WORD_BUCKETS + (words.hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
        doc, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
        distinct = np.bincount(doc, minlength=len(words))
        norm = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, minlength=len(words)))
        binned = _statistics(words, bounds, distinct) + np.arange(N_STATISTICS) * BINS + WORD_BUCKETS
        of = np.concatenate([doc, np.repeat(np.arange(len(words)), N_STATISTICS)])
        order = np.argsort(of, kind="stable")
        numbers = np.concatenate([bucket, binned.ravel()])[order]
        values = np.concatenate([counts / norm[doc], np.ones(binned.size)])[order]
        yield np.append(0, np.cumsum(distinct + N_STATISTICS)), numbers, values.astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, first: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's score before the logistic function, and its summed vectors."""
        parts = self.vectors[numbers] * values[:, None]
        total = np.add.reduceat(parts, first[:-1])
        squares = np.add.reduceat((parts**2).sum(axis=1), first[:-1])
        linear = np.add.reduceat(self.weights[numbers] * values, first[:-1])
        return self.bias + linear + ((total**2).sum(axis=1) - squares) / 2, total

    def score(self, first: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(first, numbers, values)[0].astype(float), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Train on documents' (feature numbers, values) by stochastic steps of adaptive size.

    Without documents, the machine scores every text 0.5.
    """
    if not rows:
        return FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), np.zeros((N_FEATURES, RANK), np.float32))
    random = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), random.normal(0, 0.02, (N_FEATURES, RANK)).astype(np.float32))
    seen_w, seen_v = np.full(N_FEATURES, 1e-6), np.full((N_FEATURES, RANK), 1e-6)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // 64)):
            numbers, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in chosen])
            raw, total = machine.sums(np.append(0, np.cumsum(sizes)), numbers, values)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            doc = np.repeat(np.arange(len(chosen)), sizes)
            used, place = np.unique(numbers, return_inverse=True)
            slope = (error[doc] * values) / len(chosen)
            step_w = np.bincount(place, slope) + 1e-5 * machine.weights[used]
            pull = slope[:, None] * (total[doc] - machine.vectors[numbers] * values[:, None])
            step_v = np.stack([np.bincount(place, pull[:, k]) for k in range(RANK)], axis=1) + 1e-5 * machine.vectors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            machine.weights[used] -= 0.1 * step_w / np.sqrt(seen_w[used])
            machine.vectors[used] -= 0.03 * step_v / np.sqrt(seen_v[used])
            machine.bias -= 0.1 * float(error.mean())
    return machine


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> FactorisationMachine:
    """Learn from about ``per_label`` documents of each label (0 bad, 1 good).

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  Only features,
    not texts, come to the driver.  Without labelled documents every score is
    0.5.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for first, numbers, values in features(batch):
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, t)) for x, t in ((numbers, pa.int32()), (values, pa.float32()))]
                yield pa.record_batch([batch.column("label").slice(at, len(first) - 1), *lists], names=["label", "numbers", "values"])
                at += len(first) - 1

    sample = labelled_sample(docs, labels.withColumn("label", F.col("label").cast("int")), per_label)
    found = sample.mapInArrow(run, "label int, numbers array<int>, values array<float>").toArrow()
    rows = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(found["numbers"], found["values"])]
    return fit(rows, found["label"].to_numpy().astype(np.float32))


def quality_score(text: Column, machine: FactorisationMachine) -> Column:
    """Probability that a text is good, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [machine.score(*part) for part in features(pa.record_batch({"text": column}))]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]))

    return score(text)
