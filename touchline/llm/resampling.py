"""Importance resampling: draw the documents that look most like a target text.

Words and word pairs are hashed into buckets.  A bucket's gain says how much
more frequent it is in the target than in the corpus, and a document's weight is
the mean gain of its features.  Weights with Gumbel noise added rank the
documents, so the highest scores are a draw without replacement in proportion to
the exponential of the weights, and the same seed gives the same draw.

Features of a batch are counted at once: its texts are joined with separators,
one pass of a regular expression finds all words, and a search of each word's
offset among the documents' offsets tells which word pairs lie across a boundary.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.store import save
from touchline.llm.words import text_bytes

BUCKETS = 10_000
# Weights and scores are whole thousandths.
SCALE = 1000

# ASCII letters and digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
SEPARATOR = b"\n"

# Bytes of text searched at a time; a longer text is searched whole.
BATCH_BYTES = 4 << 20


@cache
def _shift_tables(length: int) -> np.ndarray:
    """Four tables that carry a CRC-32 past ``length`` more bytes, a byte of the CRC each."""
    zeros = bytes(length)
    base = zlib.crc32(zeros)
    return np.array([[zlib.crc32(zeros, value << (8 * k)) ^ base for value in range(256)] for k in range(4)], dtype=np.uint32)


def _join_crcs(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each two joined strings, from their own and the right one's length.

    A CRC is linear: that of the whole is the right one's, plus the left one's
    carried past the right string.
    """
    out = right.copy()
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:])):
        tables, crc = _shift_tables(size), left[rows]
        for k in range(4):
            out[rows] ^= tables[k][(crc >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def features(raw: np.ndarray, bounds: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and bucket of every word and word pair, and the number of words of each document.

    Document ``d`` has the bytes ``raw[bounds[d]:bounds[d + 1]]``.
    """
    data = raw.tobytes()
    joined = SEPARATOR.join(data[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())).lower()
    offsets = bounds + np.arange(len(bounds)) * len(SEPARATOR)
    found = list(WORD.finditer(joined))
    doc = np.searchsorted(offsets, np.fromiter(map(re.Match.start, found), np.int64, len(found)), side="right") - 1
    words = pa.array(map(re.Match.group, found), pa.binary()).dictionary_encode()
    which, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
    crcs = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
    spaced = np.fromiter((zlib.crc32(b" ", crc) for crc in crcs.tolist()), np.uint32, len(distinct))
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    pair = np.flatnonzero(doc[1:] == doc[:-1])
    left, right = which[pair], which[pair + 1]
    pairs = _join_crcs(spaced[left], crcs[right], lengths[right])
    hashes = np.concatenate([crcs[which], pairs])
    return np.concatenate([doc, doc[pair]]), (hashes % np.uint32(buckets)).astype(np.int64), np.bincount(doc, minlength=len(bounds) - 1)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of a batch with about BATCH_BYTES of text each."""
    raw, bounds = text_bytes(batch.column("text"))
    row = 0
    while row < batch.num_rows:
        end = min(batch.num_rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + BATCH_BYTES, side="right")) - 1))
        part = bounds[row : end + 1]
        yield batch.slice(row, end - row), raw[part[0] : part[-1]], part - part[0]
        row = end


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, text: str = "text") -> list[int]:
    """How many features of all documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, raw, bounds in _parts(batch):
                total += np.bincount(features(raw, bounds, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some]], names=["bucket", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * buckets
    for row in found.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Gain of each bucket: the logarithm of its share of the target over its share of the corpus, smoothed by one."""
    of_corpus, of_target, buckets = sum(corpus), sum(target), len(corpus)
    ratios = [(t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets)) for s, t in zip(corpus, target)]
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features, rounded down (none: 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in _parts(batch):
                doc, bucket, words = features(raw, bounds, len(gains))
                order = np.argsort(doc, kind="stable")
                total = np.append(0, np.cumsum(gains[bucket[order]]))
                edges = np.searchsorted(doc[order], np.arange(len(bounds)))
                count = np.diff(edges)
                weight = np.diff(total[edges]) // np.maximum(count, 1)
                yield pa.record_batch([rows.column("doc_id"), words, count, weight], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, key: str = "doc_id") -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def with_ranks(scored: DataFrame, eligible: Column, share: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... for the ``share`` percent of eligible rows with the highest scores.

    Equal scores go by doc_id; all other rows have a null rank.  Scores are whole
    numbers from a range that noise and gains bound, so rows are counted for each
    score first.  A row's rank is the number of rows with a higher score plus its
    place among those with its own, and no task has to sort them all.
    """
    sizes = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    falling = Window.orderBy(F.desc("score"))
    higher = F.sum("n").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    limits = sizes.select("score", F.coalesce(higher, F.lit(0)).alias("higher"), F.floor(total * share / 100).alias("drawn"))
    joined = scored.join(F.broadcast(limits), "score", "left")
    near = F.coalesce(eligible & (F.col("higher") < F.col("drawn")), F.lit(False))
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = joined.where(near).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = joined.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).drop("higher", "drawn")


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``share`` percent of the documents, by their likeness to the ``target`` texts.

    ``docs`` has doc_id and text, ``target`` has text.  Returns, for each row of
    ``docs``, doc_id, n_words, n_features, weight, score and rank (null if not
    drawn).  Only documents with ``least_words`` words or more can be drawn; equal
    scores go by the smaller doc_id.  A null text has no words and a weight of 0.
    Rows with a null doc_id share one noise value, and repeated rows are drawn
    each for itself.  Words are runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z lower-cased.  Other columns are not read.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    scored = save(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "resampling-scores")
    return with_ranks(scored, F.col("n_words") >= least_words, share).select(*scored.columns, "rank")
