"""Positional inverted index of a training corpus, searched for test-set phrases.

The index is a Parquet table.  Each row is a segment: a few megabytes of
documents with the postings of all their words, that is, for each word the
ascending positions at which it occurs.  A phrase is looked up from its rarest
word: each posting of that word gives a candidate start, and the lists of the
other words, moved by their offsets in the phrase, are intersected with it.
Segments are independent, so building and searching need no shuffle, and a lost
executor costs the segments of one task.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  They are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import SavedTable
from touchline.llm.words import PLAIN, slices, split_words, text_bytes

# Characters of test items sent to the executors at a time.
BLOCK_CHARS = 20_000_000

SEGMENT = (
    "segment long, doc_ids array<long>, first_words array<long>, terms binary, counts binary, positions binary"
)
MATCH = "segment long, doc_no long, item_no long, start long, end long"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, words in slices(batch, "text", PLAIN, lower=True):
            order = np.argsort(words.hashes, kind="stable")
            terms, counts = np.unique(words.hashes, return_counts=True)
            yield pa.record_batch(
                {
                    "segment": pa.array([segment], pa.int64()),
                    "doc_ids": pa.array([rows.column("doc_id")], pa.list_(pa.int64())),
                    "first_words": pa.array([words.first], pa.list_(pa.int64())),
                    "terms": [terms.tobytes()],
                    "counts": [counts.astype(np.uint32).tobytes()],
                    "positions": [order.astype(np.uint32).tobytes()],
                }
            )
            segment += 1


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SavedTable:
    """Index every word of every row of ``docs``.

    A null or empty text is a document without words.  Rows with equal or null
    keys stay separate documents.  Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return SavedTable(rows.mapInArrow(_segments, SEGMENT), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row for each indexed document: segment, doc_no, doc_id, n_words."""
    sizes = F.expr("transform(doc_ids, (id, i) -> struct(id AS doc_id, first_words[i + 1] - first_words[i] AS n_words))")
    return index.select("segment", F.posexplode(sizes).alias("doc_no", "doc")).select(
        "segment", F.col("doc_no").cast("long").alias("doc_no"), "doc.*"
    )


def phrases(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the items: item number, number of words, and one row of word hashes each.

    An item of fewer words is one window; an item without words has none.
    """
    raw, bounds = text_bytes(pa.array(texts, pa.string()))
    words = split_words(raw, bounds, PLAIN, lower=True)
    short = words.counts < window
    item = np.repeat(np.arange(len(words)), np.where(short, words.counts > 0, words.counts - window + 1))
    size = np.minimum(words.counts, window)[item]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    at = (words.first[:-1][item] + place)[:, None] + np.arange(window)
    terms = np.append(words.hashes, np.uint64(0))[np.minimum(at, len(words.hashes))]
    return item, size, terms


def find(
    postings: tuple[np.ndarray, np.ndarray, np.ndarray], first: np.ndarray, size: np.ndarray, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases in one segment: phrase number, document number, first word.

    ``postings`` are the segment's distinct words (ascending), their counts and
    their positions.  With ``slop`` 0 the words must follow each other; else
    each may stand up to ``slop`` words from its place in the phrase, in the
    same document as the phrase's rarest word.
    """
    known, counts, positions = postings
    none = np.zeros(0, dtype=np.int64)
    if not len(known) or not len(terms):
        return none, none, none
    used = np.arange(terms.shape[1]) < size[:, None]
    term = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    phrase = np.flatnonzero(((known[term] == terms) | ~used).all(axis=1))
    # Terms of each phrase from the rarest on; unused places come last.
    count = np.where(used[phrase], counts[term[phrase]], np.iinfo(np.int64).max)
    rarest = np.argsort(count, axis=1, kind="stable")
    begins = np.cumsum(counts) - counts
    lead, shift = term[phrase, rarest[:, 0]], rarest[:, 0]
    n = counts[lead]
    which = np.repeat(np.arange(len(phrase)), n)
    at = positions[np.repeat(begins[lead] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    doc = np.searchsorted(first, at, side="right") - 1
    start = at - shift[which]
    if not slop:
        inside = (start >= first[doc]) & (start + size[phrase[which]] <= first[doc + 1])
        which, doc, start = which[inside], doc[inside], start[inside]
    # Postings as one ascending list of (term, position).
    keys = (np.repeat(np.arange(len(known)), counts) << 32) + positions
    for k in range(1, terms.shape[1]):
        place = rarest[which, k]
        low = np.maximum(start + place - slop, first[doc])
        high = np.minimum(start + place + slop, first[doc + 1] - 1)
        base = term[phrase[which], place] << 32
        found = keys[np.minimum(np.searchsorted(keys, base + low), len(keys) - 1)]
        keep = (found >= base + low) & (found <= base + high) | ~used[phrase[which], place]
        which, doc, start = which[keep], doc[keep], start[keep]
    return phrase[which], doc, np.maximum(start, first[doc])


def _runs(item: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Join overlapping occurrences of an item's phrases in a document."""
    current: list[int] = []
    for i in np.lexsort((end, start, item, doc)):
        if current and current[:2] == [doc[i], item[i]] and start[i] <= current[3]:
            current[3] = max(current[3], int(end[i]))
            continue
        if current:
            yield tuple(current)
        current = [int(doc[i]), int(item[i]), int(start[i]), int(end[i])]
    if current:
        yield tuple(current)


def search(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Passages of indexed documents that hold a window of an item's words.

    Returns segment, doc_no, the item's key, and the word range (``start``
    inclusive, ``end`` exclusive) of each run of overlapping matches.  A window
    is ``window`` consecutive words; an item of fewer words is one window.
    Items go to the executors in blocks of about ``BLOCK_CHARS`` characters, so
    any number of them can be searched.
    """
    spark = index.sparkSession
    items = items.select(F.col(key).alias("item_id"), F.col(text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(phrases([row.text for row in mine], window))

        def matches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            item, size, terms = shared.value
            for batch in batches:
                for row in batch.to_pylist():
                    postings = (
                        np.frombuffer(row["terms"], np.uint64),
                        np.frombuffer(row["counts"], np.uint32).astype(np.int64),
                        np.frombuffer(row["positions"], np.uint32).astype(np.int64),
                    )
                    first = np.array(row["first_words"])
                    phrase, doc, start = find(postings, first, size, terms, slop)
                    end = np.minimum(start + size[phrase], first[doc + 1])
                    runs = list(_runs(item[phrase], doc, start, end))
                    columns = [np.array(c, dtype=np.int64) for c in zip(*runs)] or [np.zeros(0, np.int64)] * 4
                    yield pa.record_batch(
                        [np.full(len(runs), row["segment"]), *columns], names=["segment", "doc_no", "item_no", "start", "end"]
                    )

        keys = spark.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(mine)], f"item_no long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        part = index.select("segment", "first_words", "terms", "counts", "positions").mapInArrow(matches, MATCH)
        part = part.join(keys, "item_no").select("segment", "doc_no", F.col("item_id").alias(key), "start", "end")
        found = part if found is None else found.unionByName(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is test-set text.

    Returns, for each row of ``docs``, doc_id, n_words, n_hit (words inside an
    occurrence of any item's window), item_ids (those items' ids as ascending
    strings) and contaminated.  Items with a null id count as hits but are not
    listed.  The index is saved first, so the result can be read repeatedly.
    """
    index = build_index(docs).read()
    hits = search(index, items, window=window).groupBy("segment", "doc_no").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        F.collect_list(F.sequence("start", F.col("end") - 1)).alias("runs"),
    )
    hits = hits.withColumn("n_hit", F.size(F.array_distinct(F.flatten("runs"))).cast("long")).drop("runs")
    return indexed_documents(index).join(hits, ["segment", "doc_no"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
