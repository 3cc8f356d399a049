"""Removal of passages that repeat across a corpus, by relative Lempel-Ziv parsing.

The reference is made of the first occurrence of each window, a window being
``window`` consecutive words.  So each window has exactly one place in it.  Every
document is parsed greedily against the reference: a factor starts at a window
that occurs earlier, and goes on as long as document and reference agree word for
word.  It ends where the next window is new or stands elsewhere in the reference;
there the next factor begins.  Windows across such a boundary are looked up like
all others, so no repeated window is missed, and each factor of ``window`` words or
more is a copy of the words at its source.

The reference is indexed in two steps, to keep the shuffles small:

1. Each document is sampled at anchors: short word runs chosen by their content
   alone, at least one in every window.  Windows without an anchor that also
   occurs elsewhere cannot repeat, and go no further.
2. The hashes of the remaining windows are joined with each window's first place.

Words are runs of characters other than ASCII white space, compared unchanged,
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import SavedTable
from touchline.llm.words import PRINTED, Words, join_words, run_hashes, slices

# Words in an anchor.  Longer anchors repeat by chance less often, shorter ones are fewer.
ANCHOR_WORDS = 8

FACTOR_FIELDS = ("start", "end", "source", "source_start")
FACTORS = f"array<struct<{', '.join(f'{name}: long' for name in FACTOR_FIELDS)}>>"
FACTOR_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in FACTOR_FIELDS]))


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and hashes of all windows, and each window's anchor.

    The anchor is the least hash of the short runs inside the window, so equal
    windows have equal anchors wherever they occur.
    """
    short = min(ANCHOR_WORDS, window)
    at, hashes = words.windows(window)
    least = run_hashes(words.hashes, short)
    span, done = window - short + 1, 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return at, hashes, least[at]


def _signed(values: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed 64-bit integers."""
    return values.view(np.int64)


def _emit_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in slices(batch, "text", PRINTED):
                at, _, anchors = _anchors(words, window)
                doc = words.doc_of_word()[at]
                # Windows in a row mostly share their anchor; one row for each anchor and document is enough.
                new = np.ones(len(at), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
                ids = rows.column("doc_id").take(pa.array(doc[new]))
                yield pa.record_batch({"anchor": pa.array(_signed(anchors[new])), "doc_id": ids})

    return run


def _emit_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in slices(batch, "text", PRINTED):
                at, hashes, anchors = _anchors(words, window)
                doc = words.doc_of_word()[at]
                shared = rows.column("anchors")
                for d in range(len(words)):
                    low, high = np.searchsorted(doc, [d, d + 1])
                    known = shared[d].values.to_numpy(zero_copy_only=False)
                    places = np.flatnonzero(np.isin(_signed(anchors[low:high]), known))
                    mine, first = np.unique(_signed(hashes[low:high])[places], return_index=True)
                    ids = pa.array(np.full(len(mine), rows.column("doc_id")[d].as_py()), pa.int64())
                    yield pa.record_batch({"window": pa.array(mine), "doc_id": ids, "place": pa.array(places[first], pa.int32())})

    return run


def _factor(hashes: np.ndarray, known: tuple[np.ndarray, np.ndarray, np.ndarray], doc_id: int | None) -> Iterator[tuple]:
    """Factors of one document: first and last window, source document and first window there.

    ``known`` has the ascending hashes of its windows that an earlier document
    holds, and the document and place where each of them is first.
    """
    repeated, documents, places = known
    here = np.arange(len(hashes))
    # Windows that start earlier in the same document.
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    place = first[which]
    own, source = place < here, np.zeros(len(hashes), dtype=np.int64)
    if len(repeated):
        near = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
        hit = repeated[near] == hashes
        source[hit], place[hit], own[hit] = documents[near[hit]], places[near[hit]], False
        starts = np.flatnonzero(hit | own)
    else:
        starts = np.flatnonzero(own)
    if not len(starts):
        return
    # Along a factor, document and source advance together.
    same = (np.diff(starts) == 1) & (np.diff(place[starts]) == 1) & (np.diff(source[starts]) == 0) & (own[starts][1:] == own[starts][:-1])
    edges = [0, *(np.flatnonzero(~same) + 1).tolist(), len(starts)]
    for a, b in zip(edges, edges[1:]):
        at = starts[a]
        yield int(at), int(starts[b - 1]), doc_id if own[at] else int(source[at]), int(place[at])


def _emit_factors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in slices(batch, "text", PRINTED):
                at, hashes = words.windows(window)
                bounds = np.searchsorted(at, words.first)
                ids, known = rows.column("doc_id").to_pylist(), rows.column("known")
                found, removed, texts = [], [], []
                for d in range(len(words)):
                    own = _signed(hashes[bounds[d] : bounds[d + 1]])
                    first = (np.zeros(0, dtype=np.int64),) * 3
                    if known[d].is_valid:
                        first = [pc.struct_field(known[d].values, k).to_numpy(zero_copy_only=False) for k in range(3)]
                        order = np.argsort(first[0])
                        first = tuple(column[order] for column in first)
                    factors = [dict(zip(FACTOR_FIELDS, (a, b + window, source, at))) for a, b, source, at in _factor(own, first, ids[d])]
                    keep = np.ones(words.counts[d], dtype=bool)
                    for factor in factors:
                        keep[factor["start"] : factor["end"]] = False
                    found.append(factors)
                    removed.append(int((~keep).sum()))
                    texts.append(join_words(words, np.flatnonzero(keep) + words.first[d]))
                yield pa.record_batch(
                    [rows.column("doc_id"), words.counts, removed, pa.array(found, FACTOR_TYPE), pa.array(texts, pa.binary())],
                    names=["doc_id", "n_words", "n_removed", "factors", "kept"],
                )

    return run


def factor_documents(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every repeated passage of ``docs`` and what is left without them.

    Returns, for each row, doc_id, n_words, n_removed, ``factors`` (word ranges that occur
    earlier, with the document and word where they are first) and ``kept`` (the other words,
    joined by one space, as UTF-8).  "Earlier" is a smaller ``doc_id``, or the
    same row further up.  A null text has no words.  Rows with equal ids do not
    count as sources of each other, and rows with a null id are only compared
    with themselves.  Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id IS NOT NULL")
    anchors = SavedTable(known.mapInArrow(_emit_anchors(window), "anchor long, doc_id long"), "anchors")
    # An anchor repeats if two documents have it; repeats inside one document need no lookup.
    ends = anchors.read().groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = anchors.read().join(ends.where("a < b").select("anchor"), "anchor")
    of_doc = SavedTable(shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    anchors.drop()

    windows = known.join(of_doc.read(), "doc_id").mapInArrow(_emit_windows(window), "window long, doc_id long, place int")
    windows = SavedTable(windows, "windows")
    of_doc.drop()
    firsts = windows.read().groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    later = windows.read().join(firsts.where("first.doc_id < last"), "window").where("first.doc_id < doc_id")
    repeated = SavedTable(later.groupBy("doc_id").agg(F.collect_list(F.struct("window", "first.doc_id", "first.place")).alias("known")), "repeated")
    windows.drop()
    joined = rows.join(repeated.read(), "doc_id", "left").select("doc_id", "text", "known")
    return joined.mapInArrow(_emit_factors(window), f"doc_id long, n_words long, n_removed long, factors {FACTORS}, kept binary")
