"""Exact Jaccard join of documents' word shingles, and the components of its links.

Two documents link if their sets of four-word shingles have a Jaccard similarity
of 0.85 or more.  The join is size-aware and treats heavy and light parts apart:

* Small sets list their subsets of each size that a link needs.  Sets that share
  such a subset are linked, so the smallest set of a group stands for it and
  nothing is compared.
* Large sets meet in inverted lists.  Each set enters the lists of its rarest
  shingles only, as many as a link must hit at least once (prefix filter).
* The boundary between small and large is where listing subsets would cost more
  than the lists that sets of that size would scan.

In a short inverted list all sets are compared, by marks of a few bytes first: bits
in which two marks differ are elements that only one set has, so marks that differ
too much rule a link out.  In a long list, every set is
compared with one pivot only.  If ``x`` isn't linked to the pivot ``p``, and ``y`` is
no smaller than ``p``, then a link between ``x`` and ``y`` needs a shingle that ``p`` lacks:
without one, ``x`` has no more in common with ``y`` than with ``p``.  So the sets that
met ``p`` go on to new lists of shingles outside ``p``, which are short where texts are
copies of one source with changes of their own.  Pairs with a set smaller than ``p``
are compared if what they share with ``p`` could be enough.  No link is lost, and a
group of thousands of near copies costs a few comparisons a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.near_copies import components, shingles
from touchline.llm.store import save, temporary
from touchline.llm.words import PRINTED, Words, mix, slices

SHINGLE = 4
# Two sets link if 100 * common >= PERCENT * union.
PERCENT = 85

# Sets compared with each other in one list; a longer list has a pivot.  Comparing
# marks costs far less than the new lists that follow a pivot, some thirty
# elements a set, so that is where the two ways cost about the same.
SHORT = 64
# 64-bit numbers in a mark.  Each bit is the parity of the elements that fall on it.
MARK = 4
MARKS = [f"mark{i}" for i in range(MARK)]
# Lists inside lists inside lists; what is left after so many pivots is compared whole.
LEVELS = 5
# Many pairs are compared in up to so many parts, one after the other, since the sets
# of all pairs at once would fill several times the disk that the texts take.
PARTS, PART_PAIRS = 4, 5000
# Largest set that may list its subsets.
MOST_SMALL = 20

# Counters of how often shingles occur, shared by shingles with equal leading
# bits.  They only decide which shingles count as rare, not what is found.
COUNTER_BITS, COUNTER_PARTS = 20, 16


def least_common(size: int, other: int) -> int:
    """Common elements that a link between sets of these sizes needs."""
    return -(-PERCENT * (size + other) // (100 + PERCENT))


def subset_sizes(size: int) -> list[int]:
    """Sizes of the common part that a set may need with any partner."""
    partners = range(-(-PERCENT * size // 100), 100 * size // PERCENT + 1)
    return sorted({least_common(size, other) for other in partners})


def _linked(common: Column, one: Column, other: Column) -> Column:
    return (100 + PERCENT) * common >= PERCENT * (one + other)


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all documents, document by document, and where each document's begin."""
    doc, hashes, _ = shingles(words, SHINGLE)
    order = np.argsort(doc, kind="stable")
    return doc[order], hashes[order], np.searchsorted(doc[order], np.arange(len(words) + 1))


def _digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever the order of its elements."""
    return np.diff(np.append(np.uint64(0), np.cumsum(mix(hashes)))[first])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of each document's set, and at the end the counters of all shingles."""
    names = ["doc_id", "n", "digest", "part", "counts"]
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for rows, words in slices(batch, "text", PRINTED, lower=True):
            _, hashes, first = _sets(words)
            counts += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
            none = [pa.nulls(len(words), kind) for kind in (pa.int32(), pa.binary())]
            columns = [rows.column("doc_id"), np.diff(first), _digests(hashes, first).view(np.int64), *none]
            yield pa.record_batch(columns, names=names)
    parts = [part.tobytes() for part in np.split(counts, COUNTER_PARTS)]
    empty = pa.nulls(COUNTER_PARTS, pa.int64())
    yield pa.record_batch([empty, empty, empty, pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
    yield pa.record_batch([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["part", "counts"])


def _commonness(summaries: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, on a scale of 65,536 steps."""
    parts = summaries.where("part IS NOT NULL").select("part", "counts").repartition(COUNTER_PARTS, "part")
    total = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), dtype=np.int64)
    for row in parts.mapInArrow(_add_counts, "part int, counts binary").collect():
        total[row["part"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(np.log2(total.ravel() + 1) * 1000, 65535).astype(np.uint16)


def _rarest(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which elements are the rarest of their owner: as many as a link must hit at least once."""
    rank = common[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    order = np.lexsort((hashes, rank, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    return order[place < (sizes - -(-PERCENT * sizes // 100) + 1)[owner[order]]]


def _postings(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in slices(batch, "text", PRINTED, lower=True):
                doc, hashes, first = _sets(words)
                sizes, digests = np.diff(first), _digests(hashes, first).view(np.int64)
                kept = _rarest(hashes, doc, sizes, common)
                of = doc[kept]
                columns = [hashes[kept].view(np.int64), rows.column("doc_id").take(pa.array(of)), sizes[of], digests[of]]
                yield pa.record_batch(columns, names=["element", "doc_id", "n", "digest"])

    return run


def _emit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in slices(batch, "text", PRINTED, lower=True):
            _, hashes, first = _sets(words)
            same = _digests(hashes, first).view(np.int64) == rows.column("digest").to_numpy()
            lists = pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))
            bit = np.repeat(np.arange(len(words)), np.diff(first)) * 64 * MARK + (hashes % np.uint64(64 * MARK)).astype(np.int64)
            odd = np.bincount(bit, minlength=len(words) * 64 * MARK).reshape(len(words), -1) % 2
            marks = np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)
            columns = [rows.column("node"), np.diff(first), lists, *(pa.array(np.ascontiguousarray(m)) for m in marks.T)]
            yield pa.record_batch(columns, names=["node", "n", "elements", *MARKS]).filter(pa.array(same))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column and the row of each."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), lengths)


def _compare(common: np.ndarray):
    """Number of common elements of each two sets, and the rarest elements of the first outside the second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, row), (right, other) = (_flat(batch.column(c)) for c in ("left", "right"))
            shared = np.isin(mix(left ^ mix(row.astype(np.uint64))), mix(right ^ mix(other.astype(np.uint64))))
            found = np.bincount(row[shared], minlength=batch.num_rows)
            sizes = batch.column("n_a").to_numpy()
            left, row = left[~shared], row[~shared]
            kept = _rarest(left, row, sizes, common)
            ends = np.searchsorted(row[kept], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), left[kept].view(np.int64))
            yield pa.record_batch([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), found, lists], names=["a", "b", "n_a", "n_b", "common", "outside"])

    return run


def _compared_part(pairs: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    with temporary(pairs.sparkSession):
        # Few of all sets are in a pair, and few are a pivot.  Saved by themselves, Spark
        # sees their size and can spare shuffles.
        mine, others = (
            save(sets.select("node", "n", "elements").join(pairs.select(F.col(c).alias("node")).distinct(), "node", "left_semi"), f"join-sets-{c}")
            for c in ("a", "b")
        )
        both = pairs.join(mine.toDF("a", "n_a", "left"), "a").join(others.toDF("b", "n_b", "right"), "b")
        found = both.select("a", "b", "n_a", "n_b", "left", "right").mapInArrow(
            _compare(common), "a long, b long, n_a long, n_b long, common long, outside array<long>"
        )
        return save(found, "join-compared", keep=True)


def _compared(pairs: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """Pairs (a, b) with the sizes of their sets, their common elements and what ``a`` has outside ``b``."""
    pairs = save(pairs.select("a", "b").distinct(), "join-pairs")
    parts = min(PARTS, 1 + pairs.count() // PART_PAIRS)
    part = F.pmod(F.xxhash64("a"), F.lit(parts))
    found = reduce(DataFrame.union, [_compared_part(pairs.where(part == i), sets, common) for i in range(parts)])
    return found.withColumn("linked", _linked(F.col("common"), F.col("n_a"), F.col("n_b")))


def _emit_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, int, int, int]] = []
        for node, n, elements in zip(*(batch.column(c).to_pylist() for c in ("node", "n", "elements"))):
            hashes = mix(np.array(elements, dtype=np.int64).view(np.uint64)).tolist()
            total = sum(hashes)
            for size in subset_sizes(n):
                out += [(size, (total - sum(gone)) % (1 << 64) - (1 << 63), node, n) for gone in combinations(hashes, n - size)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4, names=["size", "subset", "node", "n"])


def small_links(sets: DataFrame) -> DataFrame:
    """Links that connect small sets: each to the smallest set that shares a large enough subset."""
    subsets = sets.mapInArrow(_emit_subsets, "size long, subset long, node long, n long")
    least = subsets.groupBy("size", "subset").agg(F.min(F.struct("n", "node")).alias("least"), F.count("*").alias("sets")).where("sets > 1")
    met = subsets.join(least, ["size", "subset"]).where(_linked(F.col("size"), F.col("n"), F.col("least.n")))
    return met.select(F.col("node").alias("a"), F.col("least.node").alias("b")).where("a <> b").distinct()


def choose_boundary(members: DataFrame) -> int:
    """The size up to which listing subsets costs less than scanning lists.

    ``members`` has a row for each set and list, with the set's size ``n`` and the
    list's ``length``.
    """
    scanned = members.where(F.col("n") <= MOST_SMALL).groupBy("n").agg(F.sum("length").alias("scanned"), F.count_distinct("node").alias("sets"))
    best, saved, gain = 0, 0, 0
    for row in sorted(scanned.collect()):
        gain += row["scanned"] - row["sets"] * sum(math.comb(row["n"], size) for size in subset_sizes(row["n"]))
        if gain > saved:
            best, saved = row["n"], gain
    return best


def _with_length(lists: DataFrame, keep: bool = False) -> DataFrame:
    """Members of all lists that can hold a new link, with the number of members."""
    of_list = lists.groupBy("pivot", "element").agg(F.count("*").alias("length"), F.max("open").alias("some_open")).where("length > 1 AND some_open")
    return save(lists.join(of_list.drop("some_open"), ["pivot", "element"]), "join-lists", keep)


def _close_sizes(one: Column, other: Column) -> Column:
    return 100 * F.least(one, other) >= PERCENT * F.greatest(one, other)


def _close_marks(x: str, y: str, sizes: Column) -> Column:
    """Whether the marks of ``x`` and ``y`` allow a link of sets with these sizes together."""
    different = F.lit(0)
    for mark in MARKS:
        different = different + F.bit_count(F.col(f"{x}.{mark}").bitwiseXOR(F.col(f"{y}.{mark}")))
    return (100 + PERCENT) * different <= (100 - PERCENT) * sizes


def _all_pairs(members: DataFrame, marks: DataFrame, boundary: int) -> DataFrame:
    """Pairs (a, b) of each list that may link: not both small, nor both linked to the pivot already."""
    members = save(members.join(marks, "node"), "join-marked")
    x, y = members.alias("x"), members.alias("y")
    may = (F.col("x.open") | F.col("y.open")) & (F.greatest("x.n", "y.n") > boundary) & _close_sizes(F.col("x.n"), F.col("y.n"))
    may = may & _close_marks("x", "y", F.col("x.n") + F.col("y.n"))
    same = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.element") == F.col("y.element")) & (F.col("x.node") < F.col("y.node"))
    return x.join(y, same & may).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each member of a list with the list's pivot: the set that has the most company over all lists."""
    company = members.groupBy("node").agg(F.sum("length").alias("company"))
    top = members.join(company, "node").groupBy("pivot", "element").agg(F.max(F.struct("company", (-F.col("node")).alias("node"))).alias("top"))
    return members.join(top, ["pivot", "element"]).select(F.col("node").alias("a"), (-F.col("top.node")).alias("b")).where("a <> b")


def _inside_pivot(met: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs that may link through elements of their pivot alone.

    That takes enough elements in common with the pivot on both sides, so one
    set of the pair is smaller than the pivot.  ``reach`` is the largest partner
    that a set's common part allows.
    """
    reach = F.floor((100 + PERCENT) * F.col("common") / PERCENT).cast("long") - F.col("n_a")
    rows = met.select("a", "b", "n_a", "n_b", "linked", reach.alias("reach")).where(100 * F.col("reach") >= PERCENT * F.col("n_a"))
    rows = rows.join(marks.withColumnRenamed("node", "a"), "a")
    x, y = rows.where("NOT linked").alias("x"), rows.where("n_a < n_b").alias("y")
    fits = (F.col("y.n_a") <= F.col("x.reach")) & (F.col("x.n_a") <= F.col("y.reach")) & _close_sizes(F.col("x.n_a"), F.col("y.n_a"))
    fits = fits & _close_marks("x", "y", F.col("x.n_a") + F.col("y.n_a"))
    pairs = x.join(y, (F.col("x.b") == F.col("y.b")) & fits & (F.col("x.a") != F.col("y.a")))
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b"))


def large_links(members: DataFrame, sets: DataFrame, boundary: int, common: np.ndarray) -> DataFrame:
    """Links that connect sets above the boundary with each other and with smaller ones."""
    # Smaller sets can't link with a set above the boundary.
    members = members.where(100 * F.col("n") >= PERCENT * (boundary + 1))
    marks, links = sets.select("node", *MARKS), None
    for level in range(LEVELS):
        short = members if level == LEVELS - 1 else members.where(F.col("length") <= SHORT)
        met = _compared(_pivot_pairs(members.where(F.col("length") > SHORT)), sets, common) if level < LEVELS - 1 else None
        pairs = _all_pairs(short, marks, boundary)
        if met is not None:
            pairs = pairs.union(_inside_pivot(met, marks))
        found = _compared(pairs, sets, common).where("linked").select("a", "b")
        links = found if links is None else links.union(found)
        if met is None:
            break
        links = links.union(met.where("linked").select("a", "b"))
        lists = met.select(F.col("b").alias("pivot"), F.explode("outside").alias("element"), F.col("a").alias("node"), F.col("n_a").alias("n"), (~F.col("linked")).alias("open"))
        members = _with_length(lists)
        if members.isEmpty():
            break
    return links


def _lists(known: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The inverted lists of rare shingles that several sets share.

    Documents with equal sets are one node, named by the least of them.
    """
    postings = known.mapInArrow(_postings(rarity), "element long, doc_id long, n long, digest long")
    nodes = postings.groupBy("element", "digest").agg(F.min("doc_id").alias("node"), F.min("n").alias("n"))
    with temporary(known.sparkSession):
        nodes = save(nodes.select("element", "node", "n"), "join-postings")
        return _with_length(nodes.select(F.lit(0).cast("long").alias("pivot"), "element", "node", "n", F.lit(True).alias("open")), keep=True)


def _components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row."""
    spark = docs.sparkSession
    with temporary(spark):
        summaries = save(docs.mapInArrow(_summarise, "doc_id long, n long, digest long, part int, counts binary"), "join-summaries")
        rarity = _commonness(summaries)
        rows = save(summaries.where("part IS NULL").select("doc_id", "n", "digest"), "join-sizes", keep=True)
    known = docs.where("doc_id IS NOT NULL")
    firsts = save(rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest", "n").agg(F.min("doc_id").alias("node")), "join-nodes")
    with temporary(spark):
        members = _lists(known, rarity)
        # Saved, so that Spark knows their size and shuffles texts only if these ids are too many to broadcast.
        wanted = save(members.select("node").distinct().join(firsts, "node").select("node", "digest"), "join-wanted")
        texts = known.join(wanted, known["doc_id"] == wanted["node"]).select("node", "digest", "text")
        sets = save(texts.mapInArrow(_emit_sets, f"node long, n long, elements array<long>, {', '.join(f'{m} long' for m in MARKS)}"), "join-sets")
        boundary = choose_boundary(members)
        links = small_links(sets.where(F.col("n") <= boundary)).union(large_links(members, sets, boundary, rarity))
        links = save(links, "join-links", keep=True)

    placed = save(rows.join(firsts, ["digest", "n"], "left").withColumn("node", F.coalesce("node", "doc_id")), "join-placed")
    again = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.collect_set("node").alias("nodes")).where("a < b")
    root = components(links.union(again.select("a", F.explode("nodes").alias("b")))).toDF("node", "root")
    return placed.join(root, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node")).alias("component_id")
    )


def linked_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each document's shingle set, and the least doc_id that its links lead to.

    Returns, for each row, doc_id, n_shingles and component_id.  Words are runs
    of characters other than ASCII white space, with A-Z lower-cased; a document
    of fewer than four words has all of them as its one shingle.  A null text, or
    one without words, has an empty set and is its own component.  Rows with a
    null doc_id have a null component.  Rows that share a doc_id are one
    document that each of their texts links.  Other columns are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with temporary(docs.sparkSession):
        return save(_components(docs), "linked-components", keep=True)
