"""Near copies of documents by weighted similarity of their word shingles.

Two documents are near copies if the multisets of their runs of five words have
a weighted Jaccard similarity of 0.8 or more.  Classes are what such links
connect.

1. Documents with the same words in the same order form one class at once, and
   the first stands for all of them.
2. BagMinHash signatures are cut into bands, and documents that agree in a band
   are candidates.
3. In each band's groups every document is compared with one pivot, the one that
   has the most company over all bands: the text that the others were copied
   from, as a rule.  So a group of any size costs one comparison a member.
4. Where a group still has several classes, up to ``PIVOTS`` documents outside the
   largest one are compared with all documents of other classes, unless their
   signatures rule a link out.  Groups in which that joined classes get further
   pivots, until none does.
5. Then all documents of a group that are still in different classes are compared,
   so no link within a group is missed.  Few are left by then, as a rule.  Large
   groups are dealt over many tasks in blocks.

Most pairs of steps 4 and 5 cost a look at their sketches only.  A sketch holds marks:
bits that each tell whether an odd number of the document's shingles falls on them.
Where two marks differ, a shingle is in one document only, so marks that differ too
much rule a link out for certain.  Copies of one source with changes of their own, which
lie just below the threshold to each other, are told apart by that, and whole texts are
compared for about as many pairs as there are links.

Each comparison is exact, on the whole texts.  Links and classes stay in Spark
tables.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from touchline.llm.store import save, temporary
from touchline.llm.words import PLAIN, Words, mix, run_hashes, slices

# Words in a shingle.
SHINGLE = 5
# Values of a signature.  The first BANDS * ROWS of them form bands, and two
# documents meet if all values of a band agree.
VALUES = 512
BANDS = 32
ROWS = 8

SIMILARITY = 0.8

# Documents that each group compares with all others in a round.
PIVOTS = 8
# Documents of a group that one task compares with others, about.
BLOCK = 2000

_STEP = np.uint64(0x9E3779B97F4A7C15)

# A sketch has four bits of each value, sixteen values to a number, then the
# numbers of the marks, and then the document's number of shingles.
_PACKED = VALUES // 16
_MARKS = 16
_SKETCH = _PACKED + _MARKS + 1
# Two similar documents differ in a fifth of the values, with a standard
# deviation of 1.8 %; four of them are allowed.
_MOST_DIFFERENT = int((1 - SIMILARITY + 0.07) * VALUES)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of each distinct shingle.

    A document of fewer words than a shingle is one shingle.
    """
    at, hashes = words.windows(size)
    doc = words.doc_of_word()[at]
    for short in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = words.hashes[words.first[short] : words.first[short + 1]]
        doc, hashes = np.append(doc, short), np.append(hashes, run_hashes(own, len(own)))
    # The same shingle in two documents gets two keys, so one sort serves all documents.
    keys = mix(hashes ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    _, index, counts = np.unique(keys, return_index=True, return_counts=True)
    return doc[index], hashes[index], counts


def marks(found: tuple[np.ndarray, np.ndarray, np.ndarray], documents: int) -> np.ndarray:
    """Bits of each document, packed into ``_MARKS`` numbers, that an odd number of its shingles falls on.

    Each occurrence of a shingle is an element of its own, so two documents' multisets
    differ in at least as many elements as their marks differ in bits.
    """
    doc, hashes, counts = found
    which = np.repeat(np.arange(len(doc)), counts)
    occurrence = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = 64 * _MARKS
    place = mix(hashes[which] + occurrence.astype(np.uint64) * _STEP) % np.uint64(bits)
    odd = np.bincount(doc[which] * bits + place.astype(np.int64), minlength=documents * bits).reshape(documents, bits) % 2
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)


def signatures(words: Words, size: int = VALUES, found: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A row of ``size`` values for each document, by BagMinHash.

    ``found`` are the documents' shingles, if they are known already.

    A shingle that occurs ``n`` times is the range 0 to ``n`` on a scale of
    weights.  Random points fall on that range at random times, from a source
    that depends on the shingle alone, and each goes to a random place of the
    signature, which keeps its earliest time.  So two documents agree at a place
    with a probability equal to their weighted Jaccard similarity.  The range is
    covered by blocks of doubling width, each with a point process of its own,
    and a process ends once it is later than all places of its document.
    """
    doc, hashes, counts = shingles(words) if found is None else found
    blocks = np.ceil(np.log2(counts)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(doc)), blocks)
    block = np.arange(len(which)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    width = np.maximum(low, 1.0)
    doc, count, seed = doc[which], counts[which], mix(hashes[which] + block.astype(np.uint64) * _STEP)
    out, latest = np.full(len(words) * size, np.inf), np.full(len(words), np.inf)
    time, drawn, points = np.zeros(len(doc)), 0, 1
    while len(doc):
        drawn_now = (np.arange(drawn, drawn + points, dtype=np.uint64) + np.uint64(1)) * _STEP
        first = mix(seed[:, None] + drawn_now)
        second = mix(first ^ _STEP)
        waits = -np.log(((first >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (width[:, None] * size)
        times = time[:, None] + np.cumsum(waits, axis=1)
        weight = low[:, None] + width[:, None] * ((second >> np.uint64(16)).astype(float) / (1 << 48))
        place = doc[:, None] * size + (second & np.uint64(0xFFFF)).astype(np.int64) % size
        inside = weight < count[:, None]
        np.minimum.at(out, place[inside], times[inside])
        open_docs = np.unique(doc)
        latest[open_docs] = out.reshape(-1, size)[open_docs].max(axis=1)
        time, drawn = times[:, -1], drawn + points
        go = time < latest[doc]
        doc, low, width, count, seed, time = doc[go], low[go], width[go], count[go], seed[go], time[go]
        points = min(2 * points, 32)
    return out.reshape(-1, size)


def _order_hashes(words: Words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each document's words in their order, or of its text if it has no word."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    found = []
    for salt in (1, 7919):
        weights = mix(place.astype(np.uint64) + np.uint64(salt)) | np.uint64(1)
        total = np.append(np.uint64(0), np.cumsum(mix(words.hashes + np.uint64(salt)) * weights))
        found.append(mix(np.diff(total[words.first]) + words.counts.astype(np.uint64)))
    for d in np.flatnonzero(words.counts == 0):
        text = (texts[d].as_py() or "").encode()
        found[0][d], found[1][d] = zlib.crc32(text), len(text)
    return found[0], found[1]


def _signed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in slices(batch, "text", PLAIN, lower=True):
            one, two = _order_hashes(words, rows.column("text"))
            found = shingles(words)
            values = mix(signatures(words, found=found).view(np.uint64))
            bands = np.full((len(words), BANDS), 0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands * _STEP + values[:, row : BANDS * ROWS : ROWS])
            nibbles = (values & np.uint64(15)).reshape(len(words), _PACKED, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
            total = np.bincount(found[0], found[2], minlength=len(words)).astype(np.uint64)
            sketch = np.hstack([np.bitwise_or.reduce(nibbles, axis=2), marks(found, len(words)), total[:, None]])
            # A document without words has no shingle that another could share.
            some = words.counts > 0
            lists = [
                pa.ListArray.from_arrays(np.append(0, np.cumsum(some * x.shape[1])).astype(np.int32), pa.array(x[some].ravel().view(np.int64)))
                for x in (bands, sketch)
            ]
            yield pa.record_batch(
                [rows.column("doc_id"), one.view(np.int64), two.view(np.int64), *lists], names=["doc_id", "one", "two", "bands", "sketch"]
            )


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each two texts."""
    sums = []
    for column in (left, right):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        start = 0
        for rows, words in slices(pa.record_batch({"text": column}), "text", PLAIN, lower=True):
            doc, hashes, counts = shingles(words)
            doc = doc + start
            found.append((mix(hashes ^ mix(doc.astype(np.uint64))), doc, counts))
            start += rows.num_rows
        keys, docs, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(keys)
        sums.append((keys[order], docs[order], counts[order]))
    (keys, docs, counts), (other_keys, other_docs, other_counts) = sums
    _, mine, theirs = np.intersect1d(keys, other_keys, assume_unique=True, return_indices=True)
    common = np.bincount(docs[mine], np.minimum(counts[mine], other_counts[theirs]), minlength=len(left))
    total = np.bincount(docs, counts, minlength=len(left)) + np.bincount(other_docs, other_counts, minlength=len(left))
    return common / np.maximum(total - common, 1)


@F.arrow_udf(DoubleType())
def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in batches:
        yield pa.array(similarity(left, right))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents that are near copies."""
    pairs = save(pairs.select("a", "b").distinct(), "pairs")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return save(both.where(_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) that each linked ``node`` is connected with.

    Each round links all larger neighbours of a node to its least neighbour, and
    then all others to it too.  The number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.toDF("node", "root")
        before = size
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        others = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = save(others.union(least.toDF("a", "b")).distinct(), "edges")


def _may_link() -> Column:
    """Whether the sketches of ``x`` and ``y`` allow a link."""

    def differing(i: int) -> Column:
        return F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))

    one, other = F.col(f"x.s{_SKETCH - 1}"), F.col(f"y.s{_SKETCH - 1}")
    unshared = reduce(Column.__add__, [F.bit_count(differing(i)) for i in range(_PACKED, _PACKED + _MARKS)])
    values = F.lit(0)
    for i in range(_PACKED):
        bits = differing(i)
        any_bit = bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseOR(F.shiftright(bits, 2)).bitwiseOR(F.shiftright(bits, 3))
        values = values + F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))
    # A link's documents have at most this share of their shingles unshared; the rest is for rounding.
    most = (one + other) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 0.01
    return (F.abs(one - other) <= most) & (unshared <= most) & (values <= _MOST_DIFFERENT)


def _blocks(chosen: DataFrame, others: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a group's comparison with ``block``, which deals a large group's ``others`` over many tasks."""
    count = groups.select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return chosen.join(count, "key").withColumn("block", every), others.join(count, "key").withColumn("block", dealt)


def _join_classes(members: DataFrame, sketches: DataFrame, texts: DataFrame, links: DataFrame, pivots: int | None) -> DataFrame:
    """Compare documents of a group that links leave in different classes; returns each linked document's class."""
    before = tried = None
    while True:
        root = components(links).withColumnRenamed("node", "doc_id")
        placed = members.join(root, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        classes = placed.groupBy("key", "root").agg(F.count("*").alias("size"))
        groups = classes.groupBy("key").agg(
            F.max(F.struct("size", "root")).alias("largest"), F.count("*").alias("classes"), F.sum("size").alias("members")
        )
        groups = save(groups.where("classes > 1"), "mixed-groups")
        placed = placed.join(groups.select("key", "largest"), "key").withColumn("small", F.col("root") != F.col("largest.root"))
        if tried is not None:
            # These have been compared with all documents of other classes.
            placed = placed.join(tried, ["key", "doc_id"], "left_anti")
        placed = save(placed.select("key", "doc_id", "root", "company", "small").join(sketches, "doc_id"), "open-members")
        chosen = placed.where("small")
        if pivots is not None:
            if before is not None:
                joined = groups.join(before.select("key", F.col("classes").alias("before")), "key").where("classes < before")
                chosen = chosen.join(joined, "key", "left_semi")
            order = Window.partitionBy("key").orderBy(F.desc("company"), "doc_id")
            chosen = save(chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots).drop("place"), "pivots")
            if chosen.isEmpty():
                # No group gains from further pivots, so the rest is compared whole.
                pivots, chosen = None, placed.where("small")
        if chosen.isEmpty():
            return root
        x, y = (side.alias(name) for side, name in zip(_blocks(chosen, placed, groups), "xy"))
        once = ~F.col("y.small") | (F.col("x.doc_id") > F.col("y.doc_id")) if pivots is None else F.lit(True)
        same_block = (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block"))
        met = x.join(y, same_block & (F.col("x.root") != F.col("y.root")) & once & _may_link())
        links = links.union(_links(met.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")), texts))
        if pivots is None:
            return components(links).withColumnRenamed("node", "doc_id")
        now = chosen.select("key", "doc_id")
        before, tried = groups, now if tried is None else tried.union(now)


def _classes(known: DataFrame, pivots: int | None) -> DataFrame:
    """``doc_id`` and ``class_id`` of documents with an id."""
    signed = save(
        known.mapInArrow(_signed_batches, "doc_id long, one long, two long, bands array<long>, sketch array<long>"), "signatures"
    )
    firsts = save(signed.groupBy("one", "two").agg(F.min("doc_id").alias("first")), "first-copies")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    members = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = save(members.join(sizes, "key"), "groups")
    company = save(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "company")
    # These ids grow with the corpus, so the join is a shuffle at every size.
    texts = known.join(company.hint("merge"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = save(texts, "member-texts")
    ranked = members.join(company, "doc_id")
    tops = ranked.groupBy("key").agg(F.max(F.struct("company", -F.col("doc_id"))).alias("top"))
    pairs = members.join(tops, "key").select(F.col("doc_id").alias("a"), (-F.col("top.col2")).alias("b")).where("a <> b")

    sketches = distinct.select("doc_id", *[F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(_SKETCH)])
    root = _join_classes(ranked.select("key", "doc_id", "company"), sketches, texts, _links(pairs, texts), pivots).toDF("first", "root")

    first = signed.select("doc_id", "one", "two").join(firsts, ["one", "two"]).join(root, "first", "left")
    return first.select("doc_id", F.coalesce("root", "first").alias("class_id"))


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", pivots: int | None = PIVOTS) -> DataFrame:
    """The class of near copies of each document.

    Returns, for each row, doc_id and class_id, the least doc_id of its class.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased; a document of fewer than five words is one shingle.
    Documents without words are copies if their texts are equal; null counts as
    empty.  Rows with a null doc_id have a null class.  If rows share a doc_id,
    the least of their texts is compared.  Other columns are not read.

    All documents that share a band and are not in one class yet are compared, so
    every link that the bands hold counts.  ``pivots`` documents of each group go
    first, which saves most other comparisons; with None, none do.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with temporary(docs.sparkSession):
        found = save(_classes(docs.where("doc_id IS NOT NULL"), pivots), "near-copy-classes", keep=True)
    unknown = docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return found.unionByName(unknown)
