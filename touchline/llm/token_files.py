"""Token ids of a corpus, in document order, as entropy-coded files.

A token file set is two Parquet folders.  ``blocks`` has a row for each block of
about a million tokens: its place in the corpus, its documents and the coded
ids.  ``frequencies`` has the count of each token id over the whole corpus,
which all blocks share.  Any block can be read by itself, and any part of it from
the nearest checkpoint on; a checksum guards each block.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.range_coder import Block, FrequencyTable, decode, encode
from touchline.llm.store import SavedTable
from touchline.session import ship_package

# Tokens after which a block ends.  A document is never cut, so a longer one is a longer block.
BLOCK_TOKENS = 1 << 20
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000

_RAW = "part long, part_start long, doc_ids array<long>, lengths array<long>, ids binary"
_BLOCKS = "part long, part_start long, doc_ids array<long>, lengths array<long>, words binary, states binary, places binary, checksum long"

#: Byte-level tokenizers write each byte as a visible character: printable Latin-1
#: ones stand for themselves, and the others are numbered from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = [chr(b) if b in _PRINTABLE else chr(256 + _OTHERS.index(b)) for b in range(256)]

_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_MARK_AT_END = re.compile(r"(?<=[a-z])([.,])(?=\s)")


class WordEncoder(dict):
    """Ids of words as little-endian 32-bit integers, remembered by word.

    For tokenizers that lower-case, drop white space and never join letters
    with punctuation: there a text's ids are those of its words in order, and
    most words have been seen before.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Special tokens' strings inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        lowered = word.lower()
        if (parts := _WORD_AND_MARKS.fullmatch(word)) and parts[1].lower().isalpha():
            ids = self[parts[1]] + self[parts[2]]
        elif lowered != word and "Σ" not in word:  # the capital sigma has two small forms
            ids = self[lowered]
        elif word.isalpha() and lowered == word and is_normalized("NFC", word):
            # Such a word is one piece, so the model can take it without the steps before.
            letters = "".join(map(BYTE_LETTERS.__getitem__, word.encode()))
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        # str.split() also parts at four control characters that are no white space to a tokenizer.
        if _NOT_SPACE.search(text):
            return self.whole(text)
        # Without capitals and marks at their ends, far fewer words are new.
        if "Σ" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, _MARK_AT_END.sub(r" \1", text).split()))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _raw_blocks(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer.value), array("I", [end_id]).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        ids, docs, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            values = [part, start, docs, lengths, b"".join(ids)]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=["part", "part_start", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(encoder.encode(text.as_py() or "") + end)
                docs.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, ids, docs, size = start + size, [], [], 0
        if docs:
            yield block()

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32))
            total, counts = sorted((total, counts), key=len)
            total = counts + np.pad(total, (0, len(counts) - len(total)))
    present = np.flatnonzero(total)
    yield pa.record_batch({"token": present, "n": total[present]})


def _frequencies(rows: DataFrame) -> FrequencyTable:
    """At most one row for each token of the vocabulary comes to the driver."""
    found = rows.toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["token"]] = found["n"]
    return FrequencyTable(counts)


def _coded_blocks(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [encode(np.frombuffer(ids.as_buffer(), np.uint32), table.value) for ids in batch.column("ids")]
            columns = [pa.array([getattr(b, c).tobytes() for b in blocks], pa.binary()) for c in ("words", "states", "places")]
            yield pa.record_batch(
                [*batch.select(["part", "part_start", "doc_ids", "lengths"]).columns, *columns, pa.array([b.checksum() for b in blocks], pa.int64())],
                names=["part", "part_start", "doc_ids", "lengths", "words", "states", "places", "checksum"],
            )

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each with ``end_id`` after it, in ascending order of ``key``.

    ``tokenizer_json`` is the content of a tokenizers file (see ``WordEncoder``).
    A null text is empty.  Rows with equal keys are ordered by text; null keys
    come first.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    raw = SavedTable(rows.mapInArrow(_raw_blocks(spark.sparkContext.broadcast(tokenizer_json), end_id), _RAW), "token-ids")
    counts = raw.read().select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/frequencies")
    table = _frequencies(spark.read.parquet(f"{path}/frequencies"))
    # One row for each task that wrote blocks, so both the driver and a broadcast can hold them.
    sizes = raw.read().select("part", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n")).orderBy("part").collect()
    before = [0, *accumulate(n for _, n in parts)]
    starts = spark.createDataFrame([(p, s) for (p, _), s in zip(parts, before)], "part long, before long")
    coded = raw.read().mapInArrow(_coded_blocks(spark.sparkContext.broadcast(table)), _BLOCKS)
    coded = coded.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start"))
    # The coded ids cannot be compressed further.
    coded.drop("part", "before", "part_start").write.option("compression", "none").parquet(f"{path}/blocks")
    raw.drop()


def _read_blocks(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                states = np.frombuffer(row["states"], np.uint64)
                places = np.frombuffer(row["places"], np.uint32)
                lengths = np.array(row["lengths"], dtype=np.int64)
                block = Block(int(lengths.sum()), np.frombuffer(row["words"], np.uint32), states.reshape(len(places), -1), places)
                if block.checksum() != row["checksum"]:
                    raise ValueError(f"the block at token {row['start']} is damaged")
                ids = decode(block, table.value)
                ends = np.cumsum(lengths)
                offsets = pa.array(np.append(0, ends).astype(np.int32) * 4, pa.int32())
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())])
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), row["start"] + ends - lengths, lengths, texts], names=["doc_id", "start", "n_tokens", "ids"]
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start (tokens before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.  A damaged block raises
    an error.
    """
    ship_package(spark)
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))
    return spark.read.parquet(f"{path}/blocks").mapInArrow(_read_blocks(table), "doc_id long, start long, n_tokens long, ids binary")
