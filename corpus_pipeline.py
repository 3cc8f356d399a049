"""From raw documents to token ids: the training-data pipeline.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)``, where
``docs`` is what the step before has kept and ``tables`` the folder with labels
and benchmark items, and returns a DataFrame.  ``run`` applies them all to the
documents of a folder, and saves each step's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, near_copies, phrase_index, quality_model, secret_scan
from touchline.llm.queries import tokenizer_file
from touchline.llm.store import save
from touchline.sources.tables import load


def _key() -> Column:
    """A document's id; a hash of its text where the id is null."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it (in any case)."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model scores below one half.

    The model learns from the labels of these documents; without labels, all
    documents stay.
    """
    labels = load(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = quality_model.train(docs, labels)
    return docs.where(quality_model.quality_score(F.col("text"), machine) >= 0.5)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of the least id of each class of near copies.

    Rows that are equal in id and text are copies too, and one of them stays.
    """
    classes = near_copies.near_copy_classes(docs.select(_key().alias("doc_id"), "text"))
    first = _free_name(docs, "first")
    firsts = classes.where("doc_id = class_id").select(F.col("doc_id").alias(first))
    return docs.join(firsts, _key() == F.col(first), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = phrase_index.contamination(docs.select(_key().alias("doc_id"), "text"), load(spark, tables, "benchmark"))
    hit = _free_name(docs, "hit")
    return docs.join(found.where("contaminated").select(F.col("doc_id").alias(hit)), _key() == F.col(hit), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a mark in place of each secret; documents without one stay as they are."""
    spans = secret_scan.secret_spans(F.coalesce("text", F.lit("")), *secret_scan.learn_limit(docs))
    found = docs.select(F.struct(*docs.columns).alias("doc"), spans.alias("spans"))
    changed = found.select("doc", F.when(F.size("spans") > 0, secret_scan.redact(F.col("doc.text"), F.col("spans"))).alias("redacted"))
    new = {"text": F.coalesce("redacted", "doc.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("redacted").cast(docs.schema["n_chars"].dataType), "doc.n_chars")
    return changed.select(*[new.get(name, F.col(f"doc.{name}")).alias(name) for name in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document (little-endian 32-bit integers), and the text they decode to."""
    found = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copy removal", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
