"""Ready-made jobs over a folder of stored tables.

Each takes ``(spark, tables_folder)``, runs one operator over the whole of its
table and returns one row for each document or conversation, with digests of
the operator's real output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    byte_bpe,
    chat_template,
    language_id,
    near_copies,
    periodic_runs as runs,
    phrase_index,
    quality_model,
    quality_rules,
    repeated_passages,
    resampling,
    secret_scan,
    shingle_join,
    token_files,
)
from touchline.llm.samples import remainder
from touchline.llm.store import save
from touchline.sources.tables import load, scratch_root


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, and which items."""
    found = phrase_index.contamination(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages of twenty words or more that occur earlier in the corpus."""
    found = repeated_passages.factor_documents(load(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_id_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents, written to entropy-coded files and read from them.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    path = f"{scratch_root(spark).rstrip('/')}/touchline/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(load(spark, tables, "documents"), path, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token ids of all documents, and the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    found = byte_bpe.encode_documents(load(spark, tables, "documents"), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def formatted_conversations(spark: SparkSession, tables: str, more: DataFrame | None = None) -> DataFrame:
    """All conversations as training text, checked by reading the text back.

    ``more`` has turns to format along with the stored ones, in the same columns.
    """
    turns = load(spark, tables, "conversations")
    read = chat_template.read_back(chat_template.format_conversations(turns.unionByName(more) if more else turns))
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of two thirds of them."""
    docs = load(spark, tables, "documents")
    labels = load(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = quality_model.train(docs, labels.where(remainder("doc_id", 3) != 1))
    scored = docs.select(
        "doc_id",
        F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        quality_model.quality_score(F.col("text"), machine).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, learnt from three quarters of them."""
    docs = load(spark, tables, "documents")
    model = language_id.train(docs.where(remainder("doc_id", 4) != 2))
    found = docs.select(
        "doc_id",
        F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        language_id.language(F.col("text"), model).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass fixed limits on length and repetition and the rules learnt from labels."""
    measured = save(quality_rules.statistics(load(spark, tables, "documents")), "text-statistics")
    rules = quality_rules.learn(measured, load(spark, tables, "labels").select("doc_id", F.col("quality").alias("label")))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*columns, failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents: assignments, access keys, hex strings and random strings."""
    docs = load(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), *secret_scan.learn_limit(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s.kind_no < 3)
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind_no = {k})) AS long) AS n_{kind}") for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its least id."""
    return near_copies.near_copy_classes(load(spark, tables, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Stretches of each document that repeat the same words, and the text without the repetitions."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = runs.periodic_runs(docs).withColumn("top", F.get("runs", F.col("strongest")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    found = resampling.resample(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents connected by links between those that share most of their four-word shingles."""
    return shingle_join.linked_components(load(spark, tables, "documents"))
