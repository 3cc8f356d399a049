"""Pipeline stages one by one, and inputs at the edges of the operators; all texts and keys are made up."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from touchline.llm import language_id, secret_scan, token_files

SCHEMA = "doc_id long, text string, first string, hit int, n_chars long"
PASSAGE = "the quick brown fox jumps over the lazy dog near the old stone bridge today"


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(PASSAGE.split()) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture()
def docs(spark):
    """Extra columns have names that the stages use for their own columns."""
    key = "AKIA" + "Q7" * 9
    texts = [prose(1), prose(1), prose(1) + " more", prose(2), PASSAGE, None, "", f"see {key} here", prose(3)]
    return spark.createDataFrame([(i, t, "x", 1, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_first_copies_stay(spark, docs, scratch):
    kept = corpus_pipeline.keep_first_copies(spark, docs.union(docs.limit(3)), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8] and kept.columns == docs.columns


def test_benchmark_passages_go(spark, docs, scratch):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 8] and kept.columns == docs.columns


def test_secrets_are_redacted(spark, docs, scratch):
    new = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.redact_secrets(spark, docs, scratch).collect()}
    old = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert new == old | {7: ("see [SECRET] here", 17)}


def test_texts_come_back_from_their_ids(spark, docs, scratch):
    found = {r["doc_id"]: r for r in corpus_pipeline.encode_texts(spark, docs, scratch).collect()}
    assert {i: r["text"] for i, r in found.items()} == {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in found.values())


def test_keys_of_every_alphabet_are_found(spark):
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    pick, rows = random.Random(1), [("prose", prose(i)) for i in range(100)]
    for alphabet in (lower, upper, lower + digits, upper + digits, lower + upper, lower + upper + digits, secret_scan.ALPHABET):
        rows += [(alphabet, "see " + "".join(pick.choices(alphabet, k=pick.randrange(40, 129))) + " here") for _ in range(40)]
    rows += [("prose", "antidisestablishmentarianism and donaudampfschifffahrtsgesellschaft")]
    docs = spark.createDataFrame(rows, "kind string, text string")
    found = docs.withColumn("n", F.size(secret_scan.secret_spans(F.col("text"), *secret_scan.learn_limit(docs))))
    shares = {r["kind"]: r["share"] for r in found.groupBy("kind").agg(F.avg((F.col("n") > 0).cast("int")).alias("share")).collect()}
    assert shares.pop("prose") == 0 and min(shares.values()) >= 0.9, shares


def test_no_language_is_known_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert {(r["f"]["lang"], r["f"]["score"]) for r in docs.select(language_id.language(F.col("text"), model).alias("f")).collect()} == {("und", 0.0)}
    assert model.predict(pa.array(["text"]))[0] == ["und"]


def test_words_that_lower_case_to_more_than_letters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    plain: Tokenizer = encoder.tokenizer
    for text in ("Σİ.", "İ,", "ΑΣ. İx!", "Σ."):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, text
