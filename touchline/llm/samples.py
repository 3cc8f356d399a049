"""Bounded samples of labelled documents, for training small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key's text modulo ``divisor``: a fixed way to hold documents out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` documents of each label, or all if it has fewer, as (text, label).

    ``labels`` has doc_id and label; rows with a null in either are left out,
    and of several labels of a document the least counts.  A hash of its id
    decides whether a document is in the sample, so the sample doesn't depend on
    the order of rows, and no task has to sort all documents of a label.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label"))
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    chosen = known.join(F.broadcast(sizes), "label").where(place * F.col("size") < per_label).drop("size")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
