"""Stored search pages: latest fetch per request key and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def clean_html(c) -> F.Column:
    """NULL as ''; invalid UTF-8 bytes dropped, so no U+FFFD remains."""
    return F.replace(F.make_valid_utf8(F.coalesce(c, F.lit(""))), F.lit("�"), F.lit(""))


def read_pages(snapshots: DataFrame) -> DataFrame:
    """One row per ``(request_key, tier)``: the latest fetch, failed or not.

    Latest is by ``fetched_at`` then the larger ``snapshot_id``; keys compare
    exactly.  Re-delivered copies share their ``snapshot_id`` and every other
    cell, so they tie exactly and count once.

    The top-1 window lets Spark insert a partial group limit before the
    shuffle: each task keeps one row per key and tier, so a hot key that holds
    a large share of all fetches is reduced where it is read, not in one task.
    """
    w = Window.partitionBy("request_key", "tier").orderBy(F.col("fetched_at").desc(), F.col("snapshot_id").desc())
    latest = snapshots.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return latest.select(
        "request_key",
        "tier",
        "snapshot_id",
        "url",
        clean_html(F.col("html")).alias("html"),
        "error",
        F.col("error").isNotNull().alias("failed"),
        "fetched_at",
    )


def good_pages(pages: DataFrame, tier: str) -> DataFrame:
    """Latest pages of one tier whose fetch did not fail."""
    return pages.where((F.col("tier") == tier) & ~F.col("failed"))


def spread_pages(pages: DataFrame) -> DataFrame:
    """The same pages, dealt over all shuffle partitions by a hash of their key.

    Pages are packed so tightly that adaptive execution, which goes by packed size,
    would leave hours of parsing to a few tasks.  It keeps a given number of
    partitions.  Joins on the key still get shuffles of their own, which can be split.
    """
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(count, F.xxhash64("request_key"))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id`` with stored HTML.

    Copies are equal in every cell, so deduplicating on the key and the page
    itself is exact and runs as a hash aggregate with map-side combining.
    """
    return snapshots.where(F.col("html").isNotNull()).select("snapshot_id", "html").distinct()
