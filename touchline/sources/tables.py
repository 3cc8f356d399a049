"""Loading the stored tables the jobs read."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from touchline.session import ship_package


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<folder>/<name>.parquet``.

    Jobs start here, so this also makes the package importable in Python
    workers (once per session) for the steps that run there.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for versions, exports and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  A cluster must set it,
    because a folder of one machine would not survive the loss of that machine;
    a session that runs on one machine gets a new temporary folder instead.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used for small keyed tables that feed many branches of one plan: the
    branches then read the saved table (with column pruning) instead of
    recomputing it, and a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark).rstrip('/')}/touchline/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def number_records(df: DataFrame, name: str = "line") -> DataFrame:
    """Add the 1-based position of each record in its files, files in name order.

    Works for sources whose files are read whole (multi-line CSV): a file's
    records are contiguous inside one task, so the position within the file is
    its offset from the file's first generated id.  Only one row per file is
    aggregated to derive the offsets.  Part files come in the order of their
    numbers, other files in the order of their names.
    """
    tagged = df.withColumn("_file", F.input_file_name()).withColumn("_rid", F.monotonically_increasing_id())
    per_file = tagged.groupBy("_file").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    part = F.regexp_extract("_file", r"/part-([0-9]+)[^/]*\z", 1).try_cast("long")
    offsets = per_file.select(
        "_file",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = tagged.join(offsets, "_file")
    return out.withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast(T.LongType())).drop(
        "_file", "_rid", "_first", "_offset"
    )
