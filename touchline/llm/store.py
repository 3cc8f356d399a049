"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import ship_package
from touchline.sources.tables import scratch_root

# Settings that hold while an intermediate table is written: shuffle files go
# as soon as the write ends, and Python workers get whole texts in small batches.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SavedTable:
    """A Parquet table that this run has written under ``spark.checkpoint.dir``.

    Later steps read the table again instead of computing it again, so that a
    lost executor costs one task's work.  ``drop`` deletes the table once no
    later step needs it.
    """

    def __init__(self, df: DataFrame, name: str, compression: str = "zstd") -> None:
        spark = df.sparkSession
        ship_package(spark)
        self.schema = df.schema
        self.path = f"{scratch_root(spark).rstrip('/')}/touchline/{name}-{uuid.uuid4().hex}"
        self._spark = spark
        with _settings(spark, _WRITE_SETTINGS):
            df.write.option("compression", compression).parquet(self.path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self.path)

    def drop(self) -> None:
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Tables to drop when each ``temporary`` block that is open ends, the innermost last.
_open_blocks: list[list[SavedTable]] = []


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Drop the tables that ``save`` writes inside this block when it ends.

    A table that is kept stays until the block around this one ends, if there is
    one.  Shuffle files of all queries in the block go as soon as each ends.
    """
    _open_blocks.append([])
    try:
        with _settings(spark, _WRITE_SETTINGS):
            yield
    finally:
        for table in _open_blocks.pop():
            table.drop()


def save(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once and return a DataFrame that reads the saved table."""
    table = SavedTable(df, name)
    blocks = _open_blocks[:-1] if keep else _open_blocks
    if blocks:
        blocks[-1].append(table)
    return table.read()
