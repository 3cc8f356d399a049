"""Session helpers: recommended settings and shipping this package to workers."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Settings the jobs are tuned for: adaptive execution (runtime broadcast
# choice, partition coalescing, skew-join splitting) and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def ship_package(spark: SparkSession) -> None:
    """Make ``touchline`` importable in Python workers, once per session.

    Workers need the package for its pandas UDFs; ``addPyFile`` sends a zip
    of it, built in a new folder on the driver, to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_touchline_shipped", False):
        return
    buf = io.BytesIO()
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = os.path.join(tempfile.mkdtemp(prefix="touchline-"), "touchline.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    sc._touchline_shipped = True


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings.

    A local session gets 8 shuffle partitions unless told otherwise; a cluster
    keeps its own setting.
    """
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark
