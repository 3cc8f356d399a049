"""The ledger: typed form, versioned Parquet store and CSV import/export.

A ledger is never rewritten in place.  Each write goes to a new version
folder, and a version counts only once its ``_SUCCESS`` marker exists, so a
run that dies mid-write leaves the previous version as the state to resume
from.  Listing versions touches only folder metadata on the driver.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import col_of
from touchline.schemas import LEDGER_COLUMNS, LEDGER_CSV_HEADER, LEDGER_SCHEMA, TIME_FORMAT
from touchline.sources.tables import number_records

_VERSION_RE = re.compile(r"^v(\d{8})(?:-([a-z0-9]+))?\.[0-9a-f]+$")

# Header names of saved ledgers mapped to column names.
HEADER_TO_COLUMN = {
    "row_id": "row_id",
    "Player": "player",
    "Squad": "squad",
    "Matched Club": "matched_club",
    "Profile URL": "url",
    "Market Value (raw)": "value_raw",
    "Market Value (int)": "value",
    "Updated At": "updated_at",
    "Status": "status",
}


def whole_number(c: Column | str) -> Column:
    """A whole number, optionally with a zero fraction such as '5.0', else NULL."""
    c = col_of(c)
    digits = F.regexp_extract(c, r"^([0-9]+)(?:\.0+)?\z", 1)
    return F.when(c.rlike(r"^[0-9]+(\.0+)?\z"), digits.try_cast("long"))


def ledger_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a local timestamp, anything else NULL."""
    c = col_of(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    valid = shaped & F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)))


def type_ledger(df: DataFrame) -> DataFrame:
    """Typed ledger from its all-text form; extra columns pass through.

    Text columns keep their exact text ('NA', 'nan' and padding included);
    NULL text becomes ''.  ``value`` and ``updated_at`` are parsed strictly.
    """
    typed = []
    for name in LEDGER_COLUMNS:
        c = F.col(name)
        if name == "row_id":
            typed.append(c.cast("long").alias(name))
        elif name == "value":
            typed.append(whole_number(c.cast("string")).alias(name))
        elif name == "updated_at":
            typed.append(ledger_time(c.cast("string")).alias(name))
        else:
            typed.append(F.coalesce(c.cast("string"), F.lit("")).alias(name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in LEDGER_COLUMNS]
    return df.select(*typed, *extra)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger_csv(spark: SparkSession, path: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Load a saved ledger CSV into the typed ledger.

    ``headers`` maps the file's headers to ledger columns, by default those of an
    export; unknown headers pass through.  A file without
    a row_id column is keyed by record position.  An empty file gives an
    empty ledger.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    if not raw.columns:
        return empty_ledger(spark)
    renamed = raw.select(*[F.col(f"`{h}`").alias((HEADER_TO_COLUMN if headers is None else headers).get(h, h)) for h in raw.columns])
    if "row_id" not in renamed.columns:
        renamed = number_records(renamed, "row_id")
    for name in LEDGER_COLUMNS:
        if name not in renamed.columns:
            renamed = renamed.withColumn(name, F.lit(None).cast("string"))
    return type_ledger(renamed)


def ledger_as_text(ledger: DataFrame) -> DataFrame:
    """The export form: every cell as text, NULL kept for empty fields."""
    return ledger.select(
        F.col("row_id").cast("string").alias("row_id"),
        *[F.col(c) for c in ("player", "squad", "matched_club", "url", "value_raw")],
        F.col("value").cast("string").alias("value"),
        F.date_format("updated_at", TIME_FORMAT).alias("updated_at"),
        F.col("status"),
    )


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Headed CSV export in ascending row_id; text unchanged, blanks empty.

    The export is range-partitioned on row_id, so part files in name order
    hold the records in row order and each carries the header.
    """
    text = ledger_as_text(ledger)
    headed = text.select(*[F.col(c).alias(h) for c, h in zip(text.columns, LEDGER_CSV_HEADER)])
    (
        headed.orderBy(F.col("row_id").cast("long"))
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


class LedgerStore:
    """Versioned ledger folder: ``<root>/v00000001.<attempt>``, ...

    Versions are written once and never modified or deleted.  A version
    folder without its ``_SUCCESS`` marker is an interrupted attempt and is
    ignored; a retry writes a fresh attempt folder beside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self) -> list[tuple[int, str, bool, str | None]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            m = _VERSION_RE.match(status.getPath().getName())
            if not m or not status.isDirectory():
                continue
            done = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), status.getPath().toString(), done, m.group(2)))
        return sorted(found)

    def versions(self, complete_only: bool = True) -> list[int]:
        return sorted({v for v, _, done, _ in self._folders() if done or not complete_only})

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def _complete_path(self, version: int) -> str | None:
        return next((p for v, p, done, _ in self._folders() if v == version and done), None)

    def tag(self, version: int) -> str | None:
        """The tag a complete version was written with (progress of a pass)."""
        return next((t for v, _, done, t in self._folders() if v == version and done), None)

    def is_complete(self, version: int) -> bool:
        return self._complete_path(version) is not None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given complete version, or the latest one; None if there is none."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        path = self._complete_path(version)
        if path is None:
            raise ValueError(f"ledger version {version} is incomplete")
        return self.spark.read.parquet(path)

    def read_all(self) -> DataFrame | None:
        """Union of every complete version (one attempt each), for append-only logs."""
        paths = [self._complete_path(v) for v in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def side_table(self, df: DataFrame, name: str) -> DataFrame:
        """Save an intermediate table beside the versions and read it back.

        A pass uses this to compute its results once: every later step
        (ledger merge, summary, change check) reads the saved table instead of
        recomputing the lineage, and a lost executor only costs a re-read.
        """
        path = f"{self.root}/_side/{name}.{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write(self, ledger: DataFrame, version: int | None = None, tag: str | None = None, partition_by: str | None = None) -> int:
        """Write a new version; returns its number.

        An explicit version that is already complete is kept as it is, so a
        replayed write of the same state changes nothing.
        """
        if version is None:
            every = self.versions(complete_only=False)
            version = (every[-1] + 1) if every else 1
        elif self.is_complete(version):
            return version
        label = f"v{version:08d}" + (f"-{tag}" if tag else "")
        path = f"{self.root}/{label}.{uuid.uuid4().hex}"
        ledger.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return version
