"""Structured Streaming jobs.

Each job reads a file stream, handles each micro-batch with ``foreachBatch``
and keeps its state as write-once versions in a shared folder.  A batch
writes a version numbered from its batch id; a batch replayed after a
failure finds its version complete and changes nothing, and the stream's
checkpoint makes a restart continue after the last committed batch.  Merges are order-independent (the newest result by ``received_at``,
then ``result_id``, wins), so batch boundaries never change the outcome.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from touchline.operators.ledger import chosen_columns, newest_per_row, typed_results
from touchline.operators.match import extract_candidates
from touchline.schemas import CANDIDATE_SCHEMA, EDITABLE_COLUMNS, LEDGER_COLUMNS
from touchline.sources.ledger_store import LedgerStore
from touchline.site import DEFAULT_SITE, SiteLayout
from touchline.sources.pages import read_pages

APPLIED = ("_applied_received_at", "_applied_result_id")


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# ---------------------------------------------------------------- ledger merge


def merge_newest(state: DataFrame, batch: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply a batch of lookup results to a ledger state carrying, per row,
    the ``(received_at, result_id)`` of the result it last applied.  A result
    applies only if it is newer; copies and older late arrivals change nothing.
    Only the given columns are overwritten, by default all six."""
    mask = chosen_columns(columns)
    newest = typed_results(newest_per_row(batch)).select(
        "row_id",
        *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_COLUMNS],
        F.col("received_at").alias("_new_received_at"),
        F.col("result_id").alias("_new_result_id"),
    )
    j = state.join(newest, "row_id", "left")
    cur = F.struct(F.col("_applied_received_at"), F.col("_applied_result_id"))
    new = F.struct(F.col("_new_received_at"), F.col("_new_result_id"))
    wins = F.col("_new_result_id").isNotNull() & (F.col("_applied_result_id").isNull() | (new > cur))
    cols = [F.when(wins, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in mask else F.col(c) for c in LEDGER_COLUMNS]
    return j.select(
        *cols,
        F.when(wins, F.col("_new_received_at")).otherwise(F.col("_applied_received_at")).alias("_applied_received_at"),
        F.when(wins, F.col("_new_result_id")).otherwise(F.col("_applied_result_id")).alias("_applied_result_id"),
    )


def start_state(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        *LEDGER_COLUMNS,
        F.lit(None).cast("timestamp").alias("_applied_received_at"),
        F.lit(None).cast("long").alias("_applied_result_id"),
    )


def merge_result_stream(
    spark: SparkSession,
    results_path: str,
    results_schema: T.StructType,
    ledger: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files: int | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Merge streamed lookup results into the ledger; returns the final ledger.

    ``ledger`` is the starting state, used when the store is empty.  Each
    batch writes one complete ledger version.  ``columns`` are those that results
    may overwrite, by default all six.
    """
    store = LedgerStore(spark, store_root)
    if store.latest() is None:
        store.write(start_state(ledger), version=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        if store.is_complete(version):
            return
        prior = max(v for v in store.versions() if v < version)
        store.write(merge_newest(store.read(prior), batch, columns), version=version)

    run_batches(file_stream(spark, results_path, results_schema, max_files), handle, checkpoint)
    return store.read().select(*LEDGER_COLUMNS)


# ------------------------------------------------------------- running summary


def summarize_result_stream(
    spark: SparkSession,
    results_path: str,
    results_schema: T.StructType,
    log_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Counts of streamed results by status and source, copies counted once.

    Each batch appends its results (ids, status and source only) to a
    write-once batch log, and the counts are distinct counts over that log,
    readable at any time.  Copies are removed by the distinct count, so the
    stream keeps no state and drops nothing: a result arriving in any order,
    however late, is counted once.
    """
    log = LedgerStore(spark, log_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_complete(batch_id + 1):
            log.write(batch.select("result_id", "row_id", "status", "source"), version=batch_id + 1)

    run_batches(file_stream(spark, results_path, results_schema, max_files), handle, checkpoint)
    return running_summary(spark, log)


def running_summary(spark: SparkSession, log: LedgerStore) -> DataFrame:
    seen = log.read_all()
    if seen is None:
        return spark.createDataFrame([], "status string, source string, results long, rows long")
    return seen.groupBy("status", "source").agg(
        F.count_distinct("result_id").alias("results"), F.count_distinct("row_id").alias("rows")
    )


# ----------------------------------------------------------- newest candidates


def stream_candidate_sets(
    spark: SparkSession,
    snapshots_path: str,
    snapshots_schema: T.StructType,
    store_root: str,
    checkpoint: str,
    max_files: int | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> DataFrame:
    """Candidates of each key's newest fetch per tier, kept as fetches arrive.

    Each micro-batch appends to two write-once logs: every fetch it holds
    (narrow: key, tier, id, time, failed) and the candidates of its newest
    page per key and tier, tagged with that page's snapshot id.  A batch's
    work is proportional to the batch, not to all fetches seen so far.  The
    current candidate sets are read from the logs: the newest fetch per key
    and tier overall (copies and late, older fetches lose), and its
    candidates unless it failed.
    """
    fetch_log = LedgerStore(spark, store_root.rstrip("/") + "/fetches")
    cand_log = LedgerStore(spark, store_root.rstrip("/") + "/candidates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if fetch_log.is_complete(version):
            return
        newest = read_pages(batch)
        cands = extract_candidates(newest, site).join(
            newest.select("request_key", "tier", "snapshot_id"), ["request_key", "tier"]
        )
        # Candidates first: the fetch log marks the batch as done.
        if not cand_log.is_complete(version):
            cand_log.write(cands, version=version)
        fetch_log.write(
            batch.select("request_key", "tier", "snapshot_id", "fetched_at", F.col("error").isNotNull().alias("failed")),
            version=version,
        )

    run_batches(file_stream(spark, snapshots_path, snapshots_schema, max_files), handle, checkpoint)
    return newest_candidate_sets(spark, fetch_log, cand_log)


def newest_candidate_sets(spark: SparkSession, fetch_log: LedgerStore, cand_log: LedgerStore) -> DataFrame:
    """Candidates of the newest fetch per key and tier, from the two logs.

    A fetch that was delivered again in a later batch has its candidates in the
    log twice; they count once.
    """
    fetches = fetch_log.read_all()
    cands = cand_log.read_all()
    if fetches is None or cands is None:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    w = Window.partitionBy("request_key", "tier").orderBy(F.col("fetched_at").desc(), F.col("snapshot_id").desc())
    latest = (
        fetches.withColumn("_rank", F.row_number().over(w))
        .where((F.col("_rank") == 1) & ~F.col("failed"))
        .select("request_key", "tier", "snapshot_id")
    )
    return cands.join(latest, ["request_key", "tier", "snapshot_id"], "left_semi").dropDuplicates(
        ["request_key", "tier", "snapshot_id", "pos"]
    ).select(*CANDIDATE_SCHEMA.fieldNames())
