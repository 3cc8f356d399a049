"""Page fetches that update a ledger as they arrive.

Both jobs read a stream of fetches and write a complete ledger version for each
batch that changes a row.  A batch's outcome depends on the fetches seen so far and
not on their order, so late, repeated and replayed fetches and restarts lead to the
same ledger.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.crawl import profile_id_of
from touchline.operators.history import seen_values
from touchline.operators.ledger import chosen_columns, overwrite, pending_rows
from touchline.operators.match import DEFAULT_AS_OF, Resolution
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS
from touchline.site import DEFAULT_SITE, SiteLayout
from touchline.sources.ledger_store import LedgerStore
from touchline.sources.pages import read_pages
from touchline.streaming.jobs import file_stream, run_batches

# The cells that a newer sighting of a known profile renews.
VALUE_COLUMNS = ("value_raw", "value", "updated_at", "status")

# What decides which sighting is the newest; kept beside the ledger's cells.
_SIGHTING = "struct<fetched_at: timestamp, snapshot_id: bigint, neg_pos: int>"


def utc_clock(moment: Column) -> Column:
    """A moment as UTC wall-clock time, cut to whole seconds."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(moment).cast("decimal(18,6)"))


def renew_values(state: DataFrame, fetches: DataFrame, columns: Iterable[str] = VALUE_COLUMNS, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Ledger rows with the newest value seen of the profile they link to, and whether they changed.

    ``state`` is a ledger with ``sighting``, the one that each row has applied.
    Names play no part.  Only the given columns are overwritten.
    """
    best = F.max(F.struct("fetched_at", "snapshot_id", (-F.col("pos")).alias("neg_pos"), "value_raw", "value"))
    best = seen_values(fetches, site).groupBy(F.col("profile_id").alias("_profile")).agg(best.alias("_best"))
    joined = state.withColumn("_profile", profile_id_of(F.col("url"), site)).join(best, "_profile", "left")
    new = F.struct("_best.fetched_at", "_best.snapshot_id", "_best.neg_pos").cast(_SIGHTING)
    wins = F.coalesce(F.col("_best").isNotNull() & (F.col("sighting").isNull() | (new > F.col("sighting"))), F.lit(False))
    marked = joined.withColumn("changed", wins)
    cells = {"value_raw": F.col("_best.value_raw"), "value": F.col("_best.value"), "updated_at": utc_clock(F.col("_best.fetched_at")), "status": F.lit("ok")}
    mask = [c for c in chosen_columns(columns) if c in cells]
    kept = [F.when(F.col("changed"), cells[c]).otherwise(F.col(c)).alias(c) if c in mask else F.col(c) for c in LEDGER_COLUMNS]
    return marked.select(*kept, F.when(F.col("changed"), new).otherwise(F.col("sighting")).alias("sighting"), "changed")


def _before(store: LedgerStore, version: int) -> DataFrame:
    return store.read(max(v for v in store.versions() if v < version))


def refresh_values(
    spark: SparkSession,
    snapshots_path: str,
    snapshots_schema: T.StructType,
    ledger: DataFrame,
    store_root: str,
    checkpoint: str,
    columns: Iterable[str] = VALUE_COLUMNS,
    max_files: int | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> DataFrame:
    """Keep the values of matched ledger rows current as fetches arrive; returns the final ledger.

    ``ledger`` is the starting state, used when the store is empty.
    """
    store = LedgerStore(spark, store_root)
    if store.latest() is None:
        store.write(ledger.select(*LEDGER_COLUMNS, F.lit(None).cast(_SIGHTING).alias("sighting")), version=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        if store.is_complete(version):
            return
        new = store.side_table(renew_values(_before(store, version), batch, columns, site), "renewed")
        if not new.where("changed").isEmpty():
            store.write(new.drop("changed"), version=version)

    run_batches(file_stream(spark, snapshots_path, snapshots_schema, max_files), handle, checkpoint)
    return store.read().select(*LEDGER_COLUMNS)


def newest_fetches(fetches: DataFrame, names: DataFrame) -> DataFrame:
    """Each tier's newest fetch of the given request keys, with some others at most.

    The newest ones are found without their pages, and then picked where they are
    stored by a hash.  So no page of another name is shuffled.  The hashes are
    broadcast; there is one for each name and tier of a batch.
    """
    mark = F.xxhash64("request_key", "tier", "fetched_at", "snapshot_id").alias("mark")
    newest = read_pages(fetches.join(names, "request_key", "left_semi")).select(mark)
    return fetches.select("*", mark).join(F.broadcast(newest), "mark", "left_semi").drop("mark")


def live_enrichment(
    spark: SparkSession,
    snapshots_path: str,
    snapshots_schema: T.StructType,
    stored: DataFrame,
    ledger: DataFrame,
    store_root: str,
    checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    max_files: int | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> DataFrame:
    """Look up pending rows again as soon as a page for their name arrives; returns the final ledger.

    ``stored`` are the fetches made before.  Each batch joins a log, and the rows
    that search for one of its names are resolved against all fetches of that name,
    stored, logged and new.  So a tier that isn't fetched again keeps its older page.
    The pages of a batch are saved once, as its lookup reads them several times.
    """
    store = LedgerStore(spark, f"{store_root.rstrip('/')}/ledger")
    log = LedgerStore(spark, f"{store_root.rstrip('/')}/fetches")
    if store.latest() is None:
        store.write(ledger.select(*LEDGER_COLUMNS), version=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        if store.is_complete(version):
            return
        log.write(batch.select(*stored.columns), version=batch_id + 1)
        names = log.read(batch_id + 1).select("request_key").distinct()
        pages = log.side_table(read_pages(newest_fetches(stored.unionByName(log.read_all()), names)), "pages")
        current = _before(store, version)
        rows = pending_rows(current).join(names, "request_key", "left_semi")
        results = store.side_table(Resolution(rows, pages, as_of, site).results(), "results")
        old = current.select("row_id", F.struct(*EDITABLE_COLUMNS).alias("old"))
        if not results.select("row_id", F.struct(*EDITABLE_COLUMNS).alias("new")).join(old, "row_id").where(~F.col("old").eqNullSafe(F.col("new"))).isEmpty():
            store.write(overwrite(current, results).select(*LEDGER_COLUMNS), version=version)

    run_batches(file_stream(spark, snapshots_path, snapshots_schema, max_files), handle, checkpoint)
    return store.read().select(*LEDGER_COLUMNS)
