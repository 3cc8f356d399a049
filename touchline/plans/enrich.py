"""Whole passes over a ledger: main pass, restartable main pass, repair pass,
catalogue pass.

Every pass is one lazy plan per step; the only driver-side work is listing
ledger versions and deciding which step comes next.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import py_trim, wall_clock
from touchline.operators.catalog import CatalogMatch
from touchline.operators.ledger import (
    backfill_rows,
    fill_blanks,
    missing_rows,
    overwrite,
    pending_rows,
    run_summary,
)
from touchline.operators.match import DEFAULT_AS_OF, Resolution
from touchline.schemas import LEDGER_COLUMNS
from touchline.site import DEFAULT_SITE, SiteLayout
from touchline.sources.ledger_store import LedgerStore, write_ledger_csv
from touchline.sources.pages import read_pages


def resolve_rows(
    rows: DataFrame, snapshots: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, site: SiteLayout = DEFAULT_SITE
) -> Resolution:
    """Resolve rows (``row_id, player, squad, request_key``) against stored
    fetches: latest page per key and tier, candidates, scores, top 1 per tier,
    source choice and ledger cells."""
    return Resolution(rows, read_pages(snapshots), as_of, site)


def with_retry(
    rows: DataFrame,
    snapshots: DataFrame,
    retry_snapshots: DataFrame | None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    site: SiteLayout = DEFAULT_SITE,
) -> tuple[DataFrame, DataFrame]:
    """``(results, still_missing)``: a first lookup, then one more lookup of
    the rows it left unanswered, appended to the first results."""
    first = resolve_rows(rows, snapshots, as_of, site)
    results = first.results()
    unanswered = first.unanswered()
    if retry_snapshots is None:
        return results, unanswered
    second = resolve_rows(unanswered, retry_snapshots, as_of, site)
    return results.unionByName(second.results()), second.unanswered()


@dataclass
class PassOutput:
    ledger: DataFrame
    summary: DataFrame
    version: int | None = None


def enrich(
    ledger: DataFrame,
    snapshots: DataFrame,
    start_row: int = 1,
    columns: Iterable[str] | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    retry_snapshots: DataFrame | None = None,
    save: Callable[[DataFrame, str], DataFrame] | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> PassOutput:
    """Main pass as a plan: pending rows resolved, unanswered rows retried
    once, results written over the chosen columns.

    ``save`` materialises the results once (for example
    :meth:`LedgerStore.side_table`) so the merge and the summary share them.
    """
    rows = pending_rows(ledger, start_row)
    results, missing = with_retry(rows, snapshots, retry_snapshots, as_of, site)
    if save is not None:
        results = save(results, "results")
    new = overwrite(ledger, results, columns)
    return PassOutput(new.select(*LEDGER_COLUMNS), run_summary(results, missing))


def run_main_pass(
    store: LedgerStore,
    roster_ledger: DataFrame,
    snapshots: DataFrame,
    start_row: int = 1,
    columns: Iterable[str] | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    retry_snapshots: DataFrame | None = None,
    export_path: str | None = None,
    repair: bool = False,
    site: SiteLayout = DEFAULT_SITE,
) -> PassOutput:
    """Seed or resume, resolve, retry, overwrite, save a version, export CSV.

    With ``repair``, a repair pass over the incomplete rows follows before the
    export; it looks at the retry pages if there are any.

    ``roster_ledger`` is the blank ledger seeded from the roster; it is used
    only when the store holds no complete version yet (an existing ledger
    wins whole).
    """
    current = store.read()
    if current is None:
        store.write(roster_ledger)
        current = store.read()
    out = enrich(current, snapshots, start_row, columns, as_of, retry_snapshots, store.side_table, site)
    out.version = store.write(out.ledger)
    if repair:
        pages = snapshots if retry_snapshots is None else retry_snapshots
        run_backfill(store, pages, start_row, as_of=as_of, site=site)
        out.version = store.latest()
    saved = store.read(out.version)
    if export_path:
        write_ledger_csv(saved, export_path)
    out.ledger = saved
    return out


def fingerprint(*inputs: DataFrame | str | int | _dt.datetime | Iterable[str] | None) -> str:
    """A short name for the inputs of a run, so that saved parts of another run are never taken for its own.

    Tables of fetches count by the ids, times and outcomes of their rows, in any
    order; an id stands for the page it fetched.
    """
    digest = hashlib.sha256()
    for value in inputs:
        if isinstance(value, DataFrame):
            row = F.xxhash64("snapshot_id", "request_key", "tier", "fetched_at", "error")
            value = tuple(value.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())
        elif value is not None and not isinstance(value, (str, int, _dt.datetime)):
            value = sorted(value)
        digest.update(repr(value).encode() + b"\n")
    return digest.hexdigest()[:16]


def run_restartable_pass(
    store: LedgerStore,
    snapshots: DataFrame,
    start_row: int = 1,
    columns: Iterable[str] | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    parts: int = 16,
    stop_after: int | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> DataFrame:
    """Main pass in ``parts`` parts, each of which saves its results.

    Rows and the pages they ask for are dealt to parts by request key and saved
    once, so a run reads and parses each page once, however many parts there
    are.  One merge at the end writes the new ledger version.  A restart with
    the same inputs skips parts whose results are complete; other pages, rows,
    columns or times start anew, as does a pass over a newer version.  Results depend only
    on a row's player, squad and the pages, so the final ledger equals that of an
    uninterrupted pass.  ``stop_after`` ends the run after that many saved parts
    (a planned interruption) and returns the ledger as it was.
    """
    latest = store.latest()
    if latest is None:
        raise ValueError("the store holds no complete ledger version to start from")
    ledger = store.read(latest).select(*LEDGER_COLUMNS)
    columns = None if columns is None else list(columns)
    folder = f"{store.root}/_pass-{latest}-{fingerprint(snapshots, start_row, columns, as_of, parts)}"

    def by_part(df: DataFrame, name: str) -> DataFrame:
        side = LedgerStore(store.spark, f"{folder}/{name}")
        part = F.pmod(F.xxhash64("request_key"), F.lit(parts)).cast("int")
        side.write(df.withColumn("part", part), version=1, partition_by="part")
        return side.read(1)

    rows = by_part(pending_rows(ledger, start_row), "rows")
    requested = rows.select("request_key").distinct()
    pages = by_part(read_pages(snapshots).join(requested, "request_key", "left_semi"), "pages")
    results = LedgerStore(store.spark, f"{folder}/results")
    finished, saved = set(results.versions()), 0
    for part in range(parts):
        if part + 1 in finished:
            continue
        own_rows, own_pages = (df.where(F.col("part") == part).drop("part") for df in (rows, pages))
        results.write(Resolution(own_rows, own_pages, as_of, site).results(), version=part + 1)
        saved += 1
        if saved == stop_after:
            return ledger
    version = store.write(overwrite(ledger, results.read_all(), columns).select(*LEDGER_COLUMNS))
    return store.read(version).select(*LEDGER_COLUMNS)


def backfill(
    ledger: DataFrame,
    snapshots: DataFrame,
    start_row: int = 1,
    behind: int = 5,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    save: Callable[[DataFrame, str], DataFrame] | None = None,
    site: SiteLayout = DEFAULT_SITE,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Repair pass: the new ledger plus a ``_changed`` flag per row.

    Incomplete rows (or the given ``rows``) are looked up again; failed lookups
    and rows without a result change nothing; the rest fill only their blank cells.
    """
    rows = backfill_rows(ledger, start_row, behind) if rows is None else rows
    work = rows.withColumn("request_key", py_trim(F.col("player")))
    results = resolve_rows(work, snapshots, as_of, site).results()
    if save is not None:
        results = save(results, "results")
    return fill_blanks(ledger, results, changed_flag="_changed").select(*LEDGER_COLUMNS, "_changed")


def run_backfill(
    store: LedgerStore,
    snapshots: DataFrame,
    start_row: int = 1,
    behind: int = 5,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    site: SiteLayout = DEFAULT_SITE,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Repair pass on the latest version; a new version only if a row changed."""
    current = store.read()
    if current is None:
        raise ValueError("no complete ledger version to repair")
    new = backfill(current.select(*LEDGER_COLUMNS), snapshots, start_row, behind, as_of, store.side_table, site, rows)
    if new.where(F.col("_changed")).limit(1).count() == 0:
        return current.select(*LEDGER_COLUMNS)
    return store.read(store.write(new.drop("_changed"))).select(*LEDGER_COLUMNS)


@dataclass
class FullRun:
    """What a full run leaves: the ledger, counts by status and source, and how many rows each part touched."""

    ledger: DataFrame
    summary: DataFrame
    retried: int
    repaired: int


def full_run(
    store: LedgerStore,
    first_crawl: DataFrame,
    second_crawl: DataFrame,
    start_row: int = 1,
    columns: Iterable[str] | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    export_path: str | None = None,
    stop_after: str | None = None,
    site: SiteLayout = DEFAULT_SITE,
) -> FullRun | None:
    """Main pass, retry and repair as one run that can stop anywhere and go on.

    1. ``main``: pending rows are looked up in the first crawl.
    2. ``retry``: rows without a page there are looked up in the second crawl, and
       both sets of results are written over the ledger as a new version.
    3. ``repair``: incomplete rows of that version are looked up in the second
       crawl, and only their blank cells are filled; a new version follows if a
       row changed.

    Each part's results are saved once, in a folder named for the ledger version
    that the run started from and the fingerprint of its inputs.  A restart with
    the same inputs reads what is complete.  A new crawl has another fingerprint
    and starts a new run.  ``stop_after`` ends the run after the named part and
    returns None.
    """
    columns = None if columns is None else list(columns)
    name = fingerprint(first_crawl, second_crawl, start_row, columns, as_of)
    latest = store.latest()
    if latest is None:
        raise ValueError("the store holds no complete ledger version to start from")
    # The version written after the retry carries the version and the run it came from.
    tag = store.tag(latest) or ""
    applied = tag.startswith(name)
    start = int(tag.removeprefix(name + "from")) if applied else latest
    parts = LedgerStore(store.spark, f"{store.root}/_run-{start}-{name}")

    def part(number: int, make: Callable[[], DataFrame]) -> DataFrame:
        if not parts.is_complete(number):
            parts.write(make(), version=number)
        return parts.read(number)

    rows = pending_rows(store.read(start).select(*LEDGER_COLUMNS), start_row)
    main = part(1, lambda: resolve_rows(rows, first_crawl, as_of, site).results())
    if stop_after == "main":
        return None
    unanswered = rows.join(main.select("row_id"), "row_id", "left_anti")
    retry = part(2, lambda: resolve_rows(unanswered, second_crawl, as_of, site).results())
    results = main.unionByName(retry)
    if not applied:
        merged = overwrite(store.read(start).select(*LEDGER_COLUMNS), results, columns)
        latest = store.write(merged.select(*LEDGER_COLUMNS), tag=f"{name}from{start}")
    if stop_after == "retry":
        return None

    current = store.read(latest).select(*LEDGER_COLUMNS)
    new = part(3, lambda: backfill(current, second_crawl, start_row, as_of=as_of, site=site))
    repaired = new.where("_changed").count()
    ledger = store.read(store.write(new.drop("_changed"))).select(*LEDGER_COLUMNS) if repaired else current
    if export_path:
        write_ledger_csv(ledger, export_path)
    missing = rows.join(results.select("row_id"), "row_id", "left_anti")
    return FullRun(ledger, run_summary(results, missing), retry.count(), repaired)


def catalog_results(ledger: DataFrame, profiles: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One result per pending ledger row from the best catalogue profile."""
    rows = pending_rows(ledger).select("row_id", "player", F.coalesce(F.col("squad"), F.lit("")).alias("squad"))
    best = CatalogMatch(rows, profiles).best()
    matched = rows.join(best.select("row_id", "matched_club", "url", "value_raw", "value").hint("merge"), "row_id", "left")
    found = F.col("url").isNotNull()
    return matched.select(
        "row_id",
        F.coalesce("matched_club", F.lit("")).alias("matched_club"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("value_raw", F.lit("")).alias("value_raw"),
        F.col("value"),
        wall_clock(as_of).alias("updated_at"),
        F.when(~found, F.lit("not_found"))
        .when(F.col("value_raw") != "", F.lit("ok"))
        .otherwise(F.lit("value_not_found"))
        .alias("status"),
    )


def enrich_from_catalog(
    ledger: DataFrame,
    profiles: DataFrame,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    save: Callable[[DataFrame, str], DataFrame] | None = None,
) -> PassOutput:
    """Catalogue pass: pending rows matched to their best profile, written
    over all six editable columns, with counts of results by status."""
    results = catalog_results(ledger, profiles, as_of)
    if save is not None:
        results = save(results, "results")
    new = overwrite(ledger, results).select(*LEDGER_COLUMNS)
    summary = results.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    return PassOutput(new, summary)
