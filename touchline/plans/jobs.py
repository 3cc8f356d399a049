"""Ready-made jobs over a folder of stored tables.

Each function takes a session and the folder holding the stored Parquet
tables (``squad_sheet``, ``value_ledger``, ``search_snapshots``,
``player_profiles``, ``lookup_results``) and returns the job's result as a
lazy DataFrame.  Jobs that save state (ledger versions, exports, quarantine
tables) write under a fresh run folder inside the cluster's shared
``spark.checkpoint.dir`` and return what they wrote, read back.

The fixed ``as_of`` stamps every result of a run with one time, so reruns
over the same inputs are identical.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import carry, clean, clubs, crawl, duplicates, extract, history, ledger, nested, reports
from touchline.operators.catalog import CatalogMatch, roster_rows
from touchline.operators.match import DEFAULT_AS_OF, extract_candidates as both_tiers
from touchline.plans import enrich as passes
from touchline.schemas import LEDGER_COLUMNS
from touchline.sources import pages as page_source
from touchline.sources.ledger_store import LedgerStore, type_ledger, write_ledger_csv
from touchline.sources.roster import select_identity as bind_identity
from touchline.sources.tables import load, materialize, number_records, scratch_root

AS_OF = DEFAULT_AS_OF


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's state inside the shared checkpoint folder."""
    return f"{scratch_root(spark).rstrip('/')}/touchline/{job}/{uuid.uuid4().hex}"


def sheet(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "squad_sheet")


def ledger_text(spark: SparkSession, folder: str) -> DataFrame:
    """The saved ledger as stored: every editable cell as text."""
    return load(spark, folder, "value_ledger")


def typed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return type_ledger(ledger_text(spark, folder))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "search_snapshots")


def later_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "later_snapshots")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "player_profiles")


def lookup_results(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "lookup_results")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_source.read_pages(snapshots(spark, folder))


def resolution(spark: SparkSession, folder: str):
    rows = ledger.pending_rows(typed_ledger(spark, folder))
    return passes.resolve_rows(rows, snapshots(spark, folder), AS_OF)


def newest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Newest lookup result per row, in ledger types."""
    return ledger.typed_results(ledger.newest_per_row(lookup_results(spark, folder)))


# ------------------------------------------------------------ column cleaning


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_names(sheet(spark, folder), {"player": "player_key", "squad": "squad_key"})


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_labels(profiles(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_amounts(ledger_text(spark, folder))


def null_blanks(spark: SparkSession, folder: str) -> DataFrame:
    return clean.null_blanks(ledger_text(spark, folder).select(*LEDGER_COLUMNS))


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    return clean.strip_markup(snapshots(spark, folder))


def repair_money_text(spark: SparkSession, folder: str) -> DataFrame:
    return clean.repair_money_text(snapshots(spark, folder))


def select_identity(spark: SparkSession, folder: str) -> DataFrame:
    return bind_identity(sheet(spark, folder))


# ----------------------------------------------------------------- extraction


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages(spark, folder)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return extract.split_rows(pages(spark, folder))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).select("request_key", "pos", "row_html")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_links(_records(spark, folder))


def extract_labels(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_labels(_records(spark, folder))


def extract_values(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_values(_records(spark, folder))


def extract_nested(spark: SparkSession, folder: str) -> DataFrame:
    return nested.extract_nested(pages(spark, folder))


def extract_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return both_tiers(pages(spark, folder))


def reconcile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.reconcile_candidates(extract_candidates(spark, folder), profiles(spark, folder))


# ------------------------------------------------------------------- crawling


def plan_requests(spark: SparkSession, folder: str, site_origin: str | None = None) -> DataFrame:
    """Search URLs for the pending rows.

    They are on the site ``site_origin`` (scheme and host), by default the one that
    most of the ledger's links lead to; a ledger without links needs it given.
    """
    table = typed_ledger(spark, folder)
    site_origin = site_origin or crawl.usual_origin(table)
    if site_origin is None:
        raise ValueError("the ledger has no link yet, so site_origin must name the site")
    return crawl.plan_requests(ledger.pending_rows(table), site_origin)


def fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.fetch_backlog(ledger.pending_rows(typed_ledger(spark, folder)), pages(spark, folder))


def escalation_list(spark: SparkSession, folder: str) -> DataFrame:
    res = resolution(spark, folder)
    return crawl.escalation_list(res.rows, res.primary, res.pages)


# ----------------------------------------------------------- ledger selection


def seed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a ledger from the roster into a new, empty store; returns it."""
    store = LedgerStore(spark, run_folder(spark, "seed_ledger"))
    existing = store.read()
    seeded = ledger.seed_ledger(sheet(spark, folder), existing)
    if existing is None:
        store.write(seeded)
    return store.read().select(*LEDGER_COLUMNS)


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.pending_rows(typed_ledger(spark, folder))


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.backfill_rows(ledger_text(spark, folder))


def validate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of ledger rows breaking a rule; clean and quarantined rows
    are saved side by side in the run folder."""
    root = run_folder(spark, "validate_ledger")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    clean_rows, bad = ledger.split_valid(ledger_text(spark, folder), sheet(spark, folder), save)
    save(clean_rows, "clean")
    return bad


def ledger_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_coverage(sheet(spark, folder), ledger_text(spark, folder))


# --------------------------------------------------------------------- merges


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.overwrite(typed_ledger(spark, folder), newest_results(spark, folder)).select(*LEDGER_COLUMNS)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.fill_blanks(typed_ledger(spark, folder), newest_results(spark, folder)).select(*LEDGER_COLUMNS)


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.latest_results(lookup_results(spark, folder))


# ------------------------------------------------------------------- matching


def attach_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).attached()


def match_names(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).scored_rows().select("row_id", "tier", "pos", "name_score")


def best_label(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).scored_rows().select("row_id", "tier", "pos", "club_score", "matched_club")


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).best_rows()


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).chosen_rows()


def classify_results(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).results()


def resolve_rows(spark: SparkSession, folder: str) -> DataFrame:
    return resolution(spark, folder).results()


def isolate_errors(spark: SparkSession, folder: str) -> DataFrame:
    return (
        resolution(spark, folder)
        .results()
        .where(F.col("source") == "error")
        .select("row_id", "status", "matched_club", "url", "value_raw", "value", "updated_at")
    )


def missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pending rows without a result: those whose key has no stored page
    (every other row gets exactly one result, errors included)."""
    res = resolution(spark, folder)
    return res.unanswered().select("row_id", "request_key").orderBy("row_id")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    res = resolution(spark, folder)
    return ledger.run_summary(res.results(), res.unanswered())


# ------------------------------------------------------------------ catalogue


def resolve_squads(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.resolve_squads(sheet(spark, folder), load(spark, folder, "club_directory"))


def club_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.club_value_totals(typed_ledger(spark, folder), load(spark, folder, "club_directory"))


def catalog_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogMatch(roster_rows(sheet(spark, folder)), profiles(spark, folder)).pairs()


def match_key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue matches per distinct match key, with the rows and profiles behind each."""
    return CatalogMatch(roster_rows(sheet(spark, folder)), profiles(spark, folder)).counted_key_pairs()


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    best = CatalogMatch(roster_rows(sheet(spark, folder)), profiles(spark, folder)).best()
    return best.select("row_id", "profile_id", "total", "matched_club", "url", "value_raw", "value")


def enrich_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue pass over the stored ledger, saved as a new ledger version
    with its summary by status beside it."""
    root = run_folder(spark, "enrich_from_catalog")
    store = LedgerStore(spark, f"{root}/ledger")
    store.write(typed_ledger(spark, folder))
    out = passes.enrich_from_catalog(store.read(), profiles(spark, folder), AS_OF, save=store.side_table)
    version = store.write(out.ledger)
    out.summary.write.parquet(f"{root}/summary")
    return store.read(version).select(*LEDGER_COLUMNS)


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The site's profiles with those that regional editors added."""
    return duplicates.whole_catalogue(profiles(spark, folder), load(spark, folder, "regional_profiles"))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.profile_duplicates(catalogue(spark, folder), load(spark, folder, "club_directory"))


def merge_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.merge_profiles(catalogue(spark, folder), profile_duplicates(spark, folder))


# -------------------------------------------------------------------- reports


def every_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fetches of both crawls."""
    return snapshots(spark, folder).unionByName(later_snapshots(spark, folder))


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.value_history(every_fetch(spark, folder))


def club_value_history(spark: SparkSession, folder: str) -> DataFrame:
    periods = materialize(value_history(spark, folder), "value-history")
    return history.club_value_history(periods, profiles(spark, folder), load(spark, folder, "club_directory"))


def player_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.player_totals(sheet(spark, folder), typed_ledger(spark, folder))


def review_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_matches(resolution(spark, folder))


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that a main pass over the stored ledger fills, changes or erases."""
    return reports.ledger_changes(typed_ledger(spark, folder), enrich_roster(spark, folder))


def fair_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.FairValues(sheet(spark, folder), typed_ledger(spark, folder)).rated()


# --------------------------------------------------------------- whole passes


def enrich_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Main pass: bind the roster, resume from the stored ledger (it wins over
    the roster), resolve, overwrite, save a version and export CSV."""
    root = run_folder(spark, "enrich_roster")
    store = LedgerStore(spark, f"{root}/ledger")
    roster = bind_identity(sheet(spark, folder))
    seeded = ledger.seed_ledger(roster, typed_ledger(spark, folder))
    out = passes.run_main_pass(store, seeded, snapshots(spark, folder), as_of=AS_OF, export_path=f"{root}/export")
    out.summary.write.parquet(f"{root}/summary")
    return out.ledger.select(*LEDGER_COLUMNS)


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Main pass over the first crawl, retry and repair with the second one.

    The final ledger is exported as CSV, with the run's counts beside it.
    """
    root = run_folder(spark, "full_run")
    store = LedgerStore(spark, f"{root}/ledger")
    store.write(ledger.seed_ledger(bind_identity(sheet(spark, folder)), typed_ledger(spark, folder)))
    out = passes.full_run(store, snapshots(spark, folder), later_snapshots(spark, folder), as_of=AS_OF, export_path=f"{root}/export")
    counts = out.summary.withColumns({"retried": F.lit(out.retried), "repaired": F.lit(out.repaired)})
    counts.write.parquet(f"{root}/summary")
    return out.ledger


def sync_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the saved ledger up to date with the roster: look up new and changed rows only.

    The new ledger is saved as a version after the old one and exported as CSV,
    with counts of the rows looked up beside it.
    """
    root = run_folder(spark, "sync_roster")
    store = LedgerStore(spark, f"{root}/ledger")
    store.write(typed_ledger(spark, folder))
    kept = carry.keep_known(sheet(spark, folder), store.read())
    found = passes.resolve_rows(carry.rows_to_look_up(kept), snapshots(spark, folder), AS_OF)
    results = store.side_table(found.results(), "results")
    new = store.read(store.write(ledger.overwrite(kept.drop("known"), results).select(*LEDGER_COLUMNS)))
    write_ledger_csv(new, f"{root}/export")
    ledger.run_summary(results, found.unanswered()).write.parquet(f"{root}/summary")
    return new


def restart_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """A main pass in three parts, stopped after the first one's results are
    saved and then restarted; the restart reads only complete versions."""
    store = LedgerStore(spark, run_folder(spark, "restart_enrichment"))
    store.write(typed_ledger(spark, folder))
    passes.run_restartable_pass(store, snapshots(spark, folder), as_of=AS_OF, parts=3, stop_after=1)
    return passes.run_restartable_pass(store, snapshots(spark, folder), as_of=AS_OF, parts=3)


def backfill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Repair pass over the saved ledger, of the rows that ``backfill_rows`` lists."""
    store = LedgerStore(spark, run_folder(spark, "backfill_ledger"))
    store.write(typed_ledger(spark, folder))
    return passes.run_backfill(store, snapshots(spark, folder), as_of=AS_OF, rows=backfill_rows(spark, folder))


def write_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Save the typed ledger as a new version and a headed CSV export, then
    read the export back as text records numbered from 1."""
    root = run_folder(spark, "write_ledger")
    store = LedgerStore(spark, f"{root}/ledger")
    version = store.write(typed_ledger(spark, folder))
    write_ledger_csv(store.read(version), f"{root}/export")
    return read_export(spark, f"{root}/export")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A ledger CSV export as text records, ``line`` numbering them from 1."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    text = raw.toDF(*LEDGER_COLUMNS)
    numbered = number_records(text, "line")
    return numbered.select("line", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LEDGER_COLUMNS])
