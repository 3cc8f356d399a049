"""Whole passes, the versioned store, CSV round trips and streaming merges."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

import small_tables as small
from touchline.operators import ledger as L
from touchline.plans import enrich as passes
from touchline.plans import jobs
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS
from touchline.sources.ledger_store import LedgerStore, read_ledger_csv, write_ledger_csv
from touchline.sources.roster import read_roster
from touchline.streaming import jobs as streams


def rows(df):
    return sorted(tuple(r) for r in df.select(*LEDGER_COLUMNS).collect())


def test_main_pass_equals_overwrite_of_resolved_rows(spark, odd):
    got = jobs.enrich_roster(spark, odd)
    led = jobs.typed_ledger(spark, odd)
    want = L.overwrite(led, jobs.resolve_rows(spark, odd))
    assert rows(got) == rows(want)
    assert rows(jobs.enrich_roster(spark, odd)) == rows(got)


def test_main_pass_from_a_blank_ledger_with_repair(spark, scratch):
    tables = small.write(scratch)
    pages = jobs.snapshots(spark, tables)
    blank = L.seed_ledger(jobs.typed_ledger(spark, tables).select("row_id", "player", "squad"), None)
    # The first lookup knows no page of this player; the repair pass does.
    first = pages.where("request_key <> 'Bo Nilsen'")
    store = LedgerStore(spark, f"{scratch}/ledger")
    plain = passes.run_main_pass(store, blank, first)
    assert {r["row_id"]: r["status"] for r in plain.ledger.collect()}[2] == ""
    fixed = passes.run_main_pass(LedgerStore(spark, f"{scratch}/other"), blank, first, export_path=f"{scratch}/out", repair=True)
    assert rows(fixed.ledger) == rows(plain.ledger)
    passes.run_backfill(store, pages)
    done = {r["row_id"]: (r["url"], r["value"], r["status"]) for r in store.read().collect()}
    assert done[2] == (small.url(21), 750_000, "ok") and done[3] == (small.url(31), 3_000_000, "ok")
    assert jobs.read_export(spark, f"{scratch}/out").count() == len(done)


def test_restart_finishes_like_an_uninterrupted_pass(spark, odd, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger")
    start = jobs.typed_ledger(spark, odd)
    store.write(start)
    snaps = jobs.snapshots(spark, odd)
    passes.run_restartable_pass(store, snaps, parts=4, stop_after=2)
    assert store.versions() == [1]
    # A crashed attempt: a version folder without its success marker.
    broken = f"{scratch}/ledger/v00000099.deadbeef"
    os.makedirs(broken)
    assert 99 not in store.versions()
    final = passes.run_restartable_pass(store, snaps, parts=4)
    assert rows(final) == rows(L.overwrite(start, jobs.resolve_rows(spark, odd)))


def test_backfill_changes_only_blank_cells(spark, odd):
    before = {r["row_id"]: r.asDict() for r in jobs.typed_ledger(spark, odd).collect()}
    after = {r["row_id"]: r.asDict() for r in jobs.backfill_ledger(spark, odd).collect()}
    assert set(after) == set(before)
    changed = 0
    for row_id, row in after.items():
        old = before[row_id]
        for c in EDITABLE_COLUMNS:
            if c == "status":
                continue
            old_blank = old[c] is None or str(old[c]).strip().casefold() in ("", "nan", "none", "null")
            if not old_blank:
                assert row[c] == old[c]
        changed += row != old
    assert changed > 0


def test_backfill_writes_no_version_without_change(spark, odd, scratch):
    store = LedgerStore(spark, scratch)
    led = jobs.typed_ledger(spark, odd)
    store.write(led)
    empty_pages = jobs.snapshots(spark, odd).where(F.lit(False))
    passes.run_backfill(store, empty_pages)
    assert store.versions() == [1]


def test_ledger_csv_round_trip(spark, odd, scratch):
    led = jobs.typed_ledger(spark, odd)
    write_ledger_csv(led, f"{scratch}/export")
    back = read_ledger_csv(spark, f"{scratch}/export")
    assert rows(back) == rows(led)
    text = jobs.read_export(spark, f"{scratch}/export")
    lines = [r["line"] for r in text.collect()]
    assert sorted(lines) == list(range(1, led.count() + 1))
    ordered = [int(r["row_id"]) for r in text.orderBy("line").collect()]
    assert ordered == sorted(ordered)
    first = open(sorted(p for p in (os.path.join(f"{scratch}/export", f) for f in os.listdir(f"{scratch}/export")) if p.endswith(".csv"))[0], encoding="utf-8").readline()
    assert first.strip() == "row_id,Player,Squad,Matched Club,Profile URL,Market Value (raw),Market Value (int),Updated At,Status"


def test_empty_ledger_csv_gives_empty_ledger(spark, scratch):
    path = f"{scratch}/empty.csv"
    open(path, "w").close()
    got = read_ledger_csv(spark, path)
    assert got.count() == 0 and got.columns == list(LEDGER_COLUMNS)


def test_roster_csv_keeps_quotes_newlines_and_padding(spark, scratch):
    # Made-up roster rows with awkward text.
    path = f"{scratch}/roster.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Rk,Name,Team,Age\n1,"  Ana ""Zé"" Lima ",Club A,20\n2,"Line\nBreak",,21\n3,NA, Club C ,22\n4,,Club D,23\n')
    got = [tuple(r) for r in read_roster(spark, path).orderBy("row_id").collect()]
    assert got == [(1, '  Ana "Zé" Lima ', "Club A"), (2, "Line\nBreak", ""), (3, "NA", " Club C "), (4, "", "Club D")]
    try:
        read_roster(spark, f"{scratch}/roster.xlsx")
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown format must be rejected")


def test_store_reads_only_complete_versions(spark, odd, scratch):
    store = LedgerStore(spark, scratch)
    led = jobs.typed_ledger(spark, odd)
    assert store.read() is None
    v1 = store.write(led)
    os.makedirs(f"{scratch}/v00000002.0badc0de")
    assert store.latest() == v1
    v3 = store.write(led.limit(5))
    assert v3 == 3 and store.read().count() == 5
    assert store.write(led, version=1) == 1 and store.read(1).count() == led.count()


def _drop(df, order, path, files):
    df.repartitionByRange(files, order).write.mode("append").parquet(path)


def test_result_stream_equals_batch_overwrite_after_restart(spark, odd, scratch):
    results = jobs.lookup_results(spark, odd)
    cut = results.approxQuantile("result_id", [0.5], 0.0)[0]
    start = jobs.typed_ledger(spark, odd)
    args = dict(results_path=f"{scratch}/in", results_schema=results.schema, ledger=start,
                store_root=f"{scratch}/ledger", checkpoint=f"{scratch}/cp", max_files=1)
    _drop(results.where(F.col("result_id") <= cut), "received_at", f"{scratch}/in", 3)
    streams.merge_result_stream(spark, **args)
    # Late arrivals and re-delivered copies land in the second drop.
    _drop(results.where(F.col("result_id") > cut).unionByName(results.limit(20)), "received_at", f"{scratch}/in", 3)
    final = streams.merge_result_stream(spark, **args)
    assert rows(final) == rows(jobs.apply_updates(spark, odd))


def test_summary_stream_counts_copies_once(spark, odd, scratch):
    results = jobs.lookup_results(spark, odd)
    args = dict(results_path=f"{scratch}/in", results_schema=results.schema, log_root=f"{scratch}/log",
                checkpoint=f"{scratch}/cp", max_files=2)
    timed = results.withColumn("_t", F.unix_micros("received_at"))
    cut = timed.approxQuantile("_t", [0.5], 0.0)[0]
    late_half = timed.where(F.col("_t") > cut).drop("_t")
    early_half = timed.where(F.col("_t") <= cut).drop("_t")
    # Later arrivals first, then earlier ones and some copies: order must not matter.
    _drop(late_half, "received_at", f"{scratch}/in", 3)
    streams.summarize_result_stream(spark, **args)
    _drop(early_half.unionByName(results.limit(50)), "received_at", f"{scratch}/in", 3)
    final = streams.summarize_result_stream(spark, **args)
    got = {(r["status"], r["source"]): (r["results"], r["rows"]) for r in final.collect()}
    pdf = pd.read_parquet(f"{odd}/lookup_results.parquet").drop_duplicates("result_id")
    want = {k: (len(g), g["row_id"].nunique()) for k, g in pdf.groupby(["status", "source"])}
    assert got == want
    from test_sql import duck
    from touchline.plans.sql import statements

    assert {(r[0], r[1]): (r[2], r[3]) for r in duck(odd, statements()["stream_run_summary"])} == want


def test_candidate_stream_keeps_newest_fetch(spark, odd, scratch):
    snaps = jobs.snapshots(spark, odd)
    cut = snaps.approxQuantile("snapshot_id", [0.5], 0.0)[0]
    args = dict(snapshots_path=f"{scratch}/in", snapshots_schema=snaps.schema, store_root=f"{scratch}/state",
                checkpoint=f"{scratch}/cp", max_files=2)
    # Arrival order differs from fetch order, so older fetches arrive late.
    _drop(snaps.where(F.col("snapshot_id") > cut), "fetched_at", f"{scratch}/in", 3)
    streams.stream_candidate_sets(spark, **args)
    _drop(snaps.where(F.col("snapshot_id") <= cut), "fetched_at", f"{scratch}/in", 3)
    got = streams.stream_candidate_sets(spark, **args)
    key = ["request_key", "tier", "pos", "name", "url", "value_raw"]
    want = jobs.extract_candidates(spark, odd)
    assert sorted(map(tuple, got.select(*key, F.array_join("labels", "|")).collect())) == sorted(
        map(tuple, want.select(*key, F.array_join("labels", "|")).collect())
    )


def test_retry_answers_rows_the_first_lookup_missed(spark, odd):
    snaps = jobs.snapshots(spark, odd)
    rows_ = L.pending_rows(jobs.typed_ledger(spark, odd))
    # Withhold every fetch of keys starting with a vowel from the first lookup.
    withheld = F.lower(F.substring("request_key", 1, 1)).isin("a", "e", "i", "o", "u")
    results, still = passes.with_retry(rows_, snaps.where(~withheld), snaps)
    once = jobs.resolve_rows(spark, odd)
    cols = ["row_id", "matched_club", "url", "value_raw", "value", "status", "source"]
    assert results.select("row_id").distinct().count() == results.count()
    assert sorted(results.select(*cols).collect()) == sorted(once.select(*cols).collect())
    assert still.count() == jobs.missing_rows(spark, odd).count()
