"""Answers carried to other rosters, reports on a ledger, whole runs and streams of fetches, with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import small_tables as small
from test_history_and_duplicates import FETCHES, day, fetch
from touchline.operators import carry
from touchline.operators import ledger as L
from touchline.plans import enrich as passes
from touchline.plans import jobs
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA
from touchline.sources.ledger_store import LedgerStore, read_ledger_csv
from touchline.sources.roster import read_roster
from touchline.streaming import jobs as streams
from touchline.streaming import live

AT = dt.datetime(2024, 5, 1)


def ledger(spark, *rows):
    """Rows of (row_id, player, squad), with a url, a value and a time where given."""
    full = [(i, p, s, "C" if u else "", u, "€5m" if v else "", v, t, "ok" if v else "") for i, p, s, u, v, t in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def cells(df):
    return sorted((tuple(r) for r in df.select(*LEDGER_COLUMNS).collect()), key=str)


def test_older_answers_go_to_the_same_players(spark, scratch):
    path = f"{scratch}/older.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write('Who,Team,Link,Worth,Seen\n"Ána  Lima",club a,u1,5,2024-01-01 00:00:00\nana lima,Club A,u2,6,2024-01-01 00:00:00\n'
                   "Ana Lima,CLUB A,u3,7,\nBo,nan,u4,8,\nBo,Club B,,9,\n,Club C,u5,1,\nCy,Club C,u6,x,\n")
    older = read_ledger_csv(spark, path, {"Who": "player", "Team": "squad", "Link": "url", "Worth": "value", "Seen": "updated_at"})
    roster = [(1, "ANA LIMA", "Club A"), (2, "Ana Lima", "Club B"), (3, "bo", ""), (4, "Bo", None), (5, None, "Club C"), (6, "Cy", "Club C"), (7, "Bo", "Club B")]
    found = carry.carry_over(spark.createDataFrame(roster, "row_id long, player string, squad string"), older)
    # Equal times go to the later record.
    assert {r["row_id"]: (r["url"], r["value"]) for r in found.collect()} == {
        1: ("u2", 6), 2: ("", None), 3: ("u4", 8), 4: ("u4", 8), 5: ("", None), 6: ("", None), 7: ("", None)
    }


def test_known_rows_keep_their_answers(spark):
    old = ledger(spark, (1, "Ana", "A", "u1", 5, AT), (2, "Bo", "B", "u2", 5, AT), (3, "Cy", "nan", "", None, None), (9, "Gone", "", "u9", 5, AT))
    roster = spark.createDataFrame([(1, " ÁNA", "a"), (2, "Bo", "C"), (3, "Cy", None), (4, "New", "N"), (5, "nan", "N")], "row_id long, player string, squad string")
    kept = carry.keep_known(roster, old)
    assert {r["row_id"]: (r["known"], r["player"], r["url"]) for r in kept.collect()} == {
        1: (True, " ÁNA", "u1"), 2: (False, "Bo", ""), 3: (True, "Cy", ""), 4: (False, "New", ""), 5: (False, "nan", "")
    }
    assert sorted(r["row_id"] for r in carry.rows_to_look_up(kept).collect()) == [2, 4]


def test_a_synced_ledger_needs_no_second_sync(spark, odd):
    new = jobs.sync_roster(spark, odd)
    assert new.count() == jobs.sheet(spark, odd).count()
    again = carry.keep_known(jobs.sheet(spark, odd), new)
    assert cells(again) == cells(new) and again.where("NOT known").count() == 0


def test_matches_with_equals_are_listed(spark, scratch):
    found = {r["row_id"]: tuple(r)[3:] for r in jobs.review_matches(spark, small.write(scratch)).collect()}
    # Both players of that name have the same scores, as the row names no squad.
    assert found == {7: (small.url(61), 3, 0, [small.url(62)])}


@pytest.fixture()
def two_crawls(spark, scratch):
    """The second crawl has the pages of one more player and a value that was missing."""
    pages = jobs.snapshots(spark, small.write(scratch))
    first = pages.where("request_key NOT IN ('Bo Nilsen', 'Flo Tie')")
    valued = small.page(small.record("Ana Lima", 12, ["Club A"], "€4m"))
    second = pages.where("request_key = 'Bo Nilsen'").unionByName(
        spark.createDataFrame([(90, "Ana Lima", "primary", f"{small.SITE}/find", valued, None, day(9))], FETCHES).select(*pages.columns)
    )
    return jobs.typed_ledger(spark, scratch), first, second


def test_a_full_run_may_stop_after_any_part(spark, scratch, two_crawls):
    start, first, second = two_crawls
    results = {}
    for stop in (None, "main", "retry"):
        store = LedgerStore(spark, f"{scratch}/{stop}")
        store.write(start)
        if stop:
            assert passes.full_run(store, first, second, stop_after=stop) is None
        out = passes.full_run(store, first, second, export_path=f"{scratch}/{stop}-export")
        results[stop] = cells(out.ledger)
        assert (out.retried, out.repaired, store.latest()) == (1, 1, 3)
        assert jobs.read_export(spark, f"{scratch}/{stop}-export").count() == start.count()
    assert results[None] == results["main"] == results["retry"]
    done = {r[0]: (r[4], r[6], r[8]) for r in results[None]}
    # Looked up in the first crawl, repaired from the second; found in the second only; never found.
    assert done[1] == (small.url(12), 4_000_000, "ok") and done[2] == (small.url(21), 750_000, "ok") and done[7] == ("", None, "")
    assert cells(passes.full_run(store, first, second).ledger) == results[None]


def test_a_second_crawl_is_a_new_pass(spark, scratch, two_crawls):
    start, first, second = two_crawls
    store = LedgerStore(spark, f"{scratch}/restartable")
    store.write(start)
    passes.run_restartable_pass(store, first, parts=2, stop_after=1)
    # Other pages mustn't go on with the parts saved above.
    once = passes.run_restartable_pass(store, second, parts=2)
    want = L.overwrite(start, passes.resolve_rows(L.pending_rows(start), second).results())
    assert cells(once) == cells(want)
    twice = passes.run_restartable_pass(store, first, parts=2)
    assert cells(twice) == cells(L.overwrite(want, passes.resolve_rows(L.pending_rows(start), first).results()))


def drop(df, folder):
    df.repartition(2).write.mode("append").parquet(folder)


def test_values_of_known_profiles_are_renewed(spark, scratch):
    start = ledger(spark, (1, "A", "", small.url(7), 1, AT), (2, "B", "", small.url(8), 2, AT), (3, "C", "", "", None, None))
    fetches = [fetch(1, day(3), (7, "€3m"), (8, "-")), fetch(2, day(5, 1), (7, "€5m"), (7, "€6m")), fetch(3, day(4), (7, "€4m")), fetch(4, day(9), error="URLError")]
    table = spark.createDataFrame(fetches, FETCHES)
    args = dict(snapshots_path=f"{scratch}/in", snapshots_schema=table.schema, ledger=start, max_files=1)
    drop(table.where("snapshot_id IN (2, 4)"), f"{scratch}/in")
    live.refresh_values(spark, **args, store_root=f"{scratch}/all", checkpoint=f"{scratch}/cp")
    versions = LedgerStore(spark, f"{scratch}/all").versions()
    drop(table.where("snapshot_id < 4"), f"{scratch}/in")
    found = live.refresh_values(spark, **args, store_root=f"{scratch}/all", checkpoint=f"{scratch}/cp")
    # Older and repeated fetches that arrive late change nothing, so they write no version.
    assert LedgerStore(spark, f"{scratch}/all").versions() == versions
    want = {tuple(r) for r in start.where("row_id > 1").collect()} | {(1, "A", "", "C", small.url(7), "€5m", 5_000_000, dt.datetime(2024, 1, 6, 1), "ok")}
    assert {tuple(r) for r in found.collect()} == want
    masked = live.refresh_values(spark, **args, store_root=f"{scratch}/mask", checkpoint=f"{scratch}/cp2", columns=["value"])
    assert {tuple(r)[4:] for r in masked.where("row_id = 1").collect()} == {(small.url(7), "€5m", 5_000_000, AT, "ok")}


def test_arriving_pages_answer_their_rows(spark, scratch, two_crawls):
    start, first, second = two_crawls
    args = dict(snapshots_path=f"{scratch}/in", snapshots_schema=second.schema, stored=first, ledger=start, store_root=f"{scratch}/live", checkpoint=f"{scratch}/cp", max_files=1)
    drop(second.where("request_key = 'Ana Lima'"), f"{scratch}/in")
    live.live_enrichment(spark, **args)
    drop(second, f"{scratch}/in")
    found = live.live_enrichment(spark, **args)
    rows = L.pending_rows(start).join(second.select("request_key").distinct(), "request_key", "left_semi")
    assert cells(found) == cells(L.overwrite(start, passes.resolve_rows(rows, first.unionByName(second)).results()))


def test_a_batch_looks_up_pages_of_its_own_names_alone(spark, scratch, two_crawls, monkeypatch):
    start, first, second = two_crawls
    seen = []

    class Watched(live.Resolution):
        def __init__(self, rows, pages, *more):
            seen.append((pages.inputFiles(), {r[0] for r in pages.select("request_key").collect()}))
            super().__init__(rows, pages, *more)

    monkeypatch.setattr(live, "Resolution", Watched)
    drop(second.where("request_key = 'Ana Lima'").coalesce(1), f"{scratch}/in")
    live.live_enrichment(spark, f"{scratch}/in", second.schema, first, start, f"{scratch}/live", f"{scratch}/cp")
    [(files, names)] = seen
    assert names == {"Ana Lima"}
    assert files and all("/_side/pages" in file for file in files)


def test_the_result_stream_respects_its_column_mask(spark):
    state = streams.start_state(ledger(spark, (1, "A", "", "u1", 5, AT)))
    batch = spark.createDataFrame(
        [(1, 1, "New", "u2", "€9m", "2024-06-01 00:00:00", "ok", AT)],
        "result_id long, row_id long, matched_club string, url string, value_raw string, updated_at string, status string, received_at timestamp",
    )
    row = streams.merge_newest(state, batch, ["url", "value"]).first()
    assert [row[c] for c in EDITABLE_COLUMNS] == ["C", "u2", "€5m", 9_000_000, AT, "ok"]


def test_a_roster_may_have_its_own_row_numbers(spark, scratch):
    path = f"{scratch}/roster.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("row_id,record,Player,Squad\n7,x,Ana,A\n7,y,Bo,B\n")
    assert sorted(map(tuple, read_roster(spark, path).collect())) == [(1, "Ana", "A"), (2, "Bo", "B")]


def test_requests_go_to_the_site_of_most_links(spark, scratch):
    start = ledger(spark, (1, "A b", "", "https://z.test/x", 1, AT), (2, "B", "", small.url(1), 1, AT), (3, "C", "", small.url(2), 1, AT))
    L_text = start.select("row_id", "player", "squad", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in EDITABLE_COLUMNS])
    L_text.write.parquet(f"{scratch}/value_ledger.parquet")
    urls = {r["request_key"]: r["url"] for r in jobs.plan_requests(spark, scratch).collect()}
    assert urls["A b"].startswith(small.SITE + "/") and urls["A b"].endswith("=A+b")
    L_text.withColumn("url", F.lit("")).write.parquet(f"{scratch}/first/value_ledger.parquet")
    with pytest.raises(ValueError):
        jobs.plan_requests(spark, f"{scratch}/first")
    assert jobs.plan_requests(spark, f"{scratch}/first", "https://q.test").where("url LIKE 'https://q.test/%'").count() == 3
