"""The catalogue similarity join, checked against every (row, profile) pair."""

from __future__ import annotations

import pandas as pd

import small_tables as small
from touchline.functions.text import norm_key
from touchline.plans import jobs
from touchline.plans.enrich import catalog_results


def test_catalog_pairs(spark, scratch):
    folder = small.write(scratch)
    got = {(r["row_id"], r["profile_id"]): r["name_score"] for r in jobs.catalog_pairs(spark, folder).collect()}
    # Equal names score 3, a contained name 2, two shared words 1.
    assert got == {(1, 1): 3, (1, 2): 1, (2, 3): 3, (3, 3): 2, (3, 4): 2}


def test_match_key_pairs_count_what_catalog_pairs_lists(spark, scratch):
    folder = small.write(scratch)
    got = {(r["player_key"], r["name_key"]): (r["name_score"], r["rows"], r["profiles"]) for r in jobs.match_key_pairs(spark, folder).collect()}
    assert got["ana lima", "ana lima"] == (3, 1, 1) and got["nilsen", "bo nilsen"] == (2, 1, 1)
    assert sum(rows * profiles for _, rows, profiles in got.values()) == jobs.catalog_pairs(spark, folder).count()


def test_catalog_joins_collect_no_keys_on_the_driver(spark, scratch):
    folder = small.write(scratch)
    for job in (jobs.catalog_pairs, jobs.match_key_pairs, jobs.match_catalog):
        assert "BroadcastExchange" not in job(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_catalog_results_collect_no_keys_on_the_driver(spark, scratch):
    folder = small.write(scratch)
    results = catalog_results(jobs.typed_ledger(spark, folder), jobs.profiles(spark, folder))
    assert "BroadcastExchange" not in results._jdf.queryExecution().executedPlan().toString()


def test_match_catalog(spark, scratch):
    folder = small.write(scratch)
    got = {r["row_id"]: (r["profile_id"], r["total"], r["matched_club"], r["url"], r["value"]) for r in jobs.match_catalog(spark, folder).collect()}
    assert got == {
        1: (1, 43, "Club A", small.url(1), 1_000_000),
        2: (3, 31, "Norway", small.url(3), 5_000_000),
        3: (3, 33, "Club C", small.url(3), 5_000_000),
    }


def test_enrich_from_catalog_values(spark, scratch):
    got = {r["row_id"]: (r["url"], r["value"], r["status"]) for r in jobs.enrich_from_catalog(spark, small.write(scratch)).collect()}
    assert got[1] == (small.url(1), 1_000_000, "ok") and got[5] == ("", None, "not_found")


def match_keys(spark, names) -> dict:
    """Match keys of names, by the column function that has worked cases of its own."""
    rows = spark.createDataFrame([(n,) for n in {*names, ""} if n is not None], "s string")
    return {r[0]: r[1] for r in rows.select("s", norm_key("s")).collect()}


def test_enrich_from_catalog_overwrites_only_pending_rows(spark, odd):
    before = {r["row_id"]: r for r in jobs.typed_ledger(spark, odd).collect()}
    after = {r["row_id"]: r for r in jobs.enrich_from_catalog(spark, odd).collect()}
    pending = {r["row_id"] for r in jobs.pending_rows(spark, odd).collect()}
    assert set(after) == set(before)
    for row_id, row in after.items():
        assert (row["player"], row["squad"]) == (before[row_id]["player"], before[row_id]["squad"])
        if row_id not in pending:
            assert row == before[row_id]
        else:
            assert row["status"] in ("ok", "value_not_found", "not_found")


def test_resolve_squads_by_exact_keys(spark, odd):
    sheet = pd.read_parquet(f"{odd}/squad_sheet.parquet")
    clubs = pd.read_parquet(f"{odd}/club_directory.parquet")
    by_key: dict = {}
    names = [n for c in clubs.to_dict("records") for n in (c["club_name"], c["short_name"], *(c["aliases"] if c["aliases"] is not None else []))]
    names += list(pd.read_parquet(f"{odd}/squad_sheet.parquet")["squad"]) + list(pd.read_parquet(f"{odd}/value_ledger.parquet")["matched_club"])
    key_of = match_keys(spark, names)
    for c in clubs.to_dict("records"):
        names = [("club_name", 0, c["club_name"]), ("short_name", 1, c["short_name"])]
        names += [("alias", 2, a) for a in (c["aliases"] if c["aliases"] is not None else [])]
        for kind, rank, name in names:
            if name is None or name.strip().casefold() in ("", "nan", "none", "null"):
                continue
            by_key.setdefault(key_of[name], set()).add((rank, c["club_id"], kind))
    counts = sheet["squad"].value_counts()
    want = {}
    for squad, n in counts.items():
        if squad.strip().casefold() in ("", "nan", "none", "null"):
            continue
        hits = by_key.get(key_of[squad], set())
        best = min(hits) if hits else None
        want[squad] = (n, best[1] if best else None, best[2] if best else None, len({h[1] for h in hits}))
    got = {r["squad"]: (r["rows"], r["club_id"], r["matched_by"], r["clubs"]) for r in jobs.resolve_squads(spark, odd).collect()}
    assert got == want
    assert sum(1 for v in want.values() if v[1] is not None) > len(want) // 2


def test_club_value_totals(spark, odd):
    clubs = pd.read_parquet(f"{odd}/club_directory.parquet")
    by_key: dict = {}
    names = [n for c in clubs.to_dict("records") for n in (c["club_name"], c["short_name"], *(c["aliases"] if c["aliases"] is not None else []))]
    names += list(pd.read_parquet(f"{odd}/squad_sheet.parquet")["squad"]) + list(pd.read_parquet(f"{odd}/value_ledger.parquet")["matched_club"])
    key_of = match_keys(spark, names)
    for c in clubs.to_dict("records"):
        names = [(0, c["club_name"]), (1, c["short_name"])]
        names += [(2, a) for a in (c["aliases"] if c["aliases"] is not None else [])]
        for rank, name in names:
            if name is None or name.strip().casefold() in ("", "nan", "none", "null"):
                continue
            by_key.setdefault(key_of[name], set()).add((rank, c["club_id"]))
    want: dict = {}
    for r in jobs.typed_ledger(spark, odd).collect():
        if r["value"] is None:
            continue
        hits = by_key.get(key_of[r["matched_club"]])
        club = min(hits)[1] if hits else None
        n, total, top = want.get(club, (0, 0, None))
        want[club] = (n + 1, total + r["value"], r["value"] if top is None else max(top, r["value"]))
    got = {r["club_id"]: (r["players"], r["total_value"], r["max_value"]) for r in jobs.club_value_totals(spark, odd).collect()}
    assert got == want
