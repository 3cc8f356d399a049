"""Ledger selection, keyed merges, validation and coverage."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from touchline.functions.money import parse_amount
from touchline.operators import ledger as L
from touchline.plans import jobs
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS

BLANKS = ("", "nan", "none", "null")



_AMOUNTS: dict = {}


def amount_of(spark, text):
    """Amount of a money text, by the column function that has worked cases of its own."""
    if not _AMOUNTS:
        tables = [f"{data_dir(d)}/{t}.parquet" for d in ("odd", "sf0.001", "sf0.01") for t in ("lookup_results", "value_ledger")]
        for path in tables:
            found = spark.read.parquet(path).select("value_raw", parse_amount("value_raw")).distinct().collect()
            _AMOUNTS.update({r[0]: r[1] for r in found})
    return _AMOUNTS[text]


def blank(v) -> bool:
    return v is None or str(v).strip().casefold() in BLANKS


def whole(v):
    import re

    return int(re.match(r"^([0-9]+)", v).group(1)) if v is not None and re.fullmatch(r"[0-9]+(\.0+)?", v) else None


def ts(v):
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if v and len(v) == 19 else None
    except ValueError:
        return None


def newest(folder):
    res = pd.read_parquet(f"{folder}/lookup_results.parquet")
    res = res.sort_values(["received_at", "result_id"]).drop_duplicates("row_id", keep="last")
    return {r["row_id"]: r for r in res.to_dict("records")}


def test_pending_and_backfill_rows(spark, odd):
    led = pd.read_parquet(f"{odd}/value_ledger.parquet")
    want = {r["row_id"]: r["player"].strip() for r in led.to_dict("records") if r["player"].lower() not in ("", "nan")}
    got = {r["row_id"]: r["request_key"] for r in jobs.pending_rows(spark, odd).collect()}
    assert got == want
    later = {r["row_id"] for r in L.pending_rows(jobs.typed_ledger(spark, odd), 700).collect()}
    assert later == {k for k in want if k >= 700}
    want_b = {
        r["row_id"] for r in led.to_dict("records") if not blank(r["player"]) and (blank(r["url"]) or blank(r["value"]))
    }
    got_b = {r["row_id"] for r in jobs.backfill_rows(spark, odd).collect()}
    assert got_b == want_b
    look_back = {r["row_id"] for r in L.backfill_rows(jobs.ledger_text(spark, odd), 700, 5).collect()}
    assert look_back == {k for k in want_b if k >= 695}


def test_apply_updates_overwrites_chosen_columns(spark, odd):
    base = {r["row_id"]: r.asDict() for r in jobs.typed_ledger(spark, odd).collect()}
    new = newest(odd)
    got = {r["row_id"]: r.asDict() for r in jobs.apply_updates(spark, odd).collect()}
    assert set(got) == set(base)
    for row_id, row in got.items():
        old = base[row_id]
        if row_id not in new:
            assert row == old
            continue
        n = new[row_id]
        want = dict(old, matched_club=n["matched_club"], url=n["url"], value_raw=n["value_raw"],
                    value=amount_of(spark, n["value_raw"]), updated_at=ts(n["updated_at"]), status=n["status"])
        assert row == want
    only_url = L.overwrite(jobs.typed_ledger(spark, odd), jobs.newest_results(spark, odd), ["url", "bogus"])
    for r in only_url.collect():
        old = base[r["row_id"]]
        for c in LEDGER_COLUMNS:
            if c != "url":
                assert r[c] == old[c]


def test_fill_missing_fills_only_blank_cells(spark, odd):
    base = {r["row_id"]: r.asDict() for r in jobs.typed_ledger(spark, odd).collect()}
    new = newest(odd)
    got = {r["row_id"]: r.asDict() for r in jobs.fill_missing(spark, odd).collect()}
    assert set(got) == set(base)
    for row_id, row in got.items():
        old = base[row_id]
        n = new.get(row_id)
        if n is None or n["source"] == "error":
            assert row == old
            continue
        incoming = dict(matched_club=n["matched_club"], url=n["url"], value_raw=n["value_raw"],
                        value=amount_of(spark, n["value_raw"]), updated_at=ts(n["updated_at"]), status=n["status"])
        want = dict(old)
        for c in EDITABLE_COLUMNS:
            if blank(old[c]):
                want[c] = incoming[c]
        if not blank(want["value_raw"]):
            want["status"] = "ok"
        elif not blank(want["url"]):
            want["status"] = "value_not_found"
        assert row == want
        for c in EDITABLE_COLUMNS:
            if c != "status" and not blank(old[c]):
                assert row[c] == old[c]


def test_merges_are_idempotent(spark, odd):
    led = jobs.typed_ledger(spark, odd)
    res = jobs.newest_results(spark, odd)
    once = L.overwrite(led, res).select(*LEDGER_COLUMNS)
    assert sorted(L.overwrite(once, res).select(*LEDGER_COLUMNS).collect()) == sorted(once.collect())
    filled = L.fill_blanks(led, res).select(*LEDGER_COLUMNS)
    assert sorted(L.fill_blanks(filled, res).select(*LEDGER_COLUMNS).collect()) == sorted(filled.collect())


def test_latest_results(spark, odd):
    res = pd.read_parquet(f"{odd}/lookup_results.parquet")
    new = newest(odd)
    attempts = res.drop_duplicates("result_id").groupby("row_id").size()
    got = {r["row_id"]: r for r in jobs.latest_results(spark, odd).collect()}
    assert set(got) == set(new)
    for row_id, r in got.items():
        n = new[row_id]
        assert r["result_id"] == n["result_id"]
        assert r["value"] == amount_of(spark, n["value_raw"])
        assert r["attempts"] == attempts[row_id]
        assert r["late"] == ((n["received_at"] - n["emitted_at"]) > pd.Timedelta(hours=1))


def test_clean_rows_are_found_from_the_saved_quarantine(spark, scratch):
    from touchline.operators.ledger import split_valid
    from touchline.schemas import LEDGER_COLUMNS

    def save(table, name):
        table.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    cells = ("a", "b", "", "", "€5m", "5000000", "2025-01-01 00:00:00")
    text = spark.createDataFrame([(1, *cells, "ok"), (2, *cells, "bad")], "row_id long, " + ", ".join(f"{c} string" for c in LEDGER_COLUMNS[1:]))
    clean, bad = split_valid(text, text.select("row_id"), save)
    assert [r["row_id"] for r in clean.collect()] == [1]
    assert [tuple(r) for r in bad.collect()] == [(2, ["status"])]
    assert any("quarantine" in file for file in clean.inputFiles())


def test_validate_ledger_and_coverage(spark, odd):
    led = pd.read_parquet(f"{odd}/value_ledger.parquet")
    sheet_ids = set(pd.read_parquet(f"{odd}/squad_sheet.parquet")["row_id"])
    want = {}
    for r in led.to_dict("records"):
        p = []
        st = r["status"]
        if not blank(st) and st not in ("ok", "value_not_found", "not_found") and not (st.startswith("error:") and len(st) > 6):
            p.append("status")
        if not blank(r["value"]) and whole(r["value"]) is None:
            p.append("value")
        num, amt = whole(r["value"]), amount_of(spark, r["value_raw"])
        if (num is not None and num != amt) or (blank(r["value"]) and amt is not None):
            p.append("value_mismatch")
        if not blank(r["updated_at"]) and ts(r["updated_at"]) is None:
            p.append("updated_at")
        if r["row_id"] not in sheet_ids:
            p.append("orphan")
        if p:
            want[r["row_id"]] = sorted(set(p))
    got = {r["row_id"]: list(r["problems"]) for r in jobs.validate_ledger(spark, odd).collect()}
    assert got == want
    cov = {r["bucket"]: (r["rows"], r["with_value"]) for r in jobs.ledger_coverage(spark, odd).collect()}
    assert sum(v[0] for v in cov.values()) == len(sheet_ids | set(led["row_id"]))
    assert cov["not_seeded"][0] == len(sheet_ids - set(led["row_id"]))


def test_seed_ledger_blank_rows(spark, odd):
    got = jobs.seed_ledger(spark, odd)
    sheet = pd.read_parquet(f"{odd}/squad_sheet.parquet")
    assert got.count() == len(sheet)
    assert got.where((F.col("status") != "") | F.col("value").isNotNull() | (F.col("url") != "")).count() == 0
    assert got.where(F.col("player").isNull() | F.col("squad").isNull()).count() == 0
    existing = jobs.typed_ledger(spark, odd)
    assert L.seed_ledger(jobs.sheet(spark, odd), existing) is existing
