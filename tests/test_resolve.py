"""Resolution of ledger rows against stored pages, on tables with known answers."""

from __future__ import annotations

import pandas as pd
import pytest

import small_tables as small
from touchline.plans import jobs


@pytest.fixture()
def tables(scratch):
    return small.write(scratch)


def test_attach_candidates(spark, tables):
    got = {(r["row_id"], r["tier"], r["pos"]): (r["name"], r["url"], list(r["labels"]), r["value_raw"]) for r in jobs.attach_candidates(spark, tables).collect()}
    assert got == {
        (1, "primary", 0): ("Ana Lima", small.url(11), ["Club B"], "€1m"),
        (1, "primary", 1): ("Ana Lima", small.url(12), ["Club A"], ""),
        (1, "primary", 2): ("Ana Maria Lima", small.url(13), ["Club A"], "€2.50m"),
        (2, "primary", 0): ("Bo Nilsen", small.url(21), ["Club B"], "€750k"),
        (3, "fallback", 0): ("Cy Young", small.url(31), ["Club C"], "€3m"),
        (5, "primary", 0): ("Zoe Quist", small.url(51), ["Club E"], "€9m"),
        (7, "primary", 0): ("Flo Tie", small.url(61), ["Club G"], "€1m"),
        (7, "primary", 1): ("Flo Tie", small.url(62), ["Club H"], "€2m"),
    }


def test_name_and_club_scores(spark, tables):
    names = {(r["row_id"], r["tier"], r["pos"]): r["name_score"] for r in jobs.match_names(spark, tables).collect()}
    # All words in common scores 1, an equal name 3; an unrelated name isn't listed.
    assert names == {
        (1, "primary", 0): 3, (1, "primary", 1): 3, (1, "primary", 2): 1, (2, "primary", 0): 3,
        (3, "fallback", 0): 3, (7, "primary", 0): 3, (7, "primary", 1): 3,
    }
    clubs = {(r["row_id"], r["tier"], r["pos"]): (r["club_score"], r["matched_club"]) for r in jobs.best_label(spark, tables).collect()}
    # "Club B" shares a word with "Club A"; a row without a squad scores 0 and takes the first label.
    assert clubs[1, "primary", 0] == (1, "Club B") and clubs[1, "primary", 1] == (3, "Club A")
    assert clubs[7, "primary", 1] == (0, "Club H")


def test_best_match_weighs_name_club_and_value_then_position(spark, tables):
    got = {(r["row_id"], r["tier"]): (r["pos"], r["total"]) for r in jobs.best_match(spark, tables).collect()}
    assert got == {(1, "primary"): (1, 42), (2, "primary"): (0, 43), (3, "fallback"): (0, 43), (7, "primary"): (0, 31)}


def test_source_choice(spark, tables):
    got = {r["row_id"]: (r["source"], r["url"]) for r in jobs.prefer_source(spark, tables).collect() if r["source"] != "error"}
    assert got == {
        1: ("primary", small.url(12)), 2: ("primary", small.url(21)), 3: ("fallback", small.url(31)),
        5: ("primary", None), 7: ("primary", small.url(61)),
    }


def test_results_and_errors(spark, tables):
    got = {r["row_id"]: (r["matched_club"], r["value_raw"], r["value"], r["status"], r["source"]) for r in jobs.resolve_rows(spark, tables).collect()}
    assert got == {
        1: ("Club A", "", None, "value_not_found", "primary"),
        2: ("Club B", "€750k", 750_000, "ok", "primary"),
        3: ("Club C", "€3m", 3_000_000, "ok", "fallback"),
        4: ("", "", None, "error:HTTPError: 429", "error"),
        5: ("", "", None, "not_found", "primary"),
        7: ("Club G", "€1m", 1_000_000, "ok", "primary"),
    }
    errors = [r.asDict() for r in jobs.isolate_errors(spark, tables).collect()]
    assert [(r["row_id"], r["status"]) for r in errors if r["status"].startswith("error")] == [(4, "error:HTTPError: 429")]
    assert [r["row_id"] for r in jobs.missing_rows(spark, tables).collect()] == [6]


def test_escalation_list(spark, tables):
    got = {r["request_key"]: (r["rows"], r["has_fallback"]) for r in jobs.escalation_list(spark, tables).collect()}
    assert got == {"Ana Lima": (1, False), "Cy Young": (1, True), "Di Caro": (1, True), "Ed Fox": (1, False)}


def test_backfill_fills_blank_cells(spark, tables):
    got = {r["row_id"]: (r["url"], r["value"], r["status"]) for r in jobs.backfill_ledger(spark, tables).collect()}
    assert got[2] == (small.url(21), 750_000, "ok") and got[3] == (small.url(31), 3_000_000, "ok")


def test_each_row_gets_one_result_and_equal_rows_agree(spark, odd):
    res = jobs.resolve_rows(spark, odd).toPandas()
    assert res["row_id"].is_unique
    cols = ["matched_club", "url", "value_raw", "status", "source"]
    assert (res.groupby(["player", "squad"])[cols].nunique() <= 1).all().all()


def test_partitioning_does_not_change_results(spark, odd):
    a = jobs.resolve_rows(spark, odd).toPandas().sort_values("row_id").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.resolve_rows(spark, odd).toPandas().sort_values("row_id").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pd.testing.assert_frame_equal(a, b)
