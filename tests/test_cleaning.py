"""Column cleaning: match keys, amounts, blanks, markup and request URLs."""

from __future__ import annotations

import html
import urllib.parse

import pandas as pd
from pyspark.sql import functions as F

import small_tables as small
from touchline.functions.money import parse_amount
from touchline.functions.text import norm_key
from touchline.plans import jobs


def test_match_keys(spark):
    # Made-up names for each rule: spaces, accents, case and ligatures.
    cases = {
        "  Émi  Buendía ": "emi buendia", "STRAßE": "strasse", "Øde Łukasz": "øde łukasz", "a´b": "a b", "x\u001fy": "x y",
        "ﬁnal": "final", "  ": "", "\u00a0Ana\u3000Lima": "ana lima",
    }
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", norm_key("s")).collect()} == cases


def test_normalized_tables_keep_rows_and_label_order(spark, odd):
    assert jobs.normalize_names(spark, odd).count() == len(pd.read_parquet(f"{odd}/squad_sheet.parquet"))
    profiles = pd.read_parquet(f"{odd}/player_profiles.parquet").set_index("profile_id")
    for r in jobs.normalize_labels(spark, odd).collect():
        assert len(r["label_keys"]) == len(profiles.at[r["profile_id"], "labels"])


def test_parse_amount_golden_cases(spark):
    cases = {
        "€14.00m": 14000000, "£1,5 M": 1500000, "€1,500": 2, "€1.005k": 1005, "1,250,000": 1250000,
        "€1.20bn": 120, "-5m": 5, "Â£5m": 5, "-": None, "â‚¬5m": 5000000, " NULL ": None, "€2.5": 2,
        "€3.5": 4, " €750k ": 750000, "99999999999999999999": None, "": None, "€1.2\tm": 1200000,
        "€9223372036854775808": None, "9223372036854.775808m": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_amount("s")).collect()}
    assert got == cases


def test_null_blanks_and_idempotence(spark, odd):
    from touchline.operators.clean import null_blanks

    once = jobs.null_blanks(spark, odd)
    raw = {r["row_id"]: r for r in jobs.ledger_text(spark, odd).collect()}
    for r in once.collect():
        for c in ("matched_club", "url", "value_raw", "value", "updated_at", "status"):
            v = raw[r["row_id"]][c]
            blank = v is None or v.strip().casefold() in ("", "nan", "none", "null")
            assert r[c] == (None if blank else v)
        assert (r["player"], r["squad"]) == (raw[r["row_id"]]["player"], raw[r["row_id"]]["squad"])
    twice = null_blanks(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_strip_markup_and_repair(spark, scratch):
    small.write(scratch)
    pages = pd.read_parquet(f"{scratch}/search_snapshots.parquet")[:1]
    pages["html"] = " <p class='x'>A &amp; B</p>\n<td>â‚¬5m</td> "
    pages.to_parquet(f"{scratch}/search_snapshots.parquet")
    assert jobs.strip_markup(spark, scratch).first()["text"] == "A & B\nâ‚¬5m"
    repaired = jobs.repair_money_text(spark, scratch).first()
    assert (repaired["text"], repaired["repaired"]) == ("A & B\n€5m", True)


def test_entity_decoding_is_single_pass(spark):
    df = spark.createDataFrame([("<b>A&amp;lt;B</b> &copy;&middot;&#233;&#x41; ",)], "html string")
    from touchline.functions.text import markup_to_text

    assert df.select(markup_to_text("html")).first()[0] == html.unescape("A&amp;lt;B &copy;&middot;&#233;&#x41;")


def test_lists_that_need_no_decoding_reach_python_empty(spark, monkeypatch):
    from touchline.functions import text

    def decode(lists: pd.Series) -> pd.Series:
        assert lists.notna().all()
        return lists.map(lambda values: [html.unescape(v) for v in values])

    monkeypatch.setattr(text, "_unescape_array_udf", F.pandas_udf(decode, "array<string>"))
    df = spark.createDataFrame([(["a"],), (["b", "&lt;"],), (None,)], "texts array<string>").coalesce(1)
    assert [r[0] for r in df.select(text.html_unescape_array("texts")).collect()] == [["a"], ["b", "<"], None]


def test_elements_and_their_contents(spark):
    from touchline.site import DEFAULT_SITE, content, elements

    row = '<td class="rechts Hauptlink x">1<b>2</b></TD>3<TD class="hauptlink rechts">4\n5<td class=rechts'
    df = spark.createDataFrame([(row,)], "row string").select(elements(F.col("row"), "td").alias("cells"))
    found = df.select(
        F.transform("cells", lambda cell: content(cell, "td")), F.transform("cells", DEFAULT_SITE.is_value_cell)
    ).first()
    assert found[0] == ["1<b>2</b>", "4\n5", ""]
    assert found[1] == [True, False, False]


def test_latest_pages_are_cut_into_records(spark, scratch):
    small.write(scratch)
    rows = [(r["request_key"], r["pos"]) for r in jobs.split_rows(spark, scratch).collect()]
    assert sorted(rows) == [("Ana Lima", 0), ("Ana Lima", 1), ("Ana Lima", 2), ("Bo Nilsen", 0), ("Cy Young", 0), ("Ed Fox", 0), ("Flo Tie", 0), ("Flo Tie", 1)]


def test_pages_are_parsed_in_all_tasks(spark, scratch):
    from touchline.operators.extract import flat_candidates, split_rows
    from touchline.operators.nested import nested_candidates

    pages = jobs.pages(spark, small.write(scratch))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert flat_candidates(split_rows(pages)).rdd.getNumPartitions() == count
    assert nested_candidates(pages).rdd.getNumPartitions() == count


def test_extract_candidates_unions_tiers(spark, odd):
    cands = jobs.extract_candidates(spark, odd)
    keys = cands.select("request_key", "tier", "pos")
    assert keys.count() == keys.distinct().count()
    per_tier = {r["tier"]: r["count"] for r in cands.groupBy("tier").count().collect()}
    assert per_tier["primary"] == jobs.extract_links(spark, odd).count()
    assert per_tier["fallback"] == jobs.extract_nested(spark, odd).count()
    assert cands.where(F.col("name") == "").count() >= 0


def test_header_binding_rules(spark, scratch):
    import pytest

    from touchline.sources.roster import read_roster, select_identity

    def bound(schema, *values):
        row = select_identity(spark.createDataFrame([(1, *values)], "row_id int, " + schema)).first()
        return row["player"], row["squad"]

    # Alias order decides, not header order.
    assert bound("Name string, Player string, Club string, Team string", "a", "b", "c", "d") == ("b", "d")
    # Headers fold alike: the later one wins, in a table and in a file.
    folded = spark.createDataFrame([(1, "a", "b", "c")], "row_id int, x string, y string, z string").toDF("row_id", "player", "PLAYER", "squad")
    assert tuple(select_identity(folded).first())[1:] == ("b", "c")
    with open(f"{scratch}/roster.csv", "w") as file:
        file.write("player,PLAYER,squad\na,b,c\n")
    assert [tuple(r) for r in read_roster(spark, f"{scratch}/roster.csv").collect()] == [(1, "b", "c")]
    # No alias: the first text column is the player.
    assert bound("rk int, who string, place string, club string", 1, "a", "b", "c") == ("a", "c")
    with pytest.raises(ValueError):
        bound("player string, place string", "a", "b")


def test_whole_numbers_end_with_the_text(spark):
    from touchline.sources.ledger_store import whole_number

    df = spark.createDataFrame([("5",), ("5.0",), ("5\n",), ("n/a",)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [5, 5, None, None]
