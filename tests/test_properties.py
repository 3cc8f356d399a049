"""Generated records and names: what goes into a page comes out of extraction."""

from __future__ import annotations

import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import small_tables as small
from touchline.functions.text import norm_key
from touchline.operators.extract import flat_candidates

RUN = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
words = st.text(alphabet="abcdeLM éüßø&<>'", min_size=1, max_size=12).map(str.strip).filter(bool)
records = st.tuples(words, st.integers(1, 999), st.lists(words, max_size=3), st.sampled_from(["€1m", "£750k", "-", "€1,5 M"]))


@RUN
@given(st.lists(records, min_size=30, max_size=80))
def test_extraction_returns_what_the_page_was_made_from(spark, made):
    rows = [
        ("k", i, small.record(html.escape(name), number, [html.escape(c) for c in clubs], value), small.SITE)
        for i, (name, number, clubs, value) in enumerate(made)
    ]
    df = spark.createDataFrame(rows, "request_key string, pos int, row_html string, origin string")
    got = {r["pos"]: (r["name"], r["url"], list(r["labels"]), r["value_raw"]) for r in flat_candidates(df).collect()}
    assert got == {i: (name, small.url(number), clubs, value) for i, (name, number, clubs, value) in enumerate(made)}


@RUN
@given(st.lists(st.text(alphabet="abc ABC éü\\t\\u00a0", max_size=12), min_size=50, max_size=100))
def test_match_keys_are_stable(spark, names):
    df = spark.createDataFrame([(n, " " + n.upper() + "  ") for n in names], "a string, b string")
    once = df.select(norm_key("a").alias("a"), norm_key("b").alias("b"))
    assert once.where("a <> b").count() == 0
    assert once.where(norm_key("a") != once["a"]).count() == 0
