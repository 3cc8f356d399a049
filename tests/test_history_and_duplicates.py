"""Value history, duplicate profiles and fair values, on made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

import small_tables as small
from touchline.operators import duplicates

PROFILES = "profile_id long, display_name string, profile_url string, position string, birth_year int, labels array<string>, value_raw string"
CLUBS = "club_id long, club_name string, short_name string, country string, league string, aliases array<string>, founded int"
FETCHES = "snapshot_id long, request_key string, tier string, url string, html string, error string, fetched_at timestamp"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n, hours=hour)


def fetch(number: int, at: dt.datetime, *shown: tuple[int, str], error: str | None = None, tier: str = "primary"):
    html = None if error else small.page(*[small.record(f"P {p}", p, [], value) for p, value in shown])
    return (number, "name", tier, f"{small.SITE}/find", html, error, at)


@pytest.fixture(scope="module")
def fetches(spark):
    rows = [
        fetch(1, day(0), (7, "€1m"), (8, "-")),
        fetch(2, day(0, 5), (7, "€1m"), (7, "€2m")),
        fetch(2, day(0, 5), (7, "€1m"), (7, "€2m")),
        fetch(3, day(1), (7, "€2m"), (8, "€3m"), tier="fallback"),
        fetch(4, day(2), error="HTTPError: 429"),
        fetch(5, day(40), (7, "€1m")),
        fetch(6, day(100), (7, "€1m")),
    ]
    return spark.createDataFrame(rows, FETCHES).repartition(3)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_close_names_are_all_found(spark):
    pick, names = random.Random(5), set()
    for _ in range(60):
        name = "".join(pick.choices("abc ", k=pick.randrange(1, 30)))
        names.add(name)
        for _ in range(5):
            place = pick.randrange(len(name) + 1)
            name = name[:place] + pick.choice(["", "x", "é"]) + name[place + pick.randrange(2) :]
            names.add(name)
    names = sorted(names - {""})
    found = duplicates.close_names(spark.createDataFrame([(1, n) for n in names], "year int, name string"), ["year"])
    got = {tuple(sorted((r["name"], r["other"]))) for r in found.collect()}
    assert got == {(a, b) for a, b in itertools.combinations(names, 2) if 8 * edits(a, b) <= max(len(a), len(b))}


def test_duplicate_profiles_and_their_merger(spark):
    clubs = spark.createDataFrame([(1, "Club A", "A", "", "", ["CA"], None), (2, "Club B", None, "", "", [], None)], CLUBS)
    rows = [
        (5, "Álvaro Moreno", "u5", "", 1990, ["Spain", "Club A"], "-"),
        (3, "alvaro  morena", "u3", "none", 1990, ["ca", None, " "], "€2m"),
        (9, "Alvaro Morenas", "u9", "DF", 1990, ["Club A", "Club B"], "€9m"),
        (4, "Alvaro Moreno", "u4", "FW", 1991, ["Club A"], ""),
        (6, "Alvaro Moreno", "u6", "FW", 1990, ["Spain"], ""),
        (7, "Kelo", "u7", "FW", 1990, ["Club B"], ""),
        (8, "Kela", "u8", "FW", 1990, ["Club B"], ""),
        (2, "Alvaro Moreno", "u2", "FW", None, ["Club A"], ""),
    ]
    catalogue = spark.createDataFrame(rows, PROFILES)
    groups = duplicates.profile_duplicates(catalogue, clubs)
    # Of 3 and 9 the names are two edits apart, but both are one edit from 5's.
    assert sorted(map(tuple, groups.collect())) == [(3, 3), (5, 3), (9, 3)]
    merged = {r["profile_id"]: r for r in duplicates.merge_profiles(catalogue, groups).collect()}
    assert sorted(merged) == [2, 3, 4, 6, 7, 8]
    row = merged[3]
    assert (row["display_name"], row["position"], row["birth_year"], row["value"]) == ("alvaro  morena", "DF", 1990, 2_000_000)
    assert row["labels"] == ["ca", "Spain", "Club A", "Club B"] and row["members"] == [3, 5, 9]
    additions = spark.createDataFrame([(5, "X", "", "", 1, [], ""), (99, "Y", "", "", 1, [], "")], PROFILES)
    assert duplicates.whole_catalogue(catalogue, additions).where("profile_id IN (5, 99)").count() == 2


def test_long_chains_are_one_group(spark):
    links = [(i, i + 1) for i in range(10, 70)] + [(3, 200), (200, 100)]
    found = {r["node"]: r["group"] for r in duplicates.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 71)} | {3: 3, 100: 3, 200: 3}
