"""Each SQL statement of a job, run in DuckDB, equals the Spark job's result."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from touchline.plans import jobs
from touchline.plans.sql import statements

TABLES = ("squad_sheet", "value_ledger", "search_snapshots", "player_profiles", "lookup_results")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


# Statements of streaming jobs are compared in the streaming tests.
BATCH = sorted(n for n in statements() if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_statement_equals_job(spark, name, data):
    from conftest import data_dir

    folder = data_dir(data)
    want = duck(folder, statements()[name])
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
