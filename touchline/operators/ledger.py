"""Ledger operators: seeding, row selection, keyed merges and summaries.

Every merge is a keyed left join on ``row_id`` from the ledger side, so rows
are never added or removed and ``row_id``, ``player`` and ``squad`` never
change.  Results are reduced to one per row before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.blanks import is_blank, is_skipped_player
from touchline.functions.money import parse_amount
from touchline.functions.text import py_trim
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS
from touchline.sources.ledger_store import ledger_time, type_ledger, whole_number
from touchline.sources.roster import select_identity


def seed_ledger(roster: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One blank ledger row per roster row, unless a ledger already exists,
    in which case that ledger wins whole and later roster rows are not added."""
    if existing is not None:
        return existing
    ident = select_identity(roster)
    return ident.select(
        "row_id",
        "player",
        "squad",
        F.lit("").alias("matched_club"),
        F.lit("").alias("url"),
        F.lit("").alias("value_raw"),
        F.lit(None).cast("long").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit("").alias("status"),
    )


def pending_rows(ledger: DataFrame, start_row: int = 1) -> DataFrame:
    """Rows a main pass looks up: from ``start_row`` on, player not '' or 'nan'
    (lower-cased, untrimmed); status does not matter."""
    start_row = max(1, int(start_row))
    return ledger.where((F.col("row_id") >= start_row) & ~is_skipped_player(F.col("player"))).select(
        "row_id", "player", "squad", py_trim(F.col("player")).alias("request_key")
    )


def backfill_rows(ledger: DataFrame, start_row: int = 1, behind: int = 5) -> DataFrame:
    """Incomplete rows for a repair pass, looking ``behind`` rows back.

    ``value`` may be typed (NULL when missing) or text (blank-tested).
    """
    first = max(1, int(start_row) - int(behind))
    value_missing = is_blank(F.col("value"))
    return ledger.where(
        (F.col("row_id") >= first)
        & ~is_blank(F.col("player"))
        & (is_blank(F.col("url")) | value_missing)
    ).select("row_id", "player", "squad")


def chosen_columns(columns: Iterable[str] | None) -> tuple[str, ...]:
    """The requested names that are editable columns; none left means all six."""
    picked = tuple(c for c in EDITABLE_COLUMNS if columns is not None and c in set(columns))
    return picked or EDITABLE_COLUMNS


def overwrite(ledger: DataFrame, results: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keyed update: for rows with a result, the chosen columns take the
    result's cells, blanks included; other cells stay.  ``results`` must hold
    at most one row per ``row_id``; results for unknown rows are ignored."""
    cols = chosen_columns(columns)
    r = results.select("row_id", *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_COLUMNS], F.lit(True).alias("_hit"))
    joined = ledger.join(r, "row_id", "left")
    hit = F.col("_hit").isNotNull()
    out = [
        (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
        for c in LEDGER_COLUMNS
    ]
    extra = [F.col(f"`{c}`") for c in ledger.columns if c not in LEDGER_COLUMNS]
    return joined.select(*out, *extra)


def fill_blanks(ledger: DataFrame, results: DataFrame, changed_flag: str | None = None) -> DataFrame:
    """Keyed update that fills only blank cells, then recomputes status.

    A row whose result came from a failed lookup (source 'error') is left as
    it is.  Status becomes 'ok' with value text, else 'value_not_found' with
    a URL, else keeps its (possibly filled) value.  With ``changed_flag``, a
    boolean column of that name tells whether any cell of the row changed.
    """
    r = results.select(
        "row_id",
        *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_COLUMNS],
        F.col("source").alias("_source"),
    )
    joined = ledger.join(r, "row_id", "left")
    apply = F.col("_source").isNotNull() & (F.col("_source") != "error")
    filled = {
        c: F.when(apply & is_blank(F.col(c)), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in EDITABLE_COLUMNS
    }
    status = (
        F.when(~apply, F.col("status"))
        .when(~is_blank(filled["value_raw"]), F.lit("ok"))
        .when(~is_blank(filled["url"]), F.lit("value_not_found"))
        .otherwise(filled["status"])
    )
    filled["status"] = status
    out = [F.col(c) if c not in filled else filled[c].alias(c) for c in LEDGER_COLUMNS]
    extra = [F.col(f"`{c}`") for c in ledger.columns if c not in LEDGER_COLUMNS]
    if changed_flag:
        differs = [~filled[c].eqNullSafe(F.col(c)) for c in EDITABLE_COLUMNS]
        flag = differs[0]
        for d in differs[1:]:
            flag = flag | d
        extra.append(flag.alias(changed_flag))
    return joined.select(*out, *extra)


def newest_per_row(results: DataFrame, order: tuple[str, ...] = ("received_at", "result_id")) -> DataFrame:
    """The newest result per row: latest ``received_at``, then larger ``result_id``.

    Copies share every cell, so they tie exactly and count once.  The top-1
    window gets a partial group limit before its shuffle.
    """
    w = Window.partitionBy("row_id").orderBy(*[F.col(c).desc() for c in order])
    return results.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def typed_results(results: DataFrame) -> DataFrame:
    """Lookup results in ledger types: amount parsed, time text parsed."""
    return results.withColumn("value", parse_amount(F.col("value_raw"))).withColumn(
        "updated_at", ledger_time(F.col("updated_at"))
    )


def latest_results(results: DataFrame) -> DataFrame:
    """Newest result per row with its amount, attempt count and lateness.

    One aggregate on ``row_id``: the newest result is the maximum of a struct
    led by ``(received_at, result_id)``, so copies tie and count once, and
    attempts count distinct result ids; both get map-side partial results.
    """
    newest = F.max(
        F.struct("received_at", "result_id", "status", "source", "url", "matched_club", "value_raw", "emitted_at")
    )
    per_row = results.groupBy("row_id").agg(newest.alias("n"), F.count_distinct("result_id").alias("attempts"))
    n = F.col("n")
    late = (F.unix_micros(n["received_at"]) - F.unix_micros(n["emitted_at"])) > 3600 * 1_000_000
    return per_row.select(
        "row_id",
        n["result_id"].alias("result_id"),
        n["status"].alias("status"),
        n["source"].alias("source"),
        n["url"].alias("url"),
        n["matched_club"].alias("matched_club"),
        n["value_raw"].alias("value_raw"),
        parse_amount(n["value_raw"]).alias("value"),
        "attempts",
        late.alias("late"),
    )


def missing_rows(requested: DataFrame, answered: DataFrame) -> DataFrame:
    """Requested rows without a result, in ascending row order."""
    return requested.join(answered.select("row_id"), "row_id", "left_anti").select("row_id", "request_key").orderBy("row_id")


def run_summary(results: DataFrame, missing: DataFrame | None = None) -> DataFrame:
    """Counts by status and source; missing rows count as status 'missing'."""
    parts = results.select(F.col("status").alias("status_group"), "source")
    if missing is not None:
        parts = parts.unionByName(missing.select(F.lit("missing").alias("status_group"), F.lit("").alias("source")))
    return parts.groupBy("status_group", "source").agg(F.count(F.lit(1)).alias("rows"))


def ledger_coverage(sheet: DataFrame, ledger_text: DataFrame) -> DataFrame:
    """Counts of roster rows by ledger bucket: not seeded, orphan, or status."""
    s = sheet.select("row_id", F.lit(True).alias("_in_sheet"))
    l = ledger_text.select("row_id", "status", "value", F.lit(True).alias("_in_ledger"))
    j = s.join(l, "row_id", "full")
    bucket = (
        F.when(F.col("_in_ledger").isNull(), F.lit("not_seeded"))
        .when(F.col("_in_sheet").isNull(), F.lit("orphan"))
        .when(F.col("status").startswith("error:"), F.lit("error"))
        .when(F.col("status") == "", F.lit("blank"))
        .otherwise(F.col("status"))
    )
    has_value = whole_number(F.col("value").cast("string")).isNotNull()
    return j.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has_value).alias("with_value")
    )


LEDGER_STATUSES = ("ok", "value_not_found", "not_found")


def ledger_problems(ledger_text: DataFrame, sheet: DataFrame) -> DataFrame:
    """``row_id, problems`` for every ledger row that breaks a rule.

    Rules: 'status' (unknown non-blank status), 'value' (non-blank, not a
    whole number), 'value_mismatch' (value disagrees with the parsed money
    text), 'updated_at' (non-blank, not a valid time) and 'orphan' (row not
    in the roster).
    """
    ids = sheet.select("row_id", F.lit(True).alias("_known"))
    j = ledger_text.join(ids, "row_id", "left")
    status, value, raw, ts = F.col("status"), F.col("value"), F.col("value_raw"), F.col("updated_at")
    amount = parse_amount(raw)
    number = whole_number(value)
    checks: list[tuple[str, Column]] = [
        ("orphan", F.col("_known").isNull()),
        ("status", ~is_blank(status) & ~status.isin(*LEDGER_STATUSES) & ~(status.startswith("error:") & (F.length(status) > 6))),
        ("updated_at", ~is_blank(ts) & ledger_time(ts).isNull()),
        ("value", ~is_blank(value) & number.isNull()),
        (
            "value_mismatch",
            (number.isNotNull() & (amount.isNull() | (number != amount))) | (is_blank(value) & amount.isNotNull()),
        ),
    ]
    problems = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in sorted(checks)]), lambda x: x.isNotNull()
    )
    return j.select("row_id", problems.alias("problems")).where(F.size("problems") > 0)


def split_valid(
    ledger_text: DataFrame, sheet: DataFrame, save: Callable[[DataFrame, str], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows passing every rule unchanged, and the rest
    with their problems.

    ``save`` writes the quarantine and reads it back, so that the rules are
    checked once for both tables.
    """
    bad = ledger_problems(ledger_text, sheet)
    if save is not None:
        bad = save(bad, "quarantine")
    clean = ledger_text.join(bad.select("row_id"), "row_id", "left_anti")
    return clean, bad


__all__ = [
    "seed_ledger",
    "pending_rows",
    "backfill_rows",
    "overwrite",
    "fill_blanks",
    "newest_per_row",
    "typed_results",
    "latest_results",
    "missing_rows",
    "run_summary",
    "ledger_coverage",
    "ledger_problems",
    "split_valid",
    "type_ledger",
]
