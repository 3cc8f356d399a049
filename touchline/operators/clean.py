"""Column-cleaning operators over whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.blanks import null_if_blank
from touchline.functions.money import parse_amount
from touchline.functions.text import EURO_MOJIBAKE, POUND_MOJIBAKE, markup_to_text, norm_key, norm_key_array, repair_money
from touchline.schemas import EDITABLE_COLUMNS
from touchline.session import ship_package
from touchline.sources.pages import distinct_snapshots


def normalize_names(df: DataFrame, cols: dict[str, str], keep: Iterable[str] = ("row_id",)) -> DataFrame:
    """Adds a match key per column (``{source: key_name}``) that ignores
    spacing, accents and case."""
    ship_package(df.sparkSession)
    return df.select(*keep, *[norm_key(F.col(src)).alias(dst) for src, dst in cols.items()])


def normalize_labels(profiles: DataFrame) -> DataFrame:
    """``profile_id, name_key, label_keys`` of a catalogue."""
    ship_package(profiles.sparkSession)
    return profiles.select(
        "profile_id",
        norm_key(F.col("display_name")).alias("name_key"),
        norm_key_array(F.col("labels")).alias("label_keys"),
    )


def null_blanks(ledger: DataFrame, cols: Iterable[str] = EDITABLE_COLUMNS) -> DataFrame:
    """Null-like cells of the given columns become NULL; others keep their exact text."""
    cols = set(cols)
    return ledger.select(*[null_if_blank(F.col(c)).alias(c) if c in cols else F.col(c) for c in ledger.columns])


def parse_amounts(df: DataFrame, col: str = "value_raw", out: str = "amount", keep: Iterable[str] = ("row_id",)) -> DataFrame:
    return df.select(*keep, col, parse_amount(F.col(col)).alias(out))


def strip_markup(snapshots: DataFrame) -> DataFrame:
    """Plain text of each distinct stored page."""
    return distinct_snapshots(snapshots).select("snapshot_id", markup_to_text(F.col("html")).alias("text"))


def repair_money_text(snapshots: DataFrame) -> DataFrame:
    """Page text with mis-decoded currency signs repaired, and whether any were."""
    text = strip_markup(snapshots)
    return text.select(
        "snapshot_id",
        repair_money(F.col("text")).alias("text"),
        (F.col("text").contains(EURO_MOJIBAKE) | F.col("text").contains(POUND_MOJIBAKE)).alias("repaired"),
    )
