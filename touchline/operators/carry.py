"""Answers that move from one ledger to another: to a new roster, or to a changed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.blanks import is_blank
from touchline.functions.text import col_of, norm_key
from touchline.operators.ledger import pending_rows, seed_ledger
from touchline.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS
from touchline.session import ship_package


def identity_key(c: Column | str) -> Column:
    """Match key by which players or squads are the same; all blank ones are ''."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit("")).otherwise(norm_key(c))


def _with_answers(ledger: DataFrame, answers: DataFrame, on: list[str]) -> DataFrame:
    """The ledger with the cells of ``answers`` (a struct ``answer``) where there is one."""
    joined = ledger.join(answers, on, "left")
    cells = [F.when(F.col("answer").isNotNull(), F.col(f"answer.{c}")).otherwise(F.col(c)).alias(c) for c in EDITABLE_COLUMNS]
    return joined.select("row_id", "player", "squad", *cells)


def carry_over(roster: DataFrame, older: DataFrame) -> DataFrame:
    """A ledger seeded from ``roster``, with the answers that an ``older`` ledger holds.

    An answer has a link and a value.  It goes to every row with the same player
    and squad, whatever their case, accents and spacing; blank players take
    none.  Of several answers the latest counts, then the later row.
    """
    ship_package(roster.sparkSession)
    keys = ["player_key", "squad_key"]
    answers = older.where(~is_blank("url") & F.col("value").isNotNull() & ~is_blank("player"))
    newest = F.max(F.struct("updated_at", "row_id", F.struct(*EDITABLE_COLUMNS).alias("cells")))
    answers = answers.groupBy(identity_key("player").alias("player_key"), identity_key("squad").alias("squad_key")).agg(newest.alias("newest"))
    answers = answers.select(*keys, F.col("newest.cells").alias("answer"))
    blank = seed_ledger(roster).withColumns({"player_key": F.when(~is_blank("player"), identity_key("player")), "squad_key": identity_key("squad")})
    return _with_answers(blank, answers, keys)


def keep_known(roster: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger for a changed roster: known rows keep their answers, all others are blank.

    A row is known if the ledger has its ``row_id`` with the same player and squad;
    the column ``known`` tells.  Rows that the roster lacks are dropped.
    """
    ship_package(roster.sparkSession)
    old = ledger.select("row_id", F.col("player").alias("_player"), F.col("squad").alias("_squad"), F.struct(*EDITABLE_COLUMNS).alias("_cells"))
    joined = seed_ledger(roster).join(old, "row_id", "left")
    same = (identity_key("player") == identity_key("_player")) & (identity_key("squad") == identity_key("_squad"))
    known = F.coalesce(F.col("_cells").isNotNull() & same, F.lit(False))
    marked = joined.withColumn("known", known)
    cells = [F.when(F.col("known"), F.col(f"_cells.{c}")).otherwise(F.col(c)).alias(c) for c in EDITABLE_COLUMNS]
    return marked.select("row_id", "player", "squad", *cells, "known")


def rows_to_look_up(kept: DataFrame) -> DataFrame:
    """New and changed rows of :func:`keep_known` that a lookup can answer."""
    return pending_rows(kept.where("NOT known").select(*LEDGER_COLUMNS))


