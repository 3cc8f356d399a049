"""Roster input: bind the player and squad columns of any headed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.tables import number_records

# Header aliases, compared case-folded; alias order decides.
PLAYER_ALIASES = ("player", "name", "player name", "player_name")
SQUAD_ALIASES = ("squad", "team", "club")

ROSTER_FORMATS = (".csv",)


def column_places(
    schema: T.StructType,
    player_aliases: tuple[str, ...] = PLAYER_ALIASES,
    squad_aliases: tuple[str, ...] = SQUAD_ALIASES,
) -> tuple[int, int]:
    """Places of the player and squad columns of a table.

    Headers are compared case-folded; if two fold alike the later one wins.
    The player falls back to the first text column; the squad has no fallback.
    """
    places = {field.name.casefold(): i for i, field in enumerate(schema.fields)}
    texts = [i for i, field in enumerate(schema.fields) if isinstance(field.dataType, T.StringType)]
    players = [places[a.casefold()] for a in player_aliases if a.casefold() in places] + texts[:1]
    squads = [places[a.casefold()] for a in squad_aliases if a.casefold() in places]
    if not players:
        raise ValueError("no player column: no alias header and no text column")
    if not squads:
        raise ValueError("no squad column: no alias header")
    return players[0], squads[0]


def select_identity(
    df: DataFrame,
    player_aliases: tuple[str, ...] = PLAYER_ALIASES,
    squad_aliases: tuple[str, ...] = SQUAD_ALIASES,
    key: str = "row_id",
) -> DataFrame:
    """``row_id, player, squad`` of a table with differing headers; NULL is ''."""
    player, squad = column_places(df.schema, player_aliases, squad_aliases)
    # By place, as names that differ only in case are ambiguous to Spark.
    placed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return placed.select(
        F.col(f"c{df.columns.index(key)}").cast("long").alias("row_id"),
        F.coalesce(F.col(f"c{player}").cast("string"), F.lit("")).alias("player"),
        F.coalesce(F.col(f"c{squad}").cast("string"), F.lit("")).alias("squad"),
    )


def _csv_reader(spark: SparkSession, infer: bool, header: bool = True):
    return (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", infer)
        .option("encoding", "UTF-8")
    )


def check_format(path: str, formats: tuple[str, ...] = ROSTER_FORMATS) -> None:
    lowered = path.rstrip("/").lower()
    if not any(lowered.endswith(ext) for ext in formats):
        raise ValueError(f"unsupported roster format: {path!r}; expected one of {formats}")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed roster CSV, number its records from 1 and bind columns.

    Quoted line breaks, doubled quotes and padding are kept.  Types are only
    inferred when the player column has to be found as "the first text
    column"; with alias headers the file is read once, as text.
    """
    check_format(path)
    table = _csv_reader(spark, infer=False).csv(path)
    headers = {f.name.casefold().rstrip("0123456789") for f in table.schema.fields}
    if not any(a.casefold() in headers for a in PLAYER_ALIASES):
        table = _csv_reader(spark, infer=True).csv(path)
    # Spark renames headers that differ only in case; the first record has them as written.
    written = _csv_reader(spark, infer=False, header=False).csv(path).first()
    names = [name or "" for name in written] if written else table.columns
    number = "record"
    while number in names:
        number += "_"
    numbered = number_records(table.toDF(*[f"c{i}" for i in range(len(names))]), number)
    return select_identity(numbered.toDF(*names, number), key=number)
