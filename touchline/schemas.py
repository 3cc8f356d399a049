"""Fixed schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six ledger columns a run may write; row_id, player and squad never change.
EDITABLE_COLUMNS = ("matched_club", "url", "value_raw", "value", "updated_at", "status")

LEDGER_COLUMNS = ("row_id", "player", "squad") + EDITABLE_COLUMNS

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("squad", T.StringType()),
        T.StructField("matched_club", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("value_raw", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

# CSV header of an exported ledger, in column order.
LEDGER_CSV_HEADER = (
    "row_id",
    "Player",
    "Squad",
    "Matched Club",
    "Profile URL",
    "Market Value (raw)",
    "Market Value (int)",
    "Updated At",
    "Status",
)

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("request_key", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("value_raw", T.StringType()),
    ]
)

RESULT_COLUMNS = LEDGER_COLUMNS + ("source",)

PRIMARY = "primary"
FALLBACK = "fallback"
ERROR_SOURCE = "error"

# Text format of the ledger's timestamp cells.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
