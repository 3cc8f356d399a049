"""The three "missing value" tests the ledger uses.

They are deliberately different and must not be unified:

* :func:`is_blank` - a cell is blank when it is NULL or its trimmed,
  case-folded text is '', 'nan', 'none' or 'null' (merges and repair passes);
* :func:`is_skipped_player` - the main pass skips a player whose text,
  lower-cased but not trimmed, is '' or 'nan' (so ' ' and 'None' are looked up);
* plain emptiness (``== ''``) decides whether a match has value text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.money import NULL_WORDS
from touchline.functions.text import col_of, py_trim


def is_blank(c: Column | str) -> Column:
    c = col_of(c).cast("string")
    return c.isNull() | F.lower(py_trim(c)).isin("", *NULL_WORDS)


def null_if_blank(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def is_skipped_player(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNull() | F.lower(c).isin("", "nan")
