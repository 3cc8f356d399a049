"""Text cleaning as Spark column expressions.

Matching keys must fold spacing, accents and case the way Python's own
string methods do, because that is how the keys were defined.  Most of the
work runs JVM-side; only rows that actually need Unicode normalisation or
HTML entity decoding cross into Python, through Arrow-batched pandas UDFs
that see NULL for every row they can skip.
"""

from __future__ import annotations

import datetime as _dt
import html
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python treats as whitespace (str.isspace / str.strip / re \s).
# Built from the rule instead of listed, so it always equals Python's own set.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# The same set as a Java regex character class.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in PY_WHITESPACE) + "]"

# Mis-decoded currency signs (UTF-8 bytes read as cp1252) and their repairs.
EURO_MOJIBAKE = "â‚¬"
POUND_MOJIBAKE = "Â£"

_PY_WS_RUN = re.compile(r"\s+")


def wall_clock(value: _dt.datetime) -> Column:
    """A local wall-clock time as a ``timestamp_ntz`` literal.

    Built from text, so the session's time zone cannot shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_trim(c: Column | str) -> Column:
    """Trim like Python's ``str.strip()``: every Unicode whitespace character."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of Unicode whitespace into one space."""
    return F.regexp_replace(col_of(c), WS_CLASS + "+", " ")


def is_ascii(c: Column | str) -> Column:
    c = col_of(c)
    return F.octet_length(c) == F.length(c)


def _ascii_norm(c: Column) -> Column:
    # For ASCII text NFKD and combining-mark removal change nothing and case
    # folding is plain lower-casing.
    return F.lower(collapse_ws(py_trim(c)))


def norm_text_py(value: str) -> str:
    """The match key in plain Python, used by the UDF for non-ASCII text."""
    s = _PY_WS_RUN.sub(" ", value.strip())
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return s.casefold()


@F.pandas_udf(T.StringType())
def _norm_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else norm_text_py(v))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _norm_array_udf(s: pd.Series) -> pd.Series:
    def one(arr):
        if arr is None:
            return None
        return [norm_text_py("None" if v is None else v) for v in arr]

    return s.map(one)


def _where_needed(needs: Column, arr: Column, udf, otherwise: Column) -> Column:
    """``udf`` of the arrays that need it, ``otherwise`` for the rest.

    The function sees an empty array for the rest.  With NULL there, Spark goes
    through all NULLs before a row again to weigh the batch, so a batch would take
    time with the square of its rows.
    """
    needs = F.coalesce(needs, F.lit(False))
    return F.when(needs, udf(F.when(needs, arr).otherwise(F.array().cast("array<string>")))).otherwise(otherwise)


def norm_key(c: Column | str) -> Column:
    """Match key of a text column: trim, collapse spaces, NFKD, drop combining
    marks, case-fold.  NULL is keyed as the text 'None'.

    ASCII values are folded in the JVM; only non-ASCII values are shipped to
    Python, where the standard library's Unicode tables are used.
    """
    s = F.coalesce(col_of(c).cast("string"), F.lit("None"))
    return F.coalesce(_norm_udf(F.when(~is_ascii(s), s)), _ascii_norm(s))


def norm_key_array(c: Column | str) -> Column:
    """Element-wise :func:`norm_key` of an array column, order and length kept."""
    arr = col_of(c)
    all_ascii = F.forall(arr, lambda x: x.isNull() | is_ascii(x))
    jvm = F.transform(arr, lambda x: _ascii_norm(F.coalesce(x, F.lit("None"))))
    return _where_needed(~all_ascii, arr, _norm_array_udf, jvm)


@F.pandas_udf(T.StringType())
def _unescape_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else html.unescape(v))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unescape_array_udf(s: pd.Series) -> pd.Series:
    return s.map(
        lambda arr: None if arr is None else [None if v is None else html.unescape(v) for v in arr]
    )


# Without this mark, a filter on a decoded field would be moved below the decoding and do it again.
_unescape_array_udf = _unescape_array_udf.asNondeterministic()


def html_unescape(c: Column | str) -> Column:
    """Decode HTML character references once, by the HTML5 rules.

    Only values holding '&' can change, so only those are sent to Python.
    """
    c = col_of(c)
    return F.coalesce(_unescape_udf(F.when(c.contains("&"), c)), c)


def html_unescape_array(c: Column | str) -> Column:
    arr = col_of(c)
    needs = F.exists(arr, lambda x: x.contains("&"))
    return _where_needed(needs, arr, _unescape_array_udf, arr)


def strip_tags(c: Column | str) -> Column:
    """Delete every '<...>' tag without putting a separator in its place."""
    return F.regexp_replace(col_of(c), "<[^>]+>", "")


def markup_to_text(c: Column | str) -> Column:
    """Tags deleted, references decoded once, trimmed."""
    return py_trim(html_unescape(strip_tags(c)))


def repair_money(c: Column | str) -> Column:
    """Replace mis-decoded euro and pound signs with the real ones."""
    return F.replace(F.replace(col_of(c), F.lit(EURO_MOJIBAKE), F.lit("€")), F.lit(POUND_MOJIBAKE), F.lit("£"))


def form_encode(c: Column | str) -> Column:
    """UTF-8 form encoding: letters, digits and '_.-~' stay, space is '+',
    every other byte is '%XX' in upper-case hex.

    ``url_encode`` differs from that rule only on '~' (escaped) and '*' (kept).
    """
    enc = F.url_encode(col_of(c))
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def tokens(c: Column | str) -> Column:
    """Space-separated tokens of a match key, empty tokens dropped."""
    return F.filter(F.split(col_of(c), " "), lambda t: t != "")


def letters_only(c: Column) -> Column:
    return F.regexp_replace(c, "[^a-z]", "")
