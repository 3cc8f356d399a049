"""Money text to whole amounts, as one JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import EURO_MOJIBAKE, POUND_MOJIBAKE, WS_CLASS, col_of, py_trim

# Words that mean "no value" in money and ledger cells (compared case-folded).
NULL_WORDS = ("null", "none", "nan")

# Number with at most one decimal separator, then an optional scale letter.
_AMOUNT_RE = r"^([0-9]+(?:[.,][0-9]+)?)" + WS_CLASS + r"*([mMkK])?\z"


def parse_amount(c: Column | str) -> Column:
    """Whole amount of a money text, or NULL.

    The currency sign is dropped, not converted.  '€1,5 M' is 1500000 (the
    comma is a decimal point), '€1.005k' is 1005 (rounded half to even on the
    double), and text that is not a plain scaled number keeps only its digits,
    so '1,250,000' is 1250000 and '€1.20bn' is 120.  Results beyond the signed
    64-bit range are NULL.
    """
    raw = col_of(c)
    t = py_trim(raw)
    blank = raw.isNull() | (t == "") | F.lower(t).isin(*NULL_WORDS)

    s = raw
    for sign in ("€", "$", "£", EURO_MOJIBAKE, POUND_MOJIBAKE):
        s = F.replace(s, F.lit(sign), F.lit(""))
    s = py_trim(F.replace(s, F.lit(" "), F.lit(" ")))
    compact = F.replace(s, F.lit(" "), F.lit(""))

    number = F.regexp_extract(compact, _AMOUNT_RE, 1)
    scale_letter = F.lower(F.regexp_extract(compact, _AMOUNT_RE, 2))
    base = F.replace(number, F.lit(","), F.lit(".")).try_cast("double")
    factor = F.when(scale_letter == "m", F.lit(1_000_000.0)).when(scale_letter == "k", F.lit(1_000.0)).otherwise(F.lit(1.0))
    rounded = F.rint(base * factor)
    # A cast would turn larger doubles into the largest long.
    scaled = F.when(rounded < 2.0**63, rounded.try_cast("long"))

    digits = F.regexp_replace(s, "[^0-9]", "")
    joined = F.when(digits != "", digits.try_cast("long"))

    return (
        F.when(blank, F.lit(None).cast("long"))
        .when(compact.rlike(_AMOUNT_RE), scaled)
        .otherwise(joined)
    )
