"""Secrets in texts: known forms, and strings that look random.

All work is done in DataFrame expressions.  Assignments, access keys and hex
strings are found by their form.  Other strings go through tests of randomness
for the encoding that their characters suggest:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: how often does the kind of character change?
* serial correlation: does a character depend on the one before?

A string must be compatible with randomness by the first and the last, and
unlike written text by the first two.  Letters of one case change no kind, so
there the share of the letters that are common in writing takes the place of the
runs.  How unlike is a p-value.  The limit for it
controls the share of false finds among all finds of the corpus (after Benjamini
and Hochberg), with weights by length, as long strings can be told apart better.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Strings that are tested for randomness.
STRING = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: int, kind_no: int, end: int>>"

#: Characters of base64 in the order of their values, with those of its URL form.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# In written text two letters of a word are equal this often, and neighbours
# differ in kind (small, capital, digit, other) this often at most.
TEXT_MATCHES = 0.065
TEXT_CHANGES = 0.2
# The letters most common in writing, and their share of it.
COMMON_LETTERS, TEXT_COMMON = "[etaoinsrhlETAOINSRHL]", 0.7

#: Encodings by the characters that they use, the first that fits, and the number of these.
ENCODINGS = (
    ("[0-9a-f]+|[0-9A-F]+", 16), ("[a-z]+|[A-Z]+", 26), ("[A-Z2-7]+", 32), ("[a-z0-9]+|[A-Z0-9]+", 36), ("[A-Za-z]+", 52), ("[A-Za-z0-9]+", 62),
)

# Deviations (in standard deviations) that a random string hardly reaches.
UNUSUAL = 3.3
# Accepted share of false finds.
FALSE_FINDS = 0.01

# Characters from which on length adds no more weight.
LONGEST_WEIGHED = 200

_CHUNK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _before(sizes: Column) -> Column:
    """For each number, the sum of those before it.

    Sums of chunks come first, so that long lists don't take quadratic time.
    """
    chunks = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _CHUNK).cast("int"))
    totals = F.transform(chunks, lambda c: _sum(F.slice(sizes, c * _CHUNK + 1, _CHUNK)))
    starts = F.transform(totals, lambda _, c: _sum(F.slice(totals, 1, c)))
    inside = F.transform(chunks, lambda c: F.struct(F.get(starts, c).alias("start"), F.slice(sizes, c * _CHUNK + 1, _CHUNK).alias("own")))
    return F.flatten(F.transform(inside, lambda x: F.transform(x.own, lambda _, i: x.start + _sum(F.slice(x.own, 1, i)))))


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places: structs of start, end and value, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.length(value) + gap)
    placed = F.zip_with(
        found,
        F.zip_with(_before(steps), gaps, lambda before, gap: before + gap),
        lambda value, start: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")),
    )
    # The last gap has no match after it.
    return F.when(text.rlike(pattern), F.filter(placed, lambda x: x.value.isNotNull()))


def _spans(matches: Column, kind: str) -> Column:
    spans = F.transform(matches, lambda m: F.struct(m.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), m.end.alias("end")))
    return F.coalesce(spans, F.array().cast(SPANS))


def _evidence(value: Column, places: Column) -> Column:
    """How many standard deviations a string is away from written text; null if it isn't random.

    ``places`` are the characters' places in the alphabet, less their mean.
    """
    n = F.length(value).cast("double")
    letters = F.coalesce(*[F.when(value.rlike(f"^({characters})$"), size) for characters, size in ENCODINGS], F.lit(64)).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.length(value) - F.length(F.replace(value, c, F.lit(""))), F.lit(2)),
    )
    uneven = (squares * letters / n - n - (letters - 1)) / F.sqrt(2 * (letters - 1) * (n - 1) / n)
    spread = F.aggregate(places, F.lit(0.0), lambda a, b: a + b * b)
    products = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: a * b)
    serial = F.aggregate(products, F.lit(0.0), lambda a, b: a + b) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
    pairs = n * (n - 1)
    unlike = (TEXT_MATCHES - (squares - n) / pairs) / F.sqrt(2 * TEXT_MATCHES * (1 - TEXT_MATCHES) / pairs)
    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    lively = (runs - TEXT_CHANGES * (n - 1)) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
    plain = (TEXT_COMMON * n - F.regexp_count(value, F.lit(COMMON_LETTERS))) / F.sqrt(TEXT_COMMON * (1 - TEXT_COMMON) * n)
    second = F.when(letters == 26, plain).otherwise(lively)
    is_random = value.rlike("[A-Za-z]") & (uneven < UNUSUAL) & (F.abs(serial) < UNUSUAL)
    return F.when(is_random, (unlike + second) / F.sqrt(F.lit(2.0)))


def _surprise(deviations: Column) -> Column:
    """Minus the natural logarithm of a bound on the normal distribution's tail."""
    return F.when(deviations > 0, deviations * deviations / 2 + 0.6931).otherwise(0.0)


def random_strings(text: Column) -> Column:
    """Strings that aren't found by their form: start, end and ``surprise``."""
    others = F.filter(_matches(text, STRING), lambda m: ~m.value.rlike(f"^({HEX}|{ACCESS})$"))
    # Each step is computed once for a string, as the next one reads it from a field.
    placed = F.transform(
        others, lambda m: F.struct(m.alias("m"), F.transform(F.split(m.value, ""), lambda c: F.instr(F.lit(ALPHABET), c).cast("double")).alias("at"))
    )
    mean = F.transform(placed, lambda x: F.struct(x.m.alias("m"), x.at.alias("at"), (F.aggregate(x.at, F.lit(0.0), lambda a, b: a + b) / F.size(x.at)).alias("mean")))
    apart = F.transform(mean, lambda x: F.struct(x.m.alias("m"), F.transform(x.at, lambda p: p - x["mean"]).alias("at")))
    tested = F.transform(apart, lambda x: F.struct(x.m.alias("m"), _evidence(x.m.value, x.at).alias("evidence")))
    return F.transform(
        tested, lambda x: F.struct(x.m.start.alias("start"), x.m.end.alias("end"), _surprise(x.evidence).alias("surprise"))
    )


def learn_limit(docs: DataFrame, text: str = "text", false_finds: float = FALSE_FINDS) -> tuple[float, float]:
    """Mean length of the corpus's strings, and the surprise from which on one is a find.

    Weights grow with a string's length up to ``LONGEST_WEIGHED`` characters, where
    the tests are as good as certain.

    Counts the strings of all documents by their rounded surprise, so that a few
    hundred rows come to the driver.
    """
    strings = docs.select(F.explode(random_strings(F.col(text))).alias("s")).select((F.col("s.end") - F.col("s.start")).alias("n"), "s.surprise")
    by_length = strings.groupBy("n", F.round(F.coalesce("surprise", F.lit(0.0)), 1).alias("surprise")).count()
    # Lengths and surprises are rounded together, as the weights need the mean length first.
    rows = by_length.groupBy(F.least("n", F.lit(LONGEST_WEIGHED)).alias("n"), F.least("surprise", F.lit(60.0)).alias("surprise")).agg(F.sum("count").alias("count")).collect()
    total = sum(r["count"] for r in rows)
    if not total:
        return 1.0, float("inf")
    mean = sum(r["n"] * r["count"] for r in rows) / total
    weighted = sorted(((r["surprise"] + math.log(r["n"] / mean), r["count"]) for r in rows), reverse=True)
    limit, finds = float("inf"), 0
    for surprise, count in weighted:
        finds += count
        if surprise > 0 and total * math.exp(-surprise) <= false_finds * finds:
            limit = surprise
    return mean, limit


def secret_spans(text: Column, mean: float, limit: float) -> Column:
    """All secrets of a text, ordered by start and kind: structs of start, kind_no and end.

    Places are in code points and ``end`` is exclusive; ``KINDS`` names the
    kinds.  ``mean`` and ``limit`` come from ``learn_limit``.  A string tested for
    randomness counts only if it overlaps no secret of a known form.
    """
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assign = F.filter(
        F.zip_with(_matches(text, ASSIGN), values, lambda m, v: F.struct(m.start.alias("start"), m.end.alias("end"), v.alias("value"))),
        lambda m: F.length(m.value) >= 12,
    )
    known = F.concat(_spans(assign, "assign"), _spans(_matches(text, ACCESS), "access"), _spans(_matches(text, HEX), "hex"))
    finds = F.filter(random_strings(text), lambda s: s.surprise + F.log(F.least(s.end - s.start, F.lit(LONGEST_WEIGHED)) / mean) >= limit)
    new = F.filter(_spans(finds, "random"), lambda s: ~F.exists(known, lambda k: (k.start < s.end) & (k.end > s.start)))
    return F.sort_array(F.concat(known, new))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind_no), s.start, s.end)), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of each secret; overlapping ones get one mark."""
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        new = s.start >= a.done
        piece = F.when(new, F.concat(F.substring(text, a.done + 1, s.start - a.done), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(a.done, s.end).alias("done"), F.concat(a.out, piece).alias("out"))

    rest = F.aggregate(spans, start, add, lambda a: F.concat(a.out, F.substring(text, a.done + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
