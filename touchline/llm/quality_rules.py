"""Quality rules learnt as a decision list, all in DataFrame expressions.

Every document gets a few statistics.  From those of labelled documents,
sequential covering learns rules for bad text: a rule grows by the threshold
that separates best until it is precise enough, loses conditions again that don't
hold on documents set aside, and takes the documents that it covers out before
the next rule is learnt.  The list becomes one conditional expression, so
applying it needs no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import remainder
from touchline.llm.store import save

SPACE = r"[\x20\x09-\x0D]+"
# Words in the runs that count as repeated when a text has them twice.
REPEAT_WORDS = 8

#: What rules look at, as expressions over the statistics.
MEASURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "same_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "log_words": "log2(1D + n_words)",
}


def _pairs(values: str, apart: int) -> Column:
    """Hash of each value with the one ``apart`` places on: runs twice as long."""
    rest = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, 1, rest), F.slice(values, apart + 1, rest), lambda a, b: F.xxhash64(a, b))


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of words, characters, lines and repetition of every whole text.

    A null text has no words.  Words are runs of characters other than ASCII
    white space; n_repeat_words counts words in runs of ``REPEAT_WORDS`` that the
    text has more than once, the first time included.  Other columns are not
    read.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # Texts end here, so that the following steps pass on numbers only.
    rows = rows.select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"),
    )
    rows = rows.withColumn("n_distinct", F.size(F.array_distinct("runs")).cast("long"))
    # Runs of 1, 2, 4 and then 8 words.
    apart = 1
    while apart < REPEAT_WORDS:
        rows = rows.withColumn("runs", _pairs("runs", apart))
        apart *= 2
    # Most texts repeat no run, so only the others sort theirs.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    rows = rows.withColumn("sorted", F.when(repeats, placed))
    again = F.expr("transform(sorted, (x, i) -> if(get(sorted, i - 1).run <=> x.run OR get(sorted, i + 1).run <=> x.run, x.at, NULL))")
    rows = rows.withColumn("places", F.sort_array(F.array_compact(again)))
    covered = f"""aggregate(places, struct(-{REPEAT_WORDS} AS last, 0L AS n),
        (a, at) -> struct(at AS last, a.n + least({REPEAT_WORDS}, at - a.last) AS n), a -> a.n)"""
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_distinct",
        "n_lines",
        "n_dup_lines",
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


@dataclass(frozen=True)
class Condition:
    """A measure is at least, or below, a bound."""

    measure: str
    at_least: bool
    bound: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.bound if self.at_least else value < self.bound


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: false for the first rule that it meets, else true."""
    return reduce(lambda column, rule: F.when(_holds(rule), F.lit(False)).otherwise(column), reversed(rules), F.lit(True))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """For each measure, bad and good documents between neighbouring cuts.

    One row for each measure and cut comes to the driver.
    """

    def bin_of(name: str) -> Column:
        value = F.expr(MEASURES[name])
        reached = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: value >= cut)
        return F.struct(F.lit(name).alias("measure"), F.size(reached).alias("bin"))

    bins = map(bin_of, cuts)
    found = rows.select("label", F.explode(F.array(*bins)).alias("x")).groupBy("x.measure", "x.bin")
    table = {name: [(0, 0)] * (len(values) + 1) for name, values in cuts.items()}
    for row in found.agg(F.count_if(F.col("label") == 0).alias("bad"), F.count_if(F.col("label") == 1).alias("good")).collect():
        table[row["measure"]][row["bin"]] = (row["bad"], row["good"])
    return table


def _precision(bad: int, good: int) -> float:
    return (bad + 0.5) / (bad + good + 1)


def _grow(rows: DataFrame, cuts: dict[str, list[float]], precision: float, most: int) -> Rule:
    """Add the threshold with the best gain until the rule is precise enough."""
    rule: Rule = ()
    while len(rule) < most:
        table = _counts(rows.where(_holds(rule)), cuts)
        total = [sum(x) for x in zip(*next(iter(table.values())))]
        if not total[0] or _precision(*total) >= precision:
            break
        best, gain = None, 0.0
        for name, bins in table.items():
            for i, bound in enumerate(cuts[name]):
                low = tuple(sum(x) for x in zip(*bins[: i + 1]))
                for at_least, (bad, good) in ((False, low), (True, (total[0] - low[0], total[1] - low[1]))):
                    # Bad documents kept, times how much more likely a document is bad.
                    value = bad * (_precision(bad, good) - _precision(*total))
                    if value > gain:
                        best, gain = Condition(name, at_least, bound), value
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The shortest start of the rule that does best on other documents, with what it covers there."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count_if(_holds(r) & (F.col("label") == label)) for r in starts for label in (0, 1)]).first()
    scored = [(_precision(counts[2 * i], counts[2 * i + 1]), -i) for i in range(len(starts))]
    best = -max(scored)[1]
    return starts[best], counts[2 * best], counts[2 * best + 1]


def learn(
    measured: DataFrame, labels: DataFrame, precision: float = 0.98, least_precision: float = 0.9, most_rules: int = 8, most_conditions: int = 3
) -> list[Rule]:
    """Learn rules for bad documents from all labelled ones.

    ``measured`` comes from ``statistics``; ``labels`` has doc_id and label (0
    bad, 1 good; nulls are left out, and of several labels the least counts).
    Two thirds of the documents grow rules and one third prunes them.  Learning
    ends when a rule's precision on the latter is below ``least_precision``.
    Without bad documents there are no rules, and every document stays.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label"))
    rows = save(measured.join(known, "doc_id").withColumn("prunes", remainder("doc_id", 3) == 0), "labelled-statistics")
    shares = [i / 40 for i in range(1, 40)]
    ranges = rows.groupBy("label").agg(*[F.percentile_approx(F.expr(e), shares).alias(n) for n, e in MEASURES.items()]).collect()
    cuts = {name: sorted({float(x) for row in ranges for x in row[name]}) for name in MEASURES}
    rules: list[Rule] = []
    while cuts["log_words"] and len(rules) < most_rules:
        left = rows.where(verdict(rules))
        rule = _grow(left.where("NOT prunes"), cuts, precision, most_conditions)
        if not rule:
            break
        rule, bad, good = _prune(left.where("prunes"), rule)
        if not bad or _precision(bad, good) < least_precision:
            break
        rules.append(rule)
    return rules
