"""Matching rows to candidates: lookup join, scoring, top 1, source choice.

Scores depend only on the request key and the squad, so all scoring runs
on the distinct ``(request_key, squad)`` work keys and results are joined
back to rows at the end.  A name shared by a large part of the roster (a
mononym, a repeated export row) is therefore scored once per squad, not once
per row, and two rows with equal player and squad get equal results by
construction.

The lookup join pairs work keys with the candidates of their request key.
Adaptive execution picks a broadcast join when the candidate side is small
at run time and splits skewed partitions otherwise.  The top-1 choice is an
aggregate, so its partial step runs in the same stage as the join and only
one winner per work key and tier is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.money import parse_amount
from touchline.functions.scoring import club_score_and_label, name_score, ranking_total
from touchline.functions.text import norm_key, norm_key_array, wall_clock
from touchline.operators.extract import flat_candidates, split_rows
from touchline.operators.nested import nested_candidates
from touchline.schemas import ERROR_SOURCE, FALLBACK, PRIMARY
from touchline.session import ship_package
from touchline.site import DEFAULT_SITE, SiteLayout
from touchline.sources.tables import materialize

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

MATCH_FIELDS = ("total", "name_score", "club_score", "pos", "url", "matched_club", "value_raw")


def extract_candidates(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """All candidates of the latest good page per key and tier, both tiers."""
    return flat_candidates(split_rows(pages), site).unionByName(nested_candidates(pages, site))


def keyed_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates with their name and label match keys (computed once each)."""
    return candidates.withColumn("name_key", norm_key(F.col("name"))).withColumn(
        "label_keys", norm_key_array(F.col("labels"))
    )


def work_keys(rows: DataFrame) -> DataFrame:
    """Distinct ``(request_key, squad)`` of the rows to resolve, with match keys."""
    keys = rows.select("request_key", F.coalesce(F.col("squad"), F.lit("")).alias("squad")).distinct()
    return keys.withColumn("q", norm_key(F.col("request_key"))).withColumn("s", norm_key(F.col("squad")))


def score_pairs(work: DataFrame, candidates: DataFrame) -> DataFrame:
    """Work-key/candidate pairs with a name score above 0, plus club score and total."""
    pairs = work.join(candidates, "request_key").withColumn(
        "name_score", name_score(F.col("q"), F.col("name_key"), F.col("name"))
    )
    pairs = pairs.where(F.col("name_score") > 0)
    club, label = club_score_and_label(F.col("squad"), F.col("s"), F.col("labels"), F.col("label_keys"))
    return (
        pairs.withColumn("club_score", club)
        .withColumn("matched_club", label)
        .withColumn("total", ranking_total(F.col("name_score"), F.col("club_score"), F.col("value_raw")))
    )


def _winner_struct() -> Column:
    # Ordering key first: highest total, then the earliest position.
    return F.struct(
        F.col("total"),
        (-F.col("pos")).alias("neg_pos"),
        *[F.col(c) for c in MATCH_FIELDS if c != "total"],
    )


def best_per_tier(scored: DataFrame) -> DataFrame:
    """``request_key, squad, p, f``: the primary and fallback winners (or NULL).

    Grouping by one struct gives the aggregate a shuffle of its own, for one
    winner a task and work key.  The join before it is then free to split a name
    that many squads share over several tasks.
    """
    w = _winner_struct()
    best = scored.groupBy(F.struct("request_key", "squad").alias("work")).agg(
        F.max(F.when(F.col("tier") == PRIMARY, w)).alias("p"),
        F.max(F.when(F.col("tier") == FALLBACK, w)).alias("f"),
    )
    return best.select("work.request_key", "work.squad", "p", "f")


def page_state(pages: DataFrame) -> DataFrame:
    """Per request key: which tiers have a latest fetch and whether the fallback failed."""
    fb = F.col("tier") == FALLBACK
    return pages.groupBy("request_key").agg(
        F.max(F.col("tier") == PRIMARY).alias("has_primary"),
        F.max(fb).alias("has_fallback"),
        F.max(fb & F.col("failed")).alias("fallback_failed"),
        F.max(F.when(fb & F.col("failed"), F.col("error"))).alias("fallback_error"),
    )


def choose_source(work: DataFrame, winners: DataFrame, state: DataFrame) -> DataFrame:
    """One choice per work key whose request key has any stored page.

    A primary winner with value text stands.  Otherwise a failed fallback
    fetch makes the lookup an error, a fallback winner replaces the primary
    whole, and failing both the primary winner (or no match) stands.
    """
    base = work.join(state, "request_key").join(winners, ["request_key", "squad"], "left")
    p, f = F.col("p"), F.col("f")
    p_ok = p.isNotNull() & (p["value_raw"] != "")
    source = (
        F.when(p_ok, F.lit(PRIMARY))
        .when(F.coalesce(F.col("fallback_failed"), F.lit(False)), F.lit(ERROR_SOURCE))
        .when(f.isNotNull(), F.lit(FALLBACK))
        .otherwise(F.lit(PRIMARY))
    )
    chosen = base.withColumn("source", source)
    match = F.when(F.col("source") == PRIMARY, p).when(F.col("source") == FALLBACK, f)
    return chosen.select(
        "request_key",
        "squad",
        "source",
        match.alias("m"),
        F.when(F.col("source") == ERROR_SOURCE, F.col("fallback_error")).alias("error"),
    )


def classify(choices: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ledger cells of each choice: amount, time stamp and status."""
    m = F.col("m")
    is_error = F.col("source") == ERROR_SOURCE
    value_raw = F.coalesce(m["value_raw"], F.lit(""))
    status = (
        F.when(is_error, F.concat(F.lit("error:"), F.coalesce(F.col("error"), F.lit(""))))
        .when(m.isNull(), F.lit("not_found"))
        .when(value_raw != "", F.lit("ok"))
        .otherwise(F.lit("value_not_found"))
    )
    return choices.select(
        "request_key",
        "squad",
        F.coalesce(m["matched_club"], F.lit("")).alias("matched_club"),
        F.coalesce(m["url"], F.lit("")).alias("url"),
        value_raw.alias("value_raw"),
        parse_amount(value_raw).alias("value"),
        wall_clock(as_of).alias("updated_at"),
        status.alias("status"),
        "source",
        "error",
    )


def to_rows(rows: DataFrame, by_work: DataFrame) -> DataFrame:
    """Attach work-key level results to every row with that key and squad."""
    keyed = rows.withColumn("_squad", F.coalesce(F.col("squad"), F.lit("")))
    return keyed.join(
        by_work.withColumnRenamed("squad", "_squad"), ["request_key", "_squad"]
    ).drop("_squad")


def escalated_keys(work: DataFrame, primary_winners: DataFrame) -> DataFrame:
    """Request keys with a work key whose primary winner is missing or has no
    value text: only these need their rendered page parsed."""
    p = F.col("p")
    j = work.select("request_key", "squad").join(primary_winners, ["request_key", "squad"], "left")
    return j.where(p.isNull() | (p["value_raw"] == "")).select("request_key").distinct()


class Resolution:
    """The stages of resolving rows against stored pages, built lazily.

    Each attribute is a DataFrame plan; nothing runs until an action.
    ``candidates``, ``scored`` and ``winners`` cover both tiers in full (the
    per-pair views); the source choice instead parses rendered pages only
    for keys the flat pages cannot answer, as the cheap source comes first.
    """

    def __init__(
        self,
        rows: DataFrame,
        pages: DataFrame,
        as_of: _dt.datetime = DEFAULT_AS_OF,
        site: SiteLayout = DEFAULT_SITE,
        save_keys: bool = False,
    ):
        ship_package(rows.sparkSession)
        self.rows = rows
        # Only pages that some row asks for are read and parsed.
        requested = rows.select("request_key").distinct()
        pages = pages.join(requested, "request_key", "left_semi")
        self.pages = pages
        self.as_of = as_of
        # The keyed work table feeds every branch below.  Its distinct step is
        # one shuffle that adaptive execution reuses across branches; with
        # save_keys it is written once to the shared checkpoint folder, so
        # the match keys are computed once as well.
        self.work = materialize(work_keys(rows), "work_keys") if save_keys else work_keys(rows)
        flat = flat_candidates(split_rows(pages), site)
        self.candidates = flat.unionByName(nested_candidates(pages, site))
        self.scored = score_pairs(self.work, keyed_candidates(self.candidates))
        self.winners = best_per_tier(self.scored)
        self.state = page_state(pages)

        primary_scored = score_pairs(self.work, keyed_candidates(flat))
        primary = best_per_tier(primary_scored).select("request_key", "squad", "p")
        self.primary = primary
        needed = pages.join(escalated_keys(self.work, primary), "request_key", "left_semi")
        fallback_scored = score_pairs(self.work, keyed_candidates(nested_candidates(needed, site)))
        fallback = best_per_tier(fallback_scored).select("request_key", "squad", "f")
        choice_winners = primary.join(fallback, ["request_key", "squad"], "full")
        self.choices = choose_source(self.work, choice_winners, self.state)
        self.classified = classify(self.choices, as_of)

    def _row_keys(self) -> DataFrame:
        return self.rows.select("row_id", "player", "squad", "request_key")

    def attached(self) -> DataFrame:
        """Every row paired with every candidate of its request key."""
        return self._row_keys().join(self.candidates, "request_key").select(
            "row_id", "player", "squad", "tier", "pos", "name", "url", "labels", "value_raw"
        )

    def scored_rows(self) -> DataFrame:
        """Row-level pairs scoring above 0, with name and club scores."""
        cols = ("tier", "pos", "name_score", "club_score", "matched_club", "total", "url", "value_raw")
        return to_rows(self._row_keys(), self.scored.select("request_key", "squad", *cols)).select("row_id", *cols)

    def best_rows(self) -> DataFrame:
        """The winner per row and tier, from the per-tier winners."""
        fields = ["pos", "total", "name_score", "club_score", "url", "matched_club", "value_raw"]
        per_tier = self.winners.select(
            "request_key",
            "squad",
            F.explode(
                F.array(
                    F.struct(F.lit(PRIMARY).alias("tier"), F.col("p").alias("w")),
                    F.struct(F.lit(FALLBACK).alias("tier"), F.col("f").alias("w")),
                )
            ).alias("t"),
        ).where(F.col("t.w").isNotNull())
        flat = per_tier.select("request_key", "squad", F.col("t.tier").alias("tier"), *[F.col(f"t.w.{c}").alias(c) for c in fields])
        return to_rows(self._row_keys(), flat).select("row_id", "tier", *fields)

    def chosen_rows(self) -> DataFrame:
        """The source choice per row: source, match fields (NULL without a match) and error."""
        m = F.col("m")
        flat = self.choices.select(
            "request_key", "squad", "source", m["url"].alias("url"), m["matched_club"].alias("matched_club"),
            m["value_raw"].alias("value_raw"), "error",
        )
        return to_rows(self._row_keys(), flat).select("row_id", "source", "url", "matched_club", "value_raw", "error")

    def results(self) -> DataFrame:
        """One result per row whose request key has any stored page."""
        out = to_rows(self.rows.select("row_id", "player", "squad", "request_key"), self.classified)
        return out.select(
            "row_id", "player", "squad", "matched_club", "url", "value_raw", "value", "updated_at", "status", "source"
        )

    def unanswered(self) -> DataFrame:
        """Rows whose request key has no stored page in any tier."""
        keys = self.pages.select("request_key").distinct()
        return self.rows.join(keys, "request_key", "left_anti")
