"""Fuzzy name and club scores as JVM-side column expressions.

Name score (query q against candidate r, both match keys), first rule wins:

* 0 when the candidate's raw name is '';
* 3 when the keys are equal;
* 2 when either key contains the other (an empty query is in everything);
* 1 when they share at least min(2, distinct query tokens) distinct tokens;
* 1 under the short-name rule: both have two or more tokens, the first and
  last tokens reduced to a-z are all non-empty, the last tokens are equal or
  one is a prefix of the other (shorter at least 4 letters) or they agree in
  their first 5 letters, and one first token is a prefix of the other with
  the query's at least 3 letters long;
* 0 otherwise.

Club score (squad against each label), the best over labels: 3 equal,
2 containment, 1 a shared token.  The first label reaching the best score
is reported; with no overlap the first label is still reported.

Total ranking weight: 10 * name + 4 * club + 1 when the value text is not ''.
Every total from 10 to 43 arises from a single (name, club, value) triple,
so ordering by total alone is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import col_of, letters_only, tokens


def _first_last(key: Column) -> tuple[Column, Column, Column]:
    parts = tokens(key)
    first = letters_only(F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit("")))
    last = letters_only(F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit("")))
    return F.size(parts), first, last


def short_name_rule(q: Column | str, r: Column | str) -> Column:
    q, r = col_of(q), col_of(r)
    nq, qf, ql = _first_last(q)
    nr, rf, rl = _first_last(r)
    same_last = (
        (ql == rl)
        | ((F.least(F.length(ql), F.length(rl)) >= 4) & (ql.startswith(rl) | rl.startswith(ql)))
        | ((F.length(ql) >= 5) & (F.length(rl) >= 5) & (F.substring(ql, 1, 5) == F.substring(rl, 1, 5)))
    )
    first_prefix = (F.length(qf) >= 3) & (rf.startswith(qf) | qf.startswith(rf))
    return (
        (nq >= 2) & (nr >= 2)
        & (qf != "") & (rf != "") & (ql != "") & (rl != "")
        & same_last & first_prefix
    )


def name_score(q: Column | str, r: Column | str, raw_name: Column | str) -> Column:
    """Integer 0-3 score of candidate key ``r`` for query key ``q``."""
    q, r, raw_name = col_of(q), col_of(r), col_of(raw_name)
    qt = F.array_distinct(tokens(q))
    rt = F.array_distinct(tokens(r))
    shared = F.size(F.array_intersect(qt, rt))
    return (
        F.when(raw_name == "", 0)
        .when(q == r, 3)
        .when(r.contains(q) | q.contains(r), 2)
        .when((F.size(qt) > 0) & (shared >= F.least(F.size(qt), F.lit(2))), 1)
        .when(short_name_rule(q, r), 1)
        .otherwise(0)
        .cast("int")
    )


def label_scores(squad_key: Column | str, label_keys: Column | str) -> Column:
    """Per-label club scores (array of int), aligned with the labels."""
    s = col_of(squad_key)
    st = tokens(s)

    def one(k: Column) -> Column:
        return (
            F.when(k == "", 0)
            .when(k == s, 3)
            .when(k.contains(s) | s.contains(k), 2)
            .when(F.arrays_overlap(st, tokens(k)), 1)
            .otherwise(0)
        )

    return F.transform(col_of(label_keys), one)


def club_score_and_label(
    squad_raw: Column | str, squad_key: Column | str, labels: Column | str, label_keys: Column | str
) -> tuple[Column, Column]:
    """``(club_score, matched_club)`` of one squad against a label list.

    An empty squad (before normalising) scores 0 and reports the first label.
    """
    squad_raw, labels = col_of(squad_raw), col_of(labels)
    scores = label_scores(squad_key, label_keys)
    best = F.coalesce(F.array_max(scores), F.lit(0))
    club = F.when(squad_raw == "", F.lit(0)).otherwise(best).cast("int")
    first_label = F.coalesce(F.try_element_at(labels, F.lit(1)), F.lit(""))
    winner = F.try_element_at(labels, F.array_position(scores, best).cast("int"))
    label = F.when((squad_raw == "") | (best == 0), first_label).otherwise(F.coalesce(winner, F.lit("")))
    return club, label


def ranking_total(name: Column | str, club: Column | str, value_raw: Column | str) -> Column:
    has_value = F.when(col_of(value_raw) != "", 1).otherwise(0)
    return (col_of(name) * 10 + col_of(club) * 4 + has_value).cast("int")
