"""Catalogue profiles that are likely the same player, and their merger.

Two profiles are duplicates if they have the same birth year, share a club and
have nearly the same name: one edit (of a single character) is allowed for every
eight characters of the longer name.  Pairs are found without comparing all
names: a name cut into one piece more than the edits allowed has at least one
piece that the other name holds unchanged, at nearly the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.blanks import is_blank
from touchline.functions.money import parse_amount
from touchline.functions.text import norm_key, norm_key_array
from touchline.operators.clubs import directory_names
from touchline.session import ship_package
from touchline.sources.tables import materialize

# Characters of the longer name for each edit.
CHARACTERS_PER_EDIT = 8


def whole_catalogue(profiles: DataFrame, additions: DataFrame) -> DataFrame:
    """The catalogue with the additions whose ids it doesn't hold yet."""
    return profiles.unionByName(additions.join(profiles.select("profile_id"), "profile_id", "left_anti").select(*profiles.columns))


def _pieces(length: Column, edits: Column) -> Column:
    """Where ``edits + 1`` pieces of nearly equal size lie in a text: structs of number, start (from 1) and size."""
    def piece(i: Column) -> Column:
        start = F.floor(i * length / (edits + 1)).cast("int")
        return F.struct(i.alias("i"), (start + 1).alias("start"), (F.floor((i + 1) * length / (edits + 1)).cast("int") - start).alias("size"))

    return F.transform(F.sequence(F.lit(0), edits), piece)


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def close_names(names: DataFrame, within: list[str]) -> DataFrame:
    """Pairs of near-equal names: the columns ``within``, which both share, ``name`` and ``other``.

    ``names`` has distinct rows of ``within`` and ``name``.  The longer name of a
    pair is cut into pieces; the shorter one offers the parts that could be one,
    for each length that a longer partner may have.
    """
    n = F.length("name")
    cut = names.select(*within, "name", n.alias("length"), F.explode(_pieces(n, _edits(n))).alias("p"))
    pieces = cut.select(*within, F.col("name").alias("other"), "length", "p.i", F.expr("substring(name, p.start, p.size)").alias("part"))
    lengths = F.filter(F.sequence(n, F.floor(n * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int")), lambda m: m - n <= _edits(m))
    offers = names.select(*within, "name", F.explode(lengths).alias("length"))
    offers = offers.select(*within, "name", "length", F.explode(_pieces(F.col("length"), _edits(F.col("length")))).alias("p"))
    starts = F.sequence(F.col("p.start") - _edits(F.col("length")), F.col("p.start") + _edits(F.col("length")))
    offers = offers.select(*within, "name", "length", "p", F.explode(starts).alias("start")).where("start > 0 AND start + p.size - 1 <= length(name)")
    offers = offers.select(*within, "name", "length", "p.i", F.expr("substring(name, start, p.size)").alias("part"))
    pairs = offers.join(pieces, [*within, "length", "i", "part"]).where("name <> other").select(*within, "name", "other").distinct()
    return pairs.where(F.levenshtein("name", "other") * CHARACTERS_PER_EDIT <= F.greatest(F.length("name"), F.length("other")))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group``: the least node that links (``a``, ``b``) lead to from each linked node.

    Each round a node takes the least group among its neighbours', and then the
    group of that group, so a chain of links needs few rounds.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    groups = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(groups.toDF("b", "near"), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        least = groups.join(near, "node").select("node", F.col("group").alias("before"), F.least("group", "near").alias("group"))
        onward = groups.toDF("group", "next")
        new = materialize(least.join(onward, "group").select("node", "before", F.least("group", "next").alias("group")), "groups")
        groups = new.select("node", "group")
        if new.where("before <> `group`").isEmpty():
            return groups


def profile_duplicates(catalogue: DataFrame, clubs: DataFrame) -> DataFrame:
    """``profile_id, group_id`` of every profile that has a duplicate; a group is named by its least id.

    Profiles of one name, birth year and club are one group without being paired,
    so a name that thousands share costs no more than a rare one.
    """
    ship_package(catalogue.sparkSession)
    keyed = catalogue.where("birth_year IS NOT NULL AND display_name IS NOT NULL").select(
        "profile_id", "birth_year", norm_key(F.col("display_name")).alias("name"), norm_key_array(F.filter("labels", lambda x: x.isNotNull())).alias("labels")
    )
    names = directory_names(clubs).where("key <> ''").select("key", "club_id").distinct()
    of_club = keyed.where("name <> ''").select("profile_id", "birth_year", "name", F.explode(F.array_distinct("labels")).alias("key")).join(names, "key")
    of_club = materialize(of_club.select("profile_id", "birth_year", "club_id", "name").distinct(), "club-profiles")
    same = ["birth_year", "club_id"]
    firsts = materialize(of_club.groupBy(*same, "name").agg(F.min("profile_id").alias("first")), "club-names")
    equal = of_club.join(firsts, [*same, "name"]).select(F.col("profile_id").alias("a"), F.col("first").alias("b"))
    near = close_names(firsts.select(*same, "name"), same)
    near = near.join(firsts.withColumnRenamed("first", "a"), [*same, "name"]).join(firsts.toDF(*same, "other", "b"), [*same, "other"])
    return connected_groups(equal.union(near.select("a", "b"))).toDF("profile_id", "group_id")


def merge_profiles(catalogue: DataFrame, groups: DataFrame) -> DataFrame:
    """One record for each player: a group's profiles, or a profile without a duplicate, made one.

    Members come in the order of their ids.  The first gives id and address; name,
    position and value are the first that aren't blank.  Labels are those of all
    members in order, each once by its match key.
    """
    ship_package(catalogue.sparkSession)
    grouped = catalogue.join(groups, "profile_id", "left").withColumn("group_id", F.coalesce("group_id", "profile_id"))
    member = F.struct("profile_id", "profile_url", "display_name", "position", "birth_year", "labels", parse_amount(F.col("value_raw")).alias("value"))
    merged = grouped.groupBy("group_id").agg(F.sort_array(F.collect_list(member)).alias("m"))

    def first(values: Column, keep) -> Column:
        return F.get(F.filter(values, keep), F.lit(0))

    labels = F.flatten(F.transform("m", lambda m: F.coalesce(m.labels, F.array().cast("array<string>"))))
    read = merged.select("m", F.filter(labels, lambda x: ~is_blank(x)).alias("labels")).withColumn("keys", norm_key_array("labels"))
    return read.select(
        F.col("m")[0]["profile_id"].alias("profile_id"),
        F.col("m")[0]["profile_url"].alias("profile_url"),
        first(F.col("m.display_name"), lambda x: ~is_blank(x)).alias("display_name"),
        first(F.col("m.position"), lambda x: ~is_blank(x)).alias("position"),
        first(F.col("m.birth_year"), lambda x: x.isNotNull()).alias("birth_year"),
        F.filter("labels", lambda x, i: F.array_position("keys", F.get("keys", i)) == i + 1).alias("labels"),
        first(F.col("m.value"), lambda x: x.isNotNull()).alias("value"),
        F.col("m.profile_id").alias("members"),
    )
