"""Members of each country over time: joins, moves, deletions, retention, and the erasure of deleted members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.time import utc_date, utc_year
from geocount.operators.changes import dedupe_members, latest_changes, valid_changes
from geocount.operators.reports import matched_only
from geocount.operators.resolve import annotate

YEAR_MICROS = 365 * 86_400_000_000


def profiles_since(members: DataFrame, columns: list[str]) -> DataFrame:
    """One row per profile id with ``columns`` of its current row and ``joined``, its earliest creation."""
    joined = members.groupBy(F.col("id").alias("_id")).agg(F.min("creation_date").alias("joined"))
    return dedupe_members(members, columns).join(joined, F.col("id") == F.col("_id")).drop("_id")


def country_population_balance(members: DataFrame, changes: DataFrame, rules=None) -> DataFrame:
    """Per month and country: profiles that joined, moved in, moved out or were deleted, and those left.

    A profile's state at a month's end follows its last valid change made
    before it, else its base row; a change made before the profile was created
    takes effect when it is.  Each profile is first reduced to one row per month in
    which its state may change, so the window per profile stays short however many
    changes it has.
    """
    month = lambda at: F.trunc(utc_date(at), "month")
    base = profiles_since(members, ["location"]).select("id", month("joined").alias("first"), "location")
    made = valid_changes(changes, members).select(
        "member_id", month("changed_at").alias("month"), F.struct("changed_at", "change_id", "op", "location").alias("change")
    )
    moved = base.select("id", "first").join(made, F.col("id") == F.col("member_id")).select(
        "id", F.greatest("month", "first").alias("month"), "change"
    )
    start = F.struct(
        F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit("update").alias("op"), "location",
    )
    states = (
        base.select("id", F.col("first").alias("month"), start.alias("change"))
        .unionByName(moved)
        .groupBy("id", "month")
        .agg(F.max("change").alias("change"))  # a base row has no time and gives way to any change
        .select("id", "month", (F.col("change.op") == "delete").alias("gone"), F.col("change.location").alias("location"))
    )
    placed = annotate(states, "location", rules).select(
        "id", "month", "gone", F.when(~F.col("gone"), F.col("rule.label")).alias("now")
    )
    order = Window.partitionBy("id").orderBy("month")
    steps = placed.select(
        "month", "gone", "now", F.lag("now").over(order).alias("before"), F.lag("gone").over(order).isNull().alias("new")
    ).where(~F.col("now").eqNullSafe(F.col("before")))
    entered = F.struct(F.col("now").alias("country"), F.when(F.col("new"), "joined").otherwise("moved_in").alias("kind"))
    left = F.struct(F.col("before").alias("country"), F.when(F.col("gone"), "deleted").otherwise("moved_out").alias("kind"))
    kinds = ("joined", "moved_in", "moved_out", "deleted")
    counts = (
        steps.select("month", F.explode(F.array(entered, left)).alias("step"))
        .where(F.col("step.country").isNotNull())
        .groupBy("month", F.col("step.country").alias("country"))
        .agg(*[F.count(F.when(F.col("step.kind") == kind, 1)).alias(kind) for kind in kinds])
    )
    so_far = Window.partitionBy("country").orderBy("month")
    change = F.col("joined") + F.col("moved_in") - F.col("moved_out") - F.col("deleted")
    return counts.select("month", "country", *kinds, F.sum(change).over(so_far).alias("closing"))


def retention_by_country(members: DataFrame, rules=None) -> DataFrame:
    """Per country, year of joining and full years since: profiles old enough, and those still visiting.

    The table is observed until its latest visit.  Profiles are counted by how
    many years they could and did stay before those counts are spread over
    the years.
    """
    end = members.agg(F.max(F.unix_micros("last_access_date"))).scalar()
    profiles = matched_only(profiles_since(members, ["location", "last_access_date"]), rules)
    years = lambda until: F.floor((until - F.unix_micros("joined")) / F.lit(YEAR_MICROS)).cast("int")
    stays = profiles.select(
        "country", utc_year("joined").alias("cohort"), years(end).alias("possible"),
        years(F.unix_micros("last_access_date")).alias("stayed"),
    )
    counted = stays.where("possible >= 0").groupBy("country", "cohort", "possible", "stayed").agg(F.count("*").alias("n"))
    return (
        counted.withColumn("years", F.explode(F.sequence(F.lit(0), "possible")))
        .groupBy("country", "cohort", "years")
        .agg(F.sum("n").alias("eligible"), F.sum(F.when(F.col("stayed") >= F.col("years"), F.col("n")).otherwise(0)).alias("retained"))
        .withColumn("share", F.col("retained") / F.col("eligible"))
    )


def deleted_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """``member_id`` of every member whose last valid change is a delete."""
    return latest_changes(valid_changes(changes, members)).where(F.col("last_op") == "delete").select("member_id")


def without_members(table: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` names no erased member; rows with a null key stay."""
    return table.join(erased.select(F.col("member_id").alias("_erased")), F.col(key) == F.col("_erased"), "left_anti")


def rows_per_member(tables: dict[str, list[tuple[DataFrame, str]]], erased: DataFrame) -> DataFrame:
    """Per erased member, how many rows name it in each group of ``(table, key column)`` pairs."""
    found = None
    for name, parts in tables.items():
        for table, key in parts:
            rows = table.groupBy(F.col(key).alias("member_id")).agg(F.count("*").alias("n")).withColumn("kind", F.lit(name))
            found = rows if found is None else found.unionByName(rows)
    return erased.join(found, "member_id", "left").groupBy("member_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in tables]
    )
