"""The profile change feed: validation, de-duplication, merging, history and monitoring.

The feed is delivered at least once and out of order.  Every job here first
reduces it to one row per ``change_id`` and orders a member's changes by
``changed_at`` then ``change_id``, never by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.time import utc_date
from geocount.operators.reports import RESOLVED, located, matched_only, with_resolution

CHANGE_COLUMNS = ("change_id", "member_id", "site_id", "op", "location", "changed_at", "received_at")
VALID_OPS = ("update", "delete")
MEMBER_COLUMNS = (
    "id", "site_id", "account_id", "display_name", "location", "reputation", "creation_date",
    "last_access_date", "website_url", "about_me", "views", "up_votes", "down_votes",
)


def dedupe_change_feed(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (redelivered rows are identical copies).

    An aggregation with a map-side partial step, so a change delivered many
    times is collapsed before the shuffle.
    """
    return changes.select(*CHANGE_COLUMNS).dropDuplicates(["change_id"])


def dedupe_members(members: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """One row per profile id: the latest export, then higher reputation, then smallest location.

    The choice is a ``min`` over a struct whose leading fields encode the
    ordering (later access and higher reputation first; a null location sorts
    before any text), computed with partial aggregation so a hot id is
    reduced map-side.  Rows still tied go to the smallest site, then the
    smallest account, null last.  Applying it to its own output changes
    nothing.  Only ``columns`` and the ordering columns are read.
    """
    rest = [c for c in MEMBER_COLUMNS if c != "id" and c in columns]
    key = F.struct(
        (-F.unix_micros("last_access_date")).alias("_k1"),
        (-F.col("reputation")).alias("_k2"),
        F.col("location").alias("_k3"),
        *([F.col("site_id").alias("_k4"), F.col("account_id").isNull().alias("_k5")] if "account_id" in rest else []),
        *[F.col(c) for c in rest],
    )
    best = members.groupBy("id").agg(F.min(key).alias("_best"))
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in rest])


def _with_reason(changes: DataFrame, members: DataFrame) -> DataFrame:
    """One row per change_id with ``reason``: the first failed check, or null when valid.

    Changes with a null member are set aside before the member lookup, so
    null keys never pile up in one join partition.
    """
    feed = dedupe_change_feed(changes)
    ids = members.select(F.col("id").alias("_member")).distinct()
    keyed = feed.where(F.col("member_id").isNotNull())
    looked_up = keyed.join(ids, F.col("member_id") == F.col("_member"), "left")
    known = F.col("_member").isNotNull()
    reason = (
        F.when(F.col("changed_at").isNull(), "null_changed_at")
        .when(~F.col("op").isin(*VALID_OPS), "bad_op")
        .when(~known, "unknown_member")
    )
    checked = looked_up.select(*CHANGE_COLUMNS, reason.alias("reason"))
    no_member = feed.where(F.col("member_id").isNull()).select(*CHANGE_COLUMNS, F.lit("null_member").alias("reason"))
    return checked.unionByName(no_member)


def validate_change_feed(changes: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (valid changes, quarantined changes with their reason).

    Checks, first failure wins: ``null_member``, ``null_changed_at``,
    ``bad_op`` (anything but exactly ``update``/``delete``), ``unknown_member``.
    Changes received before ``changed_at`` are valid.
    """
    checked = _with_reason(changes, members)
    valid = checked.where(F.col("reason").isNull()).select(*CHANGE_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select("change_id", "member_id", "op", "reason")
    return valid, rejected


def valid_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    return validate_change_feed(changes, members)[0]


def _member_order() -> Window:
    return Window.partitionBy("member_id").orderBy(F.col("changed_at").asc(), F.col("change_id").asc())


def latest_changes(valid: DataFrame) -> DataFrame:
    """Per member, the deciding change: latest ``changed_at``, ties to the highest ``change_id``.

    A grouped ``max`` over (changed_at, change_id, op, location) with partial
    aggregation, so a member with very many changes is reduced map-side.
    """
    last = valid.groupBy("member_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "location")).alias("_last")
    )
    return last.select(
        "member_id",
        F.col("_last.change_id").alias("last_change_id"),
        F.col("_last.op").alias("last_op"),
        F.col("_last.location").alias("new_location"),
    )


def apply_profile_changes(members: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Merge the feed into the deduplicated profiles by id: update, delete, or keep.

    With ``as_of`` only changes made at or before that instant are applied.
    The result is recomputed from the raw inputs, so a rerun with the same
    feed gives the same table.
    """
    base = dedupe_members(members, ["id", "site_id", "account_id", "location"])
    valid = valid_changes(changes, members)
    if as_of is not None:
        valid = valid.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    last = latest_changes(valid)
    merged = base.join(last, base["id"] == last["member_id"], "left")
    return merged.where(F.coalesce(F.col("last_op"), F.lit("update")) != "delete").select(
        F.col("id").cast("bigint"),
        F.col("site_id").cast("int"),
        F.col("account_id").cast("bigint"),
        F.when(F.col("last_op") == "update", F.col("new_location")).otherwise(F.col("location")).alias("location"),
        F.col("last_change_id").cast("bigint"),
    )


def _resolved_counts(profiles: DataFrame, name: str, rules=None) -> DataFrame:
    per_text = located(profiles).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_resolution(per_text, rules)
        .groupBy(RESOLVED)
        .agg(F.sum("n").cast("bigint").alias(name))
        .withColumnRenamed(RESOLVED, "location")
    )


def current_country_report(members: DataFrame, changes: DataFrame, threshold: int = 3, rules=None) -> DataFrame:
    """Profiles per resolved location after merging the feed, above ``threshold``."""
    current = apply_profile_changes(members, changes)
    return _resolved_counts(current, "count", rules).where(F.col("count") > F.lit(threshold))


def country_report_as_of(members: DataFrame, changes: DataFrame, as_of, rules=None) -> DataFrame:
    """Profiles per resolved location as they stood at ``as_of`` (no threshold)."""
    state = apply_profile_changes(members, changes, as_of=as_of)
    return _resolved_counts(state, "profiles", rules)


def country_count_changes(members: DataFrame, changes: DataFrame, rules=None) -> DataFrame:
    """Profiles per resolved location before and after the merge, and the difference."""
    before = _resolved_counts(dedupe_members(members, ["location"]), "before", rules)
    after = _resolved_counts(apply_profile_changes(members, changes), "after", rules)
    both = before.join(after, "location", "full")
    b = F.coalesce(F.col("before"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("after"), F.lit(0)).cast("bigint")
    return both.select("location", b.alias("before"), a.alias("after"), (a - b).alias("delta"))


def location_history(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Each valid change as a validity interval ``[valid_from, valid_to)`` of its member.

    ``valid_to`` is the next change's ``changed_at`` in (changed_at,
    change_id) order, null for the latest; intervals never overlap.
    """
    valid = valid_changes(changes, members)
    return valid.select(
        F.col("member_id").cast("bigint"),
        F.col("change_id").cast("bigint"),
        "op",
        "location",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(_member_order()).alias("valid_to"),
    )


def country_migrations(members: DataFrame, changes: DataFrame, rules=None) -> DataFrame:
    """Moves between matched countries from consecutive updates of the same member."""
    valid = valid_changes(changes, members)
    typed = (
        matched_only(valid.where(F.col("op") == "update"), rules)
        .select("change_id", F.col("country").alias("_country"))
    )
    ordered = valid.join(typed, "change_id", "left").select(
        "member_id",
        "changed_at",
        "change_id",
        "op",
        F.col("_country").alias("country"),
    )
    steps = ordered.select(
        F.lag("country").over(_member_order()).alias("from_country"),
        F.lag("op").over(_member_order()).alias("from_op"),
        F.col("country").alias("to_country"),
        "op",
    ).where(
        (F.col("from_op") == "update")
        & (F.col("op") == "update")
        & F.col("from_country").isNotNull()
        & F.col("to_country").isNotNull()
        & (F.col("from_country") != F.col("to_country"))
    )
    return steps.groupBy("from_country", "to_country").agg(F.count(F.lit(1)).cast("bigint").alias("moves"))


def delay_seconds(received: Column, changed: Column) -> Column:
    return (F.unix_micros(received) - F.unix_micros(changed)) / F.lit(1_000_000.0)


def change_arrival_lateness(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: changes, late ones, clock-skewed ones and the largest delay."""
    feed = dedupe_change_feed(changes).select(
        utc_date("received_at").alias("day"),
        "change_id",
        delay_seconds(F.col("received_at"), F.col("changed_at")).alias("delay"),
    )
    return feed.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).cast("bigint").alias("late_changes"),
        F.count(F.when(F.col("delay") < 0, 1)).cast("bigint").alias("skewed_changes"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def new_unmatched_spellings_in_changes(members: DataFrame, changes: DataFrame, rules=None) -> DataFrame:
    """Unmatched texts that arrive in updates but that no profile row holds."""
    updates = located(dedupe_change_feed(changes).where(F.col("op") == "update"))
    per_text = updates.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.min("changed_at").alias("first_changed_at"),
    )
    known = members.select("location").where(F.col("location").isNotNull()).distinct()
    fresh = per_text.join(known, "location", "left_anti")
    return with_resolution(fresh, rules).where(F.col("rule").isNull()).select(
        "location", "changes", "first_changed_at"
    )
