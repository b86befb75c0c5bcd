"""Change-feed validation, merging and history on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geocount.operators import changes as C

MEMBER_SCHEMA = (
    "id bigint, site_id int, account_id bigint, display_name string, location string, reputation bigint, "
    "creation_date timestamp, last_access_date timestamp, website_url string, about_me string, views int, "
    "up_votes int, down_votes int"
)
CHANGE_SCHEMA = (
    "change_id bigint, member_id bigint, site_id int, op string, location string, changed_at timestamp, "
    "received_at timestamp"
)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour)


def member(i, location, last_access=ts(1), reputation=1):
    return (i, 1, 100 + i, f"user{i}", location, reputation, ts(1), last_access, None, None, 0, 0, 0)


def test_dedupe_members_picks_latest_then_reputation_then_location(spark):
    rows = [
        member(1, "Old", last_access=ts(1)), member(1, "New", last_access=ts(2)),
        member(2, "Low", reputation=1), member(2, "High", reputation=9),
        member(3, "b"), member(3, None), member(3, "a"),
        member(4, "Same"), member(4, "Same"),
    ]
    df = spark.createDataFrame(rows, MEMBER_SCHEMA)
    got = {r["id"]: r["location"] for r in C.dedupe_members(df).collect()}
    assert got == {1: "New", 2: "High", 3: None, 4: "Same"}
    again = C.dedupe_members(C.dedupe_members(df))
    assert sorted(again.collect()) == sorted(C.dedupe_members(df).collect())


def feed(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_validate_reasons_in_order(spark):
    members = spark.createDataFrame([member(1, "X")], MEMBER_SCHEMA)
    changes = feed(spark, [
        (10, None, 1, "update", "A", ts(1), ts(1)),
        (11, 1, 1, "bogus", "A", None, ts(1)),
        (12, 1, 1, "UPDATE", "A", ts(1), ts(1)),
        (13, 99, 1, "update", "A", ts(1), ts(1)),
        (14, 1, 1, "update", "A", ts(2), ts(1)),
        (14, 1, 1, "update", "A", ts(2), ts(1)),
    ])
    valid, rejected = C.validate_change_feed(changes, members)
    assert {r["change_id"]: r["reason"] for r in rejected.collect()} == {
        10: "null_member", 11: "null_changed_at", 12: "bad_op", 13: "unknown_member"
    }
    assert [r["change_id"] for r in valid.collect()] == [14]


def test_apply_orders_by_change_time_not_arrival(spark):
    members = spark.createDataFrame([member(1, "Start"), member(2, "Gone"), member(3, "Kept")], MEMBER_SCHEMA)
    changes = feed(spark, [
        (20, 1, 1, "update", "Late arrival, earlier change", ts(3), ts(9)),
        (21, 1, 1, "update", "Latest change", ts(5), ts(6)),
        (22, 1, 1, "update", "Tie, lower id", ts(5), ts(6)),
        (23, 2, 1, "delete", None, ts(4), ts(4)),
    ])
    out = {r["id"]: (r["location"], r["last_change_id"]) for r in C.apply_profile_changes(members, changes).collect()}
    assert out == {1: ("Tie, lower id", 22), 3: ("Kept", None)}
    as_of = {r["id"]: r["location"] for r in C.apply_profile_changes(members, changes, as_of=ts(3, 12)).collect()}
    assert as_of == {1: "Late arrival, earlier change", 2: "Gone", 3: "Kept"}


def test_history_intervals_do_not_overlap(spark):
    members = spark.createDataFrame([member(1, "X")], MEMBER_SCHEMA)
    changes = feed(spark, [
        (30, 1, 1, "update", "B", ts(2), ts(2)),
        (31, 1, 1, "update", "A", ts(1), ts(8)),
        (32, 1, 1, "update", "C", ts(2), ts(2)),
    ])
    rows = sorted(C.location_history(members, changes).collect(), key=lambda r: (r["valid_from"], r["change_id"]))
    assert [(r["change_id"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (31, ts(1), ts(2)), (30, ts(2), ts(2)), (32, ts(2), None)
    ]


def test_count_changes_and_current_report_agree(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    changes = spark.read.parquet(f"{small_tables}/profile_changes.parquet")
    diff = C.country_count_changes(members, changes)
    assert diff.where(F.col("delta") != F.col("after") - F.col("before")).count() == 0
    after = {r["location"]: r["after"] for r in diff.collect() if r["after"] > 3}
    current = {r["location"]: r["count"] for r in C.current_country_report(members, changes).collect()}
    assert after == current
    far_future = C.country_report_as_of(members, changes, "2100-01-01 00:00:00")
    assert {r["location"]: r["profiles"] for r in far_future.collect()} == {
        r["location"]: r["after"] for r in diff.collect() if r["after"] > 0
    }


def test_lateness_counts(spark):
    changes = feed(spark, [
        (40, 1, 1, "update", "A", ts(1, 0), ts(1, 0)),
        (41, 1, 1, "update", "A", ts(1, 0), ts(1, 2)),
        (42, 1, 1, "update", "A", ts(1, 5), ts(1, 1)),
        (43, 1, 1, "update", "A", None, ts(1, 3)),
        (43, 1, 1, "update", "A", None, ts(1, 3)),
    ])
    (row,) = C.change_arrival_lateness(changes).collect()
    assert (row["changes"], row["late_changes"], row["skewed_changes"], row["max_delay_seconds"]) == (4, 1, 1, 7200.0)
