"""Clauses of single reports: empty inputs, dated reruns and time zones."""

from __future__ import annotations

import datetime as dt

from geocount.operators import changes, reports
from geocount.plans import jobs
from geocount.plans import reports as plans
from geocount.operators.graph import components


def profiles(spark, rows):
    """Made-up profile rows of (id, location, last seen)."""
    table = spark.createDataFrame(rows, "id long, location string, last_access_date timestamp")
    return table.selectExpr(
        "id", "1 as site_id", "id as account_id", "'n' as display_name", "location", "1L as reputation", "last_access_date as creation_date",
        "last_access_date", "null as website_url", "'bio' as about_me", "0 as views", "0 as up_votes", "0 as down_votes",
    )


def seen(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_rollup_has_its_overall_row_without_profiles(spark):
    table = profiles(spark, [(1, None, seen("2026-02-01 00:00"))])
    assert [(r.level, r.profiles) for r in reports.country_site_rollup(table).collect()] == [("all", 0)]


def test_empty_rerun_replaces_its_date_only(spark, tmp_path):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    profiles(spark, [(i, "France", seen("2026-02-01 00:00")) for i in range(5)]).write.parquet(f"{tmp_path}/a/members.parquet")
    profiles(spark, [(1, None, seen("2026-02-01 00:00"))]).write.parquet(f"{tmp_path}/b/members.parquet")
    target = f"{tmp_path}/report"
    for date in (day, other):
        assert jobs.report_upsert_by_date(spark, f"{tmp_path}/a", path=target, run_date=date).count() == 1
    assert jobs.report_upsert_by_date(spark, f"{tmp_path}/b", path=target, run_date=day).count() == 0
    assert [str(r.run_date) for r in spark.read.parquet(target).collect()] == [str(other)]


def test_activity_limit_is_in_utc_in_any_session(spark, tmp_path):
    rows = [(i, "France", seen("2025-12-31 20:00")) for i in range(9)] + [(i, "France", seen("2026-01-01 00:00")) for i in range(10, 14)]
    profiles(spark, rows).write.parquet(f"{tmp_path}/members.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [r.active_profiles for r in plans.active_country_report(spark, str(tmp_path)).collect()] == [4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merge_does_not_read_bios(spark, small_tables):
    members, feed = (spark.read.parquet(f"{small_tables}/{t}.parquet") for t in ("members", "profile_changes"))
    plan = changes.apply_profile_changes(members, feed)._jdf.queryExecution().executedPlan().toString()
    assert "about_me" not in plan


def test_long_chain_is_one_component(spark):
    edges = spark.range(600).selectExpr("id as src", "id + 1 as dst")
    nodes = spark.range(602).selectExpr("id as node")
    assert {(r.component, r["count"]) for r in components(nodes, edges).groupBy("component").count().collect()} == {(0, 601), (601, 1)}
