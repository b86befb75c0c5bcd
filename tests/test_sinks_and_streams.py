"""Sink round trips and streaming jobs against their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest

from geocount.operators import changes as C
from geocount.operators import reports as R
from geocount.plans import changes, jobs
from geocount.session import output_root
from geocount.sources.profiles import MissingColumnError, bind_profiles
from geocount.sources.sinks import JdbcTable, read_csv, write_csv
from geocount.streaming import jobs as streams
from geocount.streaming.changelog import stream_root

from conftest import rows_of
from test_changes import CHANGE_SCHEMA, MEMBER_SCHEMA


def fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


def test_binding_is_case_insensitive_and_strict(spark):
    wide = spark.createDataFrame([(1, "Spain", "x", 1.0)], "Id int, LOCATION string, segment string, balance double")
    bound = bind_profiles(wide)
    assert bound.schema.simpleString() == "struct<id:bigint,location:string>"
    with pytest.raises(MissingColumnError, match="location"):
        bind_profiles(wide.drop("LOCATION"))
    with pytest.raises(MissingColumnError, match="id"):
        bind_profiles(wide.drop("Id"))


def test_jdbc_append_twice_doubles_rows(spark):
    # An in-process Derby database stands in for the relational target.
    target = JdbcTable(url="jdbc:derby:memory:geocount_test;create=true", table="country_report",
                       driver="org.apache.derby.jdbc.EmbeddedDriver")
    df = spark.createDataFrame([(1, "Spain")] * 4 + [(2, "Korea, Republic of")] * 5, "id bigint, location string")
    report = R.country_report(df)
    target.append(report)
    target.append(report)
    back = target.read(spark)
    assert back.count() == 2 * report.count()
    assert sorted(rows_of(back.collect())) == sorted(rows_of(report.collect()) * 2)


def test_report_job_between_jdbc_tables_appends_again(spark, scratch):
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    source, target = (JdbcTable(url="jdbc:derby:memory:geocount_job;create=true", table=t, driver=driver) for t in ("people", "report"))
    source.append(spark.createDataFrame([(i, "Spain") for i in range(4)] + [(9, "France")], "id bigint, location string"))
    for run in (1, 2):
        assert rows_of(jobs.country_report_job(spark, "", source, target).collect()) == [("Spain", 4)]
        assert rows_of(target.read(spark).collect()) == [("Spain", 4)] * run


def test_cluster_needs_a_shared_folder():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        output_root(cluster)


def test_merge_keeps_rejected_changes(spark, small_tables, scratch):
    path = os.path.join(fresh(scratch), "current")
    changes.apply_profile_changes(spark, small_tables, path)
    rejected = changes.validate_change_feed(spark, small_tables)
    assert rejected.count() > 0
    assert rows_of(spark.read.parquet(f"{path}_quarantine").collect()) == rows_of(rejected.collect())


def test_csv_overwrite_keeps_values_and_is_idempotent(spark, scratch):
    path = os.path.join(fresh(scratch), "report")
    # Made-up report rows with padding, commas, quotes and a line break.
    df = spark.createDataFrame(
        [(" Earth ", 4), ("Korea, Republic of", 5), ("Cote d'Ivoire", 6), ('say "hi"', 7), ("two\nlines", 8)],
        "location string, count bigint",
    )
    write_csv(df, path, single_file=True)
    write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    assert rows_of(read_csv(spark, path).collect()) == rows_of(df.collect())


def test_report_upsert_replaces_only_its_date(spark, small_tables, scratch):
    path = os.path.join(fresh(scratch), "dated")
    first = jobs.report_upsert_by_date(spark, small_tables, "2026-01-01", path).count()
    jobs.report_upsert_by_date(spark, small_tables, "2026-01-02", path)
    again = jobs.report_upsert_by_date(spark, small_tables, "2026-01-01", path).count()
    assert first == again
    per_date = {r[0].isoformat(): r[1] for r in spark.read.parquet(path).groupBy("run_date").count().collect()}
    assert per_date == {"2026-01-01": first, "2026-01-02": first}


def test_streaming_report_equals_batch_and_resumes(spark, small_tables, scratch):
    folder = fresh(scratch)
    tables_dir = os.path.join(folder, "tables")
    os.makedirs(tables_dir)
    members_dir = os.path.join(tables_dir, "members.parquet")
    src = spark.read.parquet(f"{small_tables}/members.parquet")
    halves = src.randomSplit([1.0, 1.0], seed=3)
    halves[0].coalesce(1).write.mode("append").parquet(members_dir)
    # First run sees half of the rows; a second run must add only the rest.
    spark.conf.set("geocount.output.dir", os.path.join(folder, "out"))
    try:
        streams.streaming_country_report(spark, tables_dir, max_files_per_trigger=1)
        halves[1].coalesce(1).write.mode("append").parquet(members_dir)
        got = streams.streaming_country_report(spark, tables_dir, max_files_per_trigger=1)
        again = streams.streaming_country_report(spark, tables_dir, max_files_per_trigger=1)
        sink = spark.read.parquet(f"{stream_root(spark, 'country_report', members_dir)}/current")
    finally:
        spark.conf.set("geocount.output.dir", os.path.join(scratch, "tables"))
    want = rows_of(R.country_report(src).collect())
    assert rows_of(got.collect()) == want
    assert rows_of(again.collect()) == want
    assert rows_of(sink.collect()) == rows_of(R.location_counts(src).collect())  # one current row per location


def test_daily_signups_count_each_id_once_over_all_deliveries(spark, scratch):
    # Made-up members, delivered in three files over two runs.
    folder = fresh(scratch)
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    deliver = lambda rows: spark.createDataFrame(
        [(i, 1, 1, "a", where, 1, made, made, None, None, 0, 0, 0) for i, where, made in rows], MEMBER_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{folder}/members.parquet")
    counted = lambda: rows_of(streams.streaming_daily_signups_by_country(spark, folder, max_files_per_trigger=1).collect())
    deliver([(1, "Spain", at(1, 0)), (1, "Madrid, Spain", at(1, 0)), (2, "Spain", at(1, 23)), (3, None, at(1, 1)), (4, "", at(1, 1))])
    deliver([(2, "Spain", at(1, 23)), (5, "Earth", at(2, 1))])
    day = lambda n: dt.date(2025, 1, n)
    assert counted() == rows_of([(day(1), "Spain", 2), (day(2), "Earth", 1)])
    deliver([(1, "Spain", at(1, 0)), (1, "France", at(1, 0)), (6, "Spain", at(1, 5)), (7, "Spain", at(2, 5))])
    want = rows_of([(day(1), "Spain", 3), (day(1), "France", 1), (day(2), "Earth", 1), (day(2), "Spain", 1)])
    assert counted() == want == counted()


def test_streaming_change_counts_equal_batch_merge(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    changes = spark.read.parquet(f"{small_tables}/profile_changes.parquet")
    after = {r["location"]: r["after"] for r in C.country_count_changes(members, changes).collect() if r["after"] > 0}
    got = {r["location"]: r["profiles"] for r in streams.streaming_current_country_counts(spark, small_tables).collect()}
    assert got == after


def test_streaming_dedupe_equals_batch(spark, small_tables):
    batch = C.dedupe_change_feed(spark.read.parquet(f"{small_tables}/profile_changes.parquet"))
    stream = streams.streaming_dedupe_change_feed(spark, small_tables)
    assert rows_of(stream.collect()) == rows_of(batch.collect())


def test_closed_days_stay_as_more_changes_arrive(spark, scratch):
    # Made-up members and changes, delivered in two files.
    folder = fresh(scratch)
    day = lambda n, hour=1: dt.datetime(2025, 1, n, hour)
    member = (1, 1, 1, "a", "Spain", 1, day(1), day(1), None, None, 0, 0, 0)
    spark.createDataFrame([member], MEMBER_SCHEMA).write.parquet(f"{folder}/members.parquet")
    deliver = lambda rows: spark.createDataFrame(
        [(i, 1, 1, "update", "France", made, received) for i, made, received in rows], CHANGE_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{folder}/profile_changes.parquet")
    closed = lambda: rows_of(streams.closed_daily_change_counts(spark, folder).collect())
    deliver([(1, day(1), day(1)), (1, day(1), day(1)), (2, day(2), day(2)), (3, day(2), day(4, 0))])
    assert closed() == []  # the first day's deadline is midnight of day 4, not yet passed
    deliver([(4, day(4), day(4)), (5, day(1), day(4, 2))])
    first = (dt.date(2025, 1, 1), "France", 1)
    assert closed() == [first] == closed()
    counted = rows_of(streams.streaming_daily_change_counts(spark, folder).collect())
    assert counted == [first, (dt.date(2025, 1, 2), "France", 2), (dt.date(2025, 1, 4), "France", 1)]
