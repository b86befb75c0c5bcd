"""Structured Streaming versions of the reports and of the change-feed merge.

Every job reads its source as a stream, keeps its progress (and any
aggregation state) in a checkpoint under :func:`stream_root`, writes through
the idempotent batch sink of :mod:`geocount.streaming.changelog`, and runs
with the available-now trigger: it processes what is there, in as many
micro-batches as the source gives, and stops.  Started again, it resumes
from the checkpoint and only new input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.functions.time import utc_date, utc_midnight_after
from geocount.operators import changes as C
from geocount.operators.reports import RESOLVED, located, matched_only, with_resolution
from geocount.sources import tables
from geocount.sources.sinks import overwrite_parquet
from geocount.streaming.changelog import (
    latest_per_key,
    read_changelog,
    read_parquet_stream,
    run_to_completion,
    stream_root,
    write_batch,
)


def streaming_country_report(
    spark: SparkSession, tables_dir: str, threshold: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep counts per resolved location up to date while profile rows stream in.

    A stateful streaming aggregation (state: one count per resolved value)
    emits, per micro-batch, the new totals of the values it touched.  The sink
    table ``current`` keeps one row per location, its latest total.  The result
    is those above ``threshold``, read from the batches, so that a later run,
    which replaces the table, leaves it readable.
    """
    source = tables.table_path(tables_dir, "members")
    root = stream_root(spark, "country_report", source)
    rows = located(read_parquet_stream(spark, source, max_files_per_trigger).select("location"))
    counts = with_resolution(rows).groupBy(RESOLVED).agg(F.count(F.lit(1)).alias("count"))
    query = (
        counts.select(F.col(RESOLVED).alias("location"), "count")
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/counts", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    log = read_changelog(spark, f"{root}/counts")
    if log is None:
        return spark.createDataFrame([], "location string, count bigint")
    current = latest_per_key(log, ["location"], "count")
    overwrite_parquet(current, f"{root}/current")
    return current.where(F.col("count") > F.lit(threshold)).select("location", F.col("count").cast("bigint"))


def streaming_daily_signups_by_country(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct new profiles per (creation day, resolved location), over the profile stream.

    The state holds one entry per (day, location, id), so a repeated row of
    an id counts once however late it comes; no row is dropped for lateness.
    Each micro-batch adds its new ids to the counts and writes only those that changed.
    """
    source = tables.table_path(tables_dir, "members")
    root = stream_root(spark, "signups_by_day", source)
    rows = located(read_parquet_stream(spark, source, max_files_per_trigger).select("id", "location", "creation_date"))
    keyed = with_resolution(rows).select(
        utc_date("creation_date").alias("day"), F.col(RESOLVED).alias("location"), "id"
    )
    counts = keyed.dropDuplicates(["day", "location", "id"]).groupBy("day", "location").agg(F.count("*").alias("profiles"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/counts", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    log = read_changelog(spark, f"{root}/counts")
    if log is None:
        return spark.createDataFrame([], "day date, location string, profiles bigint")
    return latest_per_key(log, ["day", "location"], "profiles")


def _deduped_change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_parquet_stream(spark, source, max_files_per_trigger).select(*C.CHANGE_COLUMNS)
    # Redeliveries may come arbitrarily late, so the seen change ids are kept
    # in state without a watermark; each id is one small entry.
    return stream.dropDuplicates(["change_id"])


def streaming_dedupe_change_feed(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed with each change_id once, maintained over the feed read as a stream."""
    source = tables.table_path(tables_dir, "profile_changes")
    root = stream_root(spark, "dedupe_change_feed", source)
    query = (
        _deduped_change_stream(spark, source, max_files_per_trigger)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/changes", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    log = read_changelog(spark, f"{root}/changes")
    if log is None:
        return spark.createDataFrame([], C.dedupe_change_feed(tables.profile_changes(spark, tables_dir)).schema)
    return log.select(*C.CHANGE_COLUMNS)


def _split_valid(batch: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    return C.validate_change_feed(batch, members)


def streaming_current_country_counts(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Profiles per resolved location after applying the change stream to the profile table.

    Redelivered change ids are dropped by streaming state.  Each micro-batch
    is validated against the profile table: invalid changes go to a
    quarantine table, valid ones to the change table.  The current counts
    apply, per member, the latest valid change by (changed_at, change_id)
    whatever its arrival batch, so late changes land where they belong.
    """
    members = tables.members(spark, tables_dir)
    source = tables.table_path(tables_dir, "profile_changes")
    root = stream_root(spark, "current_country_counts", source)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both tables are written from it
        valid, rejected = _split_valid(batch, members)
        write_batch(valid, f"{root}/valid", batch_id)
        write_batch(rejected, f"{root}/quarantine", batch_id)
        batch.unpersist()

    query = (
        _deduped_change_stream(spark, source, max_files_per_trigger)
        .writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    log = read_changelog(spark, f"{root}/valid")
    base = C.dedupe_members(members).select("id", "location")
    if log is None:
        current = base
    else:
        last = C.latest_changes(log.select(*C.CHANGE_COLUMNS))
        merged = base.join(last, base["id"] == last["member_id"], "left")
        current = merged.where(F.coalesce(F.col("last_op"), F.lit("update")) != "delete").select(
            "id", F.when(F.col("last_op") == "update", F.col("new_location")).otherwise(F.col("location")).alias("location")
        )
    per_text = located(current).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_resolution(per_text)
        .groupBy(RESOLVED)
        .agg(F.sum("n").cast("bigint").alias("profiles"))
        .select(F.col(RESOLVED).alias("location"), "profiles")
    )


def _count_daily_changes(
    spark: SparkSession, tables_dir: str, lateness_hours: int, max_files_per_trigger: int | None
) -> tuple[DataFrame, DataFrame]:
    """Process new changes; return all counted days so far, and those that are closed."""
    members = tables.members(spark, tables_dir)
    source = tables.table_path(tables_dir, "profile_changes")
    root = stream_root(spark, f"changes_by_day_{lateness_hours}h", source)
    deadline = utc_midnight_after(F.col("day")) + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # three tables are written from it
        valid, _ = _split_valid(batch, members)
        typed = matched_only(valid.where(F.col("op") == "update"))
        marked = typed.select("change_id", utc_date("changed_at").alias("day"), "country", "received_at").persist()
        in_time = marked.where(F.col("received_at") <= deadline)
        write_batch(in_time.groupBy("day", "country").agg(F.count("*").alias("changes")), f"{root}/counted", batch_id)
        write_batch(marked.where(F.col("received_at") > deadline), f"{root}/late", batch_id)
        write_batch(batch.agg(F.max("received_at").alias("received_at")), f"{root}/latest", batch_id)
        marked.unpersist()
        batch.unpersist()

    query = (
        _deduped_change_stream(spark, source, max_files_per_trigger)
        .writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    log, latest = read_changelog(spark, f"{root}/counted"), read_changelog(spark, f"{root}/latest")
    if log is None or latest is None:
        empty = spark.createDataFrame([], "day date, country string, changes bigint")
        return empty, empty
    counts = log.groupBy("day", "country").agg(F.sum("changes").alias("changes"))
    closed = counts.where(deadline < latest.agg(F.max("received_at")).scalar())
    overwrite_parquet(closed, f"{root}/closed")
    return counts, closed


def streaming_daily_change_counts(
    spark: SparkSession,
    tables_dir: str,
    lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Counted changes per (day of change, matched country), days still open included.

    A change counts only if it was received at most ``lateness_hours`` after
    the end of its day; later ones go to a side table.  The rule depends on
    each row alone, so batch boundaries never change the result.
    """
    return _count_daily_changes(spark, tables_dir, lateness_hours, max_files_per_trigger)[0]


def closed_daily_change_counts(
    spark: SparkSession,
    tables_dir: str,
    lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The days of :func:`streaming_daily_change_counts` whose counts are final, kept in a table of their own.

    A day is closed once the feed has delivered a change after the day's deadline.
    """
    return _count_daily_changes(spark, tables_dir, lateness_hours, max_files_per_trigger)[1]
