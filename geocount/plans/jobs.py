"""Jobs that read a source, build a report and write it to a target table or folder.

Each ``(spark, tables_dir)`` entry point writes under :func:`output_root`
and returns the rows it produced (or read back), so the result can be
checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.operators import reports as R
from geocount.session import checkpoint_dir, output_root
from geocount.sources import tables
from geocount.sources.profiles import bind_profiles
from geocount.sources.sinks import (
    JdbcTable,
    append_parquet,
    overwrite_parquet,
    read_csv,
    single_writer,
    write_csv,
)


def run_country_report(
    spark: SparkSession, source: DataFrame | JdbcTable, target: JdbcTable | str, threshold: int = 3
) -> DataFrame:
    """The whole job: bind, drop empty locations, resolve, count, threshold, append.

    ``source`` is any table, also one read over JDBC, holding ``id`` and ``location`` (names matched
    ignoring case; a missing one fails before rows are read).  ``target`` is a
    JDBC table or a Parquet folder; rows are appended through one writer, so
    a rerun appends the same rows again.  Returns the report rows.
    """
    rows = source.read(spark) if isinstance(source, JdbcTable) else source
    checkpoint_dir(spark)
    report = single_writer(R.country_report(bind_profiles(rows), threshold=threshold)).checkpoint()
    if isinstance(target, JdbcTable):
        target.append(report)
    else:
        append_parquet(report, target)
    return report


def country_report_job(
    spark: SparkSession,
    tables_dir: str,
    source: str | JdbcTable = "members",
    target: str | JdbcTable | None = None,
    threshold: int = 3,
) -> DataFrame:
    """Count profiles per resolved country in ``source`` and append groups above ``threshold``.

    ``source`` names a table of the folder, ``target`` a folder; either may be a JDBC table.
    """
    target = target or f"{output_root(spark)}/country_report"
    rows = source if isinstance(source, JdbcTable) else tables.read_table(spark, tables_dir, source)
    return run_country_report(spark, rows, target, threshold)


def source_binding_check(spark: SparkSession, tables_dir: str, source: str = "members") -> DataFrame:
    """The source bound to ``id BIGINT, location STRING``; fails naming a missing column."""
    return bind_profiles(tables.read_table(spark, tables_dir, source))


def country_report_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Replace a folder with the thresholded report as one headerless CSV file; return it read back."""
    path = path or f"{output_root(spark)}/country_report_csv"
    report = R.country_report(bind_profiles(tables.members(spark, tables_dir)))
    write_csv(report, path, single_file=True)
    return read_csv(spark, path)


def location_counts_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Replace a folder with every resolved location's count as CSV parts; return it read back."""
    path = path or f"{output_root(spark)}/location_counts_csv"
    counts = R.location_counts(bind_profiles(tables.members(spark, tables_dir)))
    write_csv(counts, path)
    return read_csv(spark, path)


def report_upsert_by_date(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write the report under ``run_date``, replacing only that date's rows; return them.

    The target is partitioned by ``run_date`` and only the date's own folder is
    overwritten.  A rerun replaces its rows even if the new report is empty,
    and other dates stay untouched.
    """
    path = path or f"{output_root(spark)}/country_report_by_date"
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    report = R.country_report(bind_profiles(tables.members(spark, tables_dir)))
    single_writer(report.select("location", "count")).write.mode("overwrite").parquet(f"{path}/run_date={run_date}")
    schema = T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("location", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
    back = spark.read.schema(schema).parquet(path)
    return back.where(F.col("run_date") == F.lit(str(run_date)).cast("date")).select("run_date", "location", "count")


def country_report_by_site(
    spark: SparkSession, tables_dir: str, path: str | None = None, threshold: int = 3
) -> DataFrame:
    """Report per (site, resolved location) above ``threshold``, written partitioned by site.

    Only the site partitions produced by this run are replaced.
    """
    path = path or f"{output_root(spark)}/country_report_by_site"
    report = R.country_report_by_site(
        tables.members(spark, tables_dir), tables.sites(spark, tables_dir), threshold=threshold
    )
    checkpoint_dir(spark)
    report = report.checkpoint()  # the table may also hold sites of earlier runs
    overwrite_parquet(report, path, partition_by=["site_id"])
    return report


def normalized_profiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every located profile with its resolved country, written as a profile table."""
    path = path or f"{output_root(spark)}/normalized_profiles"
    out = R.normalized_profiles(tables.members(spark, tables_dir))
    return overwrite_parquet(out, path)


def unparseable_location_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rows whose location is only commas, written to a quarantine table."""
    path = path or f"{output_root(spark)}/unparseable_locations"
    out = R.unparseable_location_rows(tables.members(spark, tables_dir))
    return overwrite_parquet(out, path)
