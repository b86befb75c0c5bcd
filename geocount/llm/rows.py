"""Keys of document rows, and reuse of costly intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.session import output_root


def row_key() -> list[Column]:
    """``id, sign`` of a document row, for joins.

    ``id`` is the document's id, a null one being the smallest; ``sign`` tells
    apart rows that share an id but not the text.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.hash("text").alias("sign")]


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*row_key(), *columns)


_written: list[list[str]] = []  # folders written within each open ``temporary_tables``


def write_table(df: DataFrame) -> tuple[str, DataFrame]:
    """Write a table to a new folder of the session's shared one; returns the folder and the table read from it."""
    path = f"{output_root(df.sparkSession)}/parts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path, df.sparkSession.read.schema(df.schema).parquet(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_table`` made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def settle(df: DataFrame) -> DataFrame:
    """Write a table to the session's shared folder and read it from there.

    It cuts the lineage as a checkpoint does, but stores compressed columns.
    The folder stays unless ``temporary_tables`` is open.
    """
    path, table = write_table(df)
    if _written:
        _written[-1].append(path)
    return table


@contextmanager
def settled(df: DataFrame) -> Iterator[DataFrame]:
    """``settle`` for a table that only the block within needs; its folder is deleted at the end."""
    path, table = write_table(df)
    try:
        yield table
    finally:
        delete_table(df.sparkSession, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that operators write within the block when it ends.

    Write the results within it: they may still read those tables.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            delete_table(spark, path)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when the query that wrote them ends, not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def dealt(df: DataFrame, parts: int, key: str) -> Iterator[DataFrame]:
    """Deal a table's rows by ``key`` once and keep them on the executors' disks for the block within.

    Queries there that group by the key, in as many parts, don't shuffle the table again.
    """
    table = df.repartition(parts, key).persist(StorageLevel.DISK_ONLY)
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def sent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Send a value to all executors once, for every job that the block runs; it is freed at the end on the driver, too."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where nulls are equal too; the keys appear once."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_right_{key}"))
    return left.join(right, same, how).drop(*(f"_right_{key}" for key in keys))
