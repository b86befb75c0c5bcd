"""Idempotent micro-batch sinks and the stream sources the streaming jobs share.

Each micro-batch is written to its own ``batch_id=<n>`` folder with
overwrite.  If a batch is replayed after a failure (Spark re-runs the last
uncommitted batch from the checkpoint), it replaces its own folder, so every
batch lands exactly once.  Readers take the latest value per key across
batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geocount.session import checkpoint_dir, output_root


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source: its checkpoint and sink tables.

    Keyed by the source path, so a restart over the same source resumes from
    its checkpoint and a different source never inherits another's progress.
    """
    checkpoint_dir(spark)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{job}-{digest}"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream in stored order, with the schema of the batch table.

    A table stored as one file is streamed from its folder with a file-name
    filter, since the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the folder of ``batch_id`` in ``table`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches of a changelog table with their ``batch_id``; None before the first batch."""
    try:
        return spark.read.parquet(table)
    except Exception as exc:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_per_key(changelog: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The value of the newest batch for each key."""
    return changelog.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
