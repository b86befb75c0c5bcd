"""Readers and writers for the tables the jobs consume and produce.

JDBC stands for the relational source and target of the country report; CSV
for flat-file exports; Parquet for the tables the jobs keep for each other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType(), True), T.StructField("count", T.LongType(), True)]
)

# CSV options that keep values byte-for-byte: no trimming, every value quoted
# (so commas, quotes and line breaks survive), quotes escaped by doubling.
CSV_ROUND_TRIP = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


@dataclass
class JdbcTable:
    """A table reached over JDBC.  Connection settings come from the caller.

    For large sources, give ``partition_column`` with bounds so the read is
    split into ``num_partitions`` parallel range queries; the bounds only
    split the read, they never filter rows.
    """

    url: str
    table: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict, repr=False)  # may hold a password
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    fetch_size: int = 10000

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self.options()).option("fetchsize", str(self.fetch_size))
        if self.partition_column and self.num_partitions:
            if self.lower_bound is None or self.upper_bound is None:
                raise ValueError("a partition column needs a lower and an upper bound")
            reader = (
                reader.option("partitionColumn", self.partition_column)
                .option("lowerBound", str(self.lower_bound))
                .option("upperBound", str(self.upper_bound))
                .option("numPartitions", str(self.num_partitions))
            )
        return reader.load()

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table when it does not exist.  A rerun appends again."""
        df.write.format("jdbc").options(**self.options()).mode("append").save()


def single_writer(df: DataFrame) -> DataFrame:
    """Gather rows into one partition for one writer.

    ``repartition(1)`` adds an exchange after the upstream work, so the
    aggregation before it keeps its parallelism (``coalesce(1)`` would pull
    the final aggregate into a single task too).
    """
    return df.repartition(1)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the folder at ``path`` with headerless CSV parts of ``df``."""
    out = single_writer(df) if single_file else df
    out.write.mode("overwrite").options(**CSV_ROUND_TRIP).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_ROUND_TRIP).csv(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return it as written, so its rows are computed once.

    With ``partition_by`` only the partitions present in ``df`` are replaced.

    Dynamic partition overwrite stages the new files and swaps in each
    partition folder at commit, so other partitions are never touched and a
    failed run leaves the old partition in place.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
