"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM never optimizes methods above 8000 bytes; this splits the rule matcher's.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

OUTPUT_DIR_CONF = "geocount.output.dir"


def build_session(master: str | None = None, app_name: str = "geocount", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_folder(spark: SparkSession) -> str:
    """The warehouse directory, which only a local session can be sure to share with its tasks."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"on a cluster, set spark.checkpoint.dir (or {OUTPUT_DIR_CONF} for outputs) to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, used to cut long lineages.

    It comes from ``spark.checkpoint.dir``.  A local session without
    one uses a folder under the warehouse directory; a cluster must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _local_folder(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they produce.

    ``geocount.output.dir`` when set, else a ``geocount`` folder beside the
    checkpoints in ``spark.checkpoint.dir``, else, in a local session, one
    in the warehouse directory.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/geocount-tables"
    return _local_folder(spark) + "/geocount-tables"
