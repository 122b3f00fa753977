"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: a zone-free clock, ANSI casts
# (bad amounts raise instead of turning into NULL) and adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for large clusters (hundreds of executors, tens of terabytes of feeds). Many shuffle
# partitions that adaptive execution coalesces to ~256 MB, scan splits of 256 MB, skew splitting of
# partitions five times the median and above 256 MB, and broadcasts only below a 64 MB measured size;
# joins of a hot card or id are split instead of landing in one task.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(app_name: str = "nightledger", master: str | None = None,
                  conf: dict[str, str] | None = None, profile: str = "default") -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied.

    ``profile="cluster"`` adds :data:`CLUSTER_SETTINGS`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    extra = CLUSTER_SETTINGS if profile == "cluster" else {}
    for key, value in {**SESSION_DEFAULTS, **extra, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Jobs that cut lineage or keep state
    write below it. Only a local-mode session without one gets a temporary
    folder; on a cluster the setting is required.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # a single-machine session: every task runs here, so a local folder is shared by all of them
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nightledger-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, replacing what is there, and read them back, so that later steps don't compute them again."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
