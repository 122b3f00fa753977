"""Streaming loads of client extracts (SCD1 snapshots) and blacklist workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nightledger.operators import dimensions as dims
from nightledger.operators import facts, staging
from nightledger.plans.warehouse import DIM_SCHEMAS, FACT_BL_SCHEMA
from nightledger.streaming.storage import overwrite_partitions, partition_dates, read_or_empty

CLIENT_EXTRACT = T.StructType(DIM_SCHEMAS["clients"].fields + [T.StructField("extract_dt", T.DateType())])
BLACKLIST_SHEET = T.StructType([T.StructField("entry_dt", T.DateType()), T.StructField("passport_num", T.StringType()),
                                T.StructField("file_name", T.StringType())])


def apply_client_extracts(spark: SparkSession, batch: DataFrame, dim_dir: str) -> None:
    """Merge each extract of the batch, oldest first, into the snapshot before it.

    Snapshot ``as_of=<extract date>`` is rebuilt from the latest snapshot
    dated before the extract, so applying an extract again rewrites the same
    snapshot: it changes nothing.
    """
    rows = batch.persist()
    try:
        for (extract_dt,) in sorted(rows.select("extract_dt").distinct().collect()):
            earlier = [d for d in partition_dates(spark, dim_dir, "as_of") if d < extract_dt]
            current = (spark.read.schema(DIM_SCHEMAS["clients"]).parquet(f"{dim_dir}/as_of={earlier[-1]}")
                       if earlier else spark.createDataFrame([], DIM_SCHEMAS["clients"]))
            snapshot = staging.staged_extract_rows(
                staging.conform_extract(rows.where(F.col("extract_dt") == F.lit(extract_dt)), "clients"), "clients")
            merged = dims.merge(dims.CLIENTS, current, snapshot.select(*dims.CLIENTS.columns))
            merged.write.mode("overwrite").parquet(f"{dim_dir}/as_of={extract_dt}")
    finally:
        rows.unpersist()


def client_upserts_stream(spark: SparkSession, landing_dir: str, dim_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply arriving client extracts (one file per extract) to the client dimension, one per batch."""
    source = spark.readStream.schema(CLIENT_EXTRACT).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    writer = (source.writeStream.queryName("client_upserts")
              .foreachBatch(lambda df, _: apply_client_extracts(spark, df, dim_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, dim_dir: str) -> DataFrame:
    """The newest dimension snapshot (no rows before the first extract)."""
    dates = partition_dates(spark, dim_dir, "as_of")
    if not dates:
        return spark.createDataFrame([], DIM_SCHEMAS["clients"])
    return spark.read.schema(DIM_SCHEMAS["clients"]).parquet(f"{dim_dir}/as_of={dates[-1]}")


def apply_blacklist_sheets(batch: DataFrame, fact_dir: str) -> None:
    """Append each workbook's entries dated on its own date, replacing that date's partition."""
    staged = staging.staged_blacklist_rows(staging.check_blacklist_rows(batch))
    overwrite_partitions(facts.blacklist_fact(staged), fact_dir, "load_dt")


def blacklist_stream(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Load arriving blacklist workbooks (one file per workbook) into the blacklist fact."""
    source = spark.readStream.schema(BLACKLIST_SHEET).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    writer = (source.writeStream.queryName("blacklist_load")
              .foreachBatch(lambda df, _: apply_blacklist_sheets(df, fact_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def blacklist_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    return read_or_empty(spark, fact_dir, FACT_BL_SCHEMA).select("passport_num", "entry_dt", "load_dt")
