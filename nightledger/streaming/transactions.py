"""Streaming loads of transaction files, fraud alerts and terminal hourly counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nightledger.operators import facts, history, staging
from nightledger.plans.warehouse import FACT_TX_SCHEMA
from nightledger.schemas import RAW_TRANSACTION_COLUMNS
from nightledger.sources.feeds import feed_date
from nightledger.streaming.storage import overwrite_partitions, read_or_empty

RAW_LINES = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TRANSACTION_COLUMNS + ["file_name"]])
ALERT_SCHEMA = "trans_id string, card_num string, event_dt timestamp_ntz, event_type string, alert_dt date"

HOURLY_COUNTS = T.StructType([
    T.StructField("terminal", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_tx", T.LongType()), T.StructField("amt_total", T.DecimalType(18, 3)),
    T.StructField("load_dt", T.DateType())])

Hook = Callable[[DataFrame, list[dt.date]], None]


def load_batch(spark: SparkSession, lines: DataFrame, fact_dir: str, quarantine_dir: str,
               on_loaded: Hook | None = None) -> None:
    """Apply one micro-batch of whole files: append unseen ids, quarantine invalid lines.

    The batch's files are newer than everything loaded before (files arrive
    in date order), so the fact is read only below the batch's first file
    date; replaying a batch therefore computes the same rows and replaces
    the same partitions.
    """
    # the lines are read twice rather than kept: a batch of large files would fill the executors' memory
    dates = sorted(r.file_dt for r in lines.select("file_name").distinct()
                   .select(feed_date(F.col("file_name"), "transactions").alias("file_dt")).distinct().collect() if r.file_dt)
    if not dates:
        return
    checked = staging.check_transaction_lines(lines)
    overwrite_partitions(staging.quarantined_transaction_lines(checked).withColumnRenamed("file_dt", "load_dt"),
                         quarantine_dir, "load_dt")
    before = read_or_empty(spark, fact_dir, FACT_TX_SCHEMA).where(F.col("load_dt") < F.lit(dates[0]))
    batch = facts.first_file_lines(staging.valid_transaction_lines(checked))
    new = facts.unseen_lines(batch, before).select(*facts.FACT_COLUMNS, F.col("file_dt").alias("load_dt"))
    overwrite_partitions(new, fact_dir, "load_dt")
    if on_loaded is not None:
        loaded = read_or_empty(spark, fact_dir, FACT_TX_SCHEMA).where(F.col("load_dt").isin(*dates))
        on_loaded(loaded, dates)


def load_transactions_stream(spark: SparkSession, landing_dir: str, fact_dir: str, quarantine_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1, on_loaded: Hook | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the load: each arriving file is applied exactly once, in arrival order."""
    source = (spark.readStream.schema(RAW_LINES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (source.writeStream.queryName("load_transactions")
              .foreachBatch(lambda df, _: load_batch(spark, df, fact_dir, quarantine_dir, on_loaded))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alert_writer(alerts_dir: str, judging_inputs: Callable[[dt.date], tuple[DataFrame, DataFrame]]) -> Hook:
    """A load hook judging newly loaded lines with the dimensions as of their file date.

    ``judging_inputs(last_day)`` returns the card profile segments and the
    first listing date per passport known through ``last_day``
    (:func:`nightledger.operators.history.profile_segments`). All files of a
    micro-batch are judged in one pass, each line as of its own file date;
    alerts of a file date replace that date's partition, so replays deliver
    each alert once.
    """
    def write(loaded: DataFrame, dates: list[dt.date]) -> None:
        segments, listed = judging_inputs(max(dates))
        judged = history.judge_as_of_load(loaded, segments, listed)
        alerts = judged.select("trans_id", "card_num", F.col("trans_date").alias("event_dt"),
                               F.explode("_codes").alias("event_type"), F.col("load_dt").alias("alert_dt"))
        overwrite_partitions(alerts, alerts_dir, "alert_dt")
    return write


def hour_of(c: str) -> F.Column:
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_writer(counts_dir: str) -> Hook:
    """A load hook counting newly loaded lines per terminal and operation hour.

    Counts are kept per file date, and a replayed batch replaces the counts of its dates, so no line counts
    twice. An operation counts in its own hour however late it arrives: no hour is ever closed.
    """
    def write(loaded: DataFrame, dates: list[dt.date]) -> None:
        counts = (loaded.where(F.col("trans_date").isNotNull()).groupBy("load_dt", "terminal", hour_of("trans_date").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n_tx"), F.sum("amt").cast("decimal(18,3)").alias("amt_total")))
        overwrite_partitions(counts, counts_dir, "load_dt")
    return write


def hourly_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The current count of every terminal and hour over all file dates."""
    return read_or_empty(spark, counts_dir, HOURLY_COUNTS).groupBy("terminal", "window_start").agg(
        F.sum("n_tx").alias("n_tx"), F.sum("amt_total").cast("decimal(18,3)").alias("amt_total"))
