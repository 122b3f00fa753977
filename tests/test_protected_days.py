"""Finished days are never lost, and text patterns take whole fields only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from nightledger.streaming.transactions import hourly_counts, hourly_writer


def test_hours_stay_open_and_replays_count_once(spark, tmp_path):
    write, day = hourly_writer(str(tmp_path / "hourly")), dt.date(2025, 5, 2)
    lines = "terminal string, trans_date timestamp_ntz, amt decimal(8,3), load_dt date"
    # made up: an operation dated far in the future, then one on time
    future = spark.createDataFrame([("T1", dt.datetime(2052, 1, 1, 5), 1, day)], "terminal string, trans_date timestamp_ntz, amt int, load_dt date")
    on_time = future.withColumn("trans_date", F.lit("2025-05-02 10:30:00").cast("timestamp_ntz")).withColumn("load_dt", F.date_add("load_dt", 1))
    for batch in (future, on_time, on_time):
        write(batch.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], lines).schema]), [day])
    assert sorted(r["n_tx"] for r in hourly_counts(spark, str(tmp_path / "hourly")).collect()) == [1, 1]
