"""The raw feed tables as landed: one Parquet table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ["card_transactions", "terminal_sheets", "blacklist_sheets", "client_extracts",
               "account_extracts", "card_extracts", "file_arrivals"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table; filters and projections push down into the Parquet scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
