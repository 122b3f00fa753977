"""Feeds of one report day read from the incoming folder and the bank database."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources import jdbc, xlsx
from nightledger.sources.delimited import read_delimited
from nightledger.sources.feeds import feed_name

TERMINAL_SHEET = [("terminal_id", "string"), ("terminal_type", "string"), ("terminal_city", "string"),
                  ("terminal_address", "string")]
BLACKLIST_SHEET = [("entry_dt", "date"), ("passport_num", "string")]
# Source tables of the extracts and their columns, in staging order.
SOURCE_TABLES = {
    "clients": ("info.clients", ["client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                                 "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt"]),
    "accounts": ("info.accounts", ["account", "valid_to", "client", "create_dt", "update_dt"]),
    "cards": ("info.cards", ["card_num", "account", "create_dt", "update_dt"]),
}


class FileFeeds:
    """Daily feeds as files in ``incoming`` plus full extracts over JDBC taken at run time."""

    def __init__(self, spark: SparkSession, incoming: str, url: str, properties: dict[str, str] | None = None,
                 tables: dict[str, tuple[str, list[str]]] | None = None):
        self.spark, self.incoming, self.url = spark, incoming.rstrip("/"), url
        self.properties = properties or {}
        self.tables = tables or SOURCE_TABLES

    def listing(self) -> DataFrame:
        return xlsx.listing(self.spark, self.incoming)

    def transactions(self, day: dt.date) -> DataFrame:
        return read_delimited(self.spark, f"{self.incoming}/{feed_name('transactions', day)}")

    def terminals(self, day: dt.date) -> DataFrame:
        return xlsx.read_sheet(self.spark, f"{self.incoming}/{feed_name('terminals', day)}", "terminals",
                               TERMINAL_SHEET)

    def blacklist(self, day: dt.date) -> DataFrame:
        return xlsx.read_sheet(self.spark, f"{self.incoming}/{feed_name('blacklist', day)}", "blacklist",
                               BLACKLIST_SHEET)

    def several(self, kind: str, days: list[dt.date]) -> DataFrame:
        """The files of one daily feed of many days."""
        return reduce(DataFrame.unionByName, [getattr(self, kind)(day) for day in days])

    def several_extracts(self, name: str, days: list[dt.date]) -> tuple[DataFrame, dict[dt.date, dt.date]]:
        """The bank's table as it is now, read once: it is in force from the first of the days on."""
        return self.extract(name, days[0]), dict.fromkeys(days, days[0])

    def extract_date(self, name: str, day: dt.date) -> dt.date:
        """Extracts are taken at run time, so a new one is in force every day."""
        return day

    def extract(self, name: str, day: dt.date) -> DataFrame:
        table, columns = self.tables[name]
        rows = jdbc.read_snapshot(self.spark, self.url, table, columns, properties=self.properties)
        return rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns]).withColumn("extract_dt", F.lit(day))
