"""Fraud rules that compare a card's operations with those shortly before them.

A busy card may hold a large share of all lines, so a card's operations are never gathered in one group. They
are cut into hours, and each hour also receives the hour before it: a window over card and hour then sees
everything that a rule looking back up to an hour can need. No window slides over the last minutes of an operation,
because Spark would read those minutes again for every operation; each rule carries what it needs forward instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_hour_before(rows: DataFrame, at: str) -> DataFrame:
    """Every row in its own hour ``_hour``, and once more, marked ``_guest``, in the hour after it."""
    hour = F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)
    return rows.select("*", F.posexplode(F.array(hour, hour + 1)).alias("_place", "_hour")).withColumn(
        "_guest", F.col("_place") == 1).drop("_place")


def distant_cities(rows: DataFrame) -> DataFrame:
    """Rows whose card was used in another city at the same time or up to 60 minutes earlier.

    ``rows`` has card_num, trans_date and city; a row that lacks one of them is neither returned nor compared.
    """
    known = rows.dropna(subset=["card_num", "trans_date", "city"])
    by_time = Window.partitionBy("card_num", "_hour").orderBy("trans_date")
    at_once = by_time.rangeBetween(Window.currentRow, Window.currentRow)
    placed = with_hour_before(known, "trans_date").withColumns(
        {"_first": F.min("city").over(at_once), "_last": F.max("city").over(at_once)})
    before = F.lag(F.struct("trans_date", "_first", "_last")).over(by_time)
    # the city changes here; until it changes again, this is the last time at which the card was elsewhere
    left = F.when((F.col("_before._first") != F.col("city")) | (F.col("_before._last") != F.col("city")), F.col("_before.trans_date"))
    seen = placed.withColumn("_before", before).withColumn("_left", left).withColumn("_elsewhere", F.max("_left").over(by_time))
    recent = F.coalesce(F.col("_elsewhere") >= F.col("trans_date") - F.expr("INTERVAL 60 MINUTES"), F.lit(False))
    return seen.where(~F.col("_guest") & ((F.col("_first") != F.col("_last")) | recent)).select(*rows.columns)


def guessed_amounts(rows: DataFrame) -> DataFrame:
    """Successful operations that end a series of at least two rejected attempts with falling amounts.

    ``rows`` has card_num, trans_date, trans_id, amt and result ('SUCCESS' or 'REJECT'). Repeated rows are one
    operation; one without card, time or amount is left out. Attempts directly precede the success, each
    rejected, larger than the operation after it and at most 20 minutes older than the success. Adds n_attempts.
    """
    operations = (rows.select("card_num", "trans_date", "trans_id", "amt", "result")
                  .dropna(subset=["card_num", "trans_date", "amt"]).distinct())
    order = Window.partitionBy("card_num", "_hour").orderBy(
        "trans_date", "trans_id", F.desc("amt"), F.asc_nulls_first("result"))
    attempt = F.coalesce((F.col("result") == "REJECT") & (F.col("amt") > F.lead("amt").over(order)), F.lit(False))
    placed = with_hour_before(operations, "trans_date").withColumn("_attempt", attempt)
    # a series is its attempts and the one operation that ends it
    ended = F.count_if(~F.col("_attempt")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    follows = F.coalesce(F.lag("_attempt").over(order), F.lit(False))
    series = placed.withColumns({"_series": ended - (~F.col("_attempt")).cast("int"), "_follows": follows}).where("_attempt OR _follows")
    whole = Window.partitionBy("card_num", "_hour", "_series")
    timed = series.withColumn("_end", F.max(F.when(~F.col("_attempt"), F.col("trans_date"))).over(whole))
    recent = F.col("_attempt") & (F.col("trans_date") >= F.col("_end") - F.expr("INTERVAL 20 MINUTES"))
    return (timed.withColumn("n_attempts", F.count_if(recent).over(whole))
            .where(~F.col("_guest") & (F.col("result") == "SUCCESS") & (F.col("n_attempts") >= 2))
            .select(*operations.columns, "n_attempts"))
