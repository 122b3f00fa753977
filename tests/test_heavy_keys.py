"""One key on most rows: the same result as a plain join, and no task that holds them all."""

import pytest
from pyspark.sql import functions as F

from nightledger.operators.heavy_keys import heavy_keys, spread_join
from tests.conftest import multiset


@pytest.mark.parametrize("how", ["inner", "left"])
def test_busy_key_is_spread(spark, how):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 < 8, "busy").when(F.col("id") % 10 == 8, F.col("id").cast("string")).alias("key"))
    matches = spark.createDataFrame([("busy", 1), ("busy", 2), ("8", 3), ("unused", 4)], "key string, value int")
    heavy = heavy_keys(rows, F.col("key"))
    assert heavy == ["busy"]
    plain = rows.join(matches, "key", how)
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spread = spread_join(rows, matches, "key", heavy, how)
        largest = [df.where("key = 'busy'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] for df in (plain, spread)]
        assert multiset(spread.select(plain.columns).collect()) == multiset(plain.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert largest[0] == 32_000 and largest[1] < 12_000


def test_without_heavy_keys(spark):
    none = spark.createDataFrame([], "key string")
    assert heavy_keys(none, F.col("key")) == []
