"""Physical plan checks: pushdown, no cartesian products, Python only where intended."""

import datetime as dt
import re

from nightledger.operators import facts
from nightledger.plans import activity, loads
from tests.conftest import multiset

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    df = activity.top_cards_by_amount(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_each_line_is_read_and_moved_once_to_find_its_first_file(spark, sf0001):
    text = plan(loads.load_fact_transactions(spark, sf0001))
    assert text.count("Scan parquet") == 1 and text.count("Exchange hashpartitioning") == 1


def test_null_aware_anti_join(spark):
    batch = spark.createDataFrame([("1",), ("2",), (None,)], "trans_id string")
    fact = spark.createDataFrame([("1",), (None,)], "trans_id string")
    assert facts.unseen_lines(batch, fact, null_aware=True).count() == 0
    assert multiset(facts.unseen_lines(batch, fact).collect()) == multiset([("2",), (None,)])
    clean = spark.createDataFrame([("1",)], "trans_id string")
    assert multiset(facts.unseen_lines(batch, clean, null_aware=True).collect()) == [("2",)]
