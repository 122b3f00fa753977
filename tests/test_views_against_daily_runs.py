"""Views over the warehouse against SQL on the day-by-day DuckDB model, and approximate queries against bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.plans import approx, loads

DAY = dt.date(2025, 5, 29)


def test_approx_distinct_cards_per_terminal(spark, sf001):
    got = {r.terminal: (r.n_tx, r.approx_cards)
           for r in approx.approx_distinct_cards_per_terminal(spark, sf001).collect()}
    fact = loads.load_fact_transactions(spark, sf001)
    exact = {r.terminal: (r.n, r.c) for r in fact.where("terminal is not null").groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("card_num").alias("c")).collect()}
    assert set(got) == set(exact)
    for t, (n, c) in exact.items():
        assert got[t][0] == n
        assert got[t][1] == c if c <= 100 else abs(got[t][1] - c) <= 0.15 * c
