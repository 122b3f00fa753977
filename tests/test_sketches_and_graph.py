"""Approximate aggregates against exact counts, connected components against union-find."""

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightledger.operators import sketches
from nightledger.operators.graph import connected_components
from nightledger.plans.identity import identity_clusters


def test_heavy_hitters_bound(spark):
    rng = random.Random(7)
    # one card holds a third of all values, a few hold 1-2 %, the rest are spread out
    values = ["hot"] * 30000 + ["warm1"] * 1500 + ["warm2"] * 1000 + ["edge"] * 850 + \
             [f"c{rng.randrange(20000)}" for _ in range(56650)] + [None] * 100
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "card_num string").repartition(7)
    got = {r.card_num: r.approx for r in sketches.heavy_hitters(df, "card_num", 0.01, k=200).collect()}
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    assert {"hot", "warm1", "warm2"} <= set(got)
    assert all(exact[c] >= 0.009 * n for c in got)
    assert all(0 <= exact[c] - got[c] <= n / 201 for c in got)


def test_theta_distinct_is_exact_for_small_groups(spark):
    rows = [(f"T{t}", f"card{c}") for t in range(5) for c in range(20 * (t + 1)) for _ in range(2)]
    df = spark.createDataFrame(rows, "terminal string, card string")
    got = {r.terminal: r.n for r in df.groupBy("terminal").agg(sketches.approx_distinct(F.col("card")).alias("n"))
           .collect()}
    assert got == {f"T{t}": 20 * (t + 1) for t in range(5)}


def test_quantile_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    q = df.agg(sketches.approx_quantiles(F.col("v"), [0.5, 0.9, 0.99]).alias("q")).first().q
    ordered = sorted(values)
    for p, v in zip([0.5, 0.9, 0.99], q):
        below = sum(1 for x in ordered if x < v)
        at_or_below = sum(1 for x in ordered if x <= v)
        assert below <= (p + 0.01) * len(values) and at_or_below >= (p - 0.01) * len(values)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60))
def test_components_match_union_find(spark, pairs):
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string"))
           .collect()}
    want = {k: v for k, v in union_find(edges).items() if any(k in e for e in edges if e[0] != e[1])}
    assert got == want


def test_long_chain_converges(spark):
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(300)]
    got = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert got.select("component").distinct().collect()[0].component == "v0000"
    assert got.count() == 301


def test_identity_clusters(spark):
    # made-up clients for the test
    rows = [("003", "+7 900 111-22-33", "1111 000001"), ("001", "8 (900) 111-22-33", "2222 000002"),
            ("002", None, "2222 000002"), ("004", "", "3333 000003"), ("005", "+79005550000", ""),
            ("006", "+79005550000", None), ("007", None, None), ("008", "+7 999", "4444 000004")]
    clients = spark.createDataFrame(rows, "client_id string, phone string, passport_num string")
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(clients).collect()}
    assert got == {"001": ("001", 3), "002": ("001", 3), "003": ("001", 3), "005": ("005", 2), "006": ("005", 2)}
