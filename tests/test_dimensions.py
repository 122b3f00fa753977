"""SCD1 properties: folding the merge over snapshots equals the one-pass replay."""

import datetime as dt
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightledger.operators import dimensions as dims
from tests.conftest import multiset

SCHEMA = "account_num string, valid_to date, client string, create_dt timestamp_ntz, update_dt timestamp_ntz, " \
         "version_dt date"
DAYS = [dt.date(2025, 5, 1) + dt.timedelta(days=7 * i) for i in range(4)]

value = st.one_of(st.none(), st.sampled_from(["C1", "C2"]))
stamp = st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]))
snapshot = st.dictionaries(st.sampled_from(["A1", "A2", "A3"]),
                           st.tuples(st.one_of(st.none(), st.sampled_from([dt.date(2025, 5, 10)])), value, stamp,
                                     stamp), max_size=3)


def as_rows(snaps):
    return [(k, v[0], v[1], v[2], v[3], DAYS[i]) for i, snap in enumerate(snaps) for k, v in snap.items()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=4))
def test_fold_of_merge_equals_replay(spark, snaps):
    staged = spark.createDataFrame(as_rows(snaps), SCHEMA)
    for policy in (dims.SOURCED, dims.RELOADED, dims.STAMPED):
        sp = dims.Dimension("accounts", "account_num", ("valid_to", "client"), policy)
        empty = spark.createDataFrame([], SCHEMA).drop("version_dt")
        folded = reduce(lambda d, day: dims.merge(sp, d, staged.where(F.col("version_dt") == day).drop("version_dt")),
                        DAYS[:len(snaps)], empty)
        assert multiset(folded.collect()) == multiset(dims.replay(sp, staged).collect()), policy


def test_merge_is_idempotent_and_keeps_missing_keys(spark):
    e = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame([("A1", None, "C1", e, e), ("A9", None, "C9", e, e)], SCHEMA.rsplit(",", 1)[0])
    snap = spark.createDataFrame([("A1", dt.date(2025, 1, 1), "C1", e, dt.datetime(2024, 3, 1)),
                                  ("A2", None, None, e, None)], SCHEMA.rsplit(",", 1)[0])
    once = dims.merge(dims.ACCOUNTS, dim, snap)
    twice = dims.merge(dims.ACCOUNTS, once, snap)
    assert multiset(once.collect()) == multiset(twice.collect())
    got = {r.account_num: r for r in once.collect()}
    assert set(got) == {"A1", "A2", "A9"}
    assert got["A1"].valid_to == dt.date(2025, 1, 1) and got["A1"].update_dt == dt.datetime(2024, 3, 1)
    assert got["A1"].create_dt == e


def test_audit_only_change_updates_nothing(spark):
    e = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame([("A1", None, "C1", e, e)], SCHEMA.rsplit(",", 1)[0])
    snap = spark.createDataFrame([("A1", None, "C1", dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1))],
                                 SCHEMA.rsplit(",", 1)[0])
    assert dims.merge(dims.ACCOUNTS, dim, snap).collect() == dim.collect()


def test_change_set(spark):
    e = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame([("A1", None, "C1", e, e), ("A2", None, "C2", e, e), ("A3", None, None, e, e)],
                                SCHEMA.rsplit(",", 1)[0])
    snap = spark.createDataFrame([("A1", None, "C1", e, e), ("A2", dt.date(2025, 1, 1), None, e, e),
                                  ("A4", None, None, e, e)], SCHEMA.rsplit(",", 1)[0])
    got = {r.account_num: (r.status, r.changed_columns) for r in dims.change_set(dims.ACCOUNTS, dim, snap).collect()}
    assert got == {"A1": ("same", []), "A2": ("changed", ["client", "valid_to"]), "A3": ("gone", []),
                   "A4": ("new", [])}


def test_attribute_changes_between_consecutive_appearances(spark):
    rows = [("T1", "POS", "City", "A", dt.date(2025, 5, 1)), ("T1", "POS", "City", None, dt.date(2025, 5, 2)),
            ("T1", "ATM", "Town", None, dt.date(2025, 5, 5)), ("T2", "POS", None, "B", dt.date(2025, 5, 2)),
            ("T2", "POS", None, "B", dt.date(2025, 5, 3))]
    staged = spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, "
                                         "terminal_address string, version_dt date")
    got = sorted(tuple(r) for r in dims.attribute_changes(dims.TERMINALS, staged, "version_dt").collect())
    assert got == [("T1", dt.date(2025, 5, 2), "terminal_address", "A", None),
                   ("T1", dt.date(2025, 5, 5), "terminal_city", "City", "Town"),
                   ("T1", dt.date(2025, 5, 5), "terminal_type", "POS", "ATM")]
