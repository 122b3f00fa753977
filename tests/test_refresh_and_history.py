"""Staging every source row of a day, and dimension versions with gaps, against plain Python versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.plans.loads import build_dimension_history
from nightledger.sources.tables import FEED_TABLES, read_table

DAY = dt.date(2025, 5, 15)
KEYS = {"clients": "client_id", "accounts": "account", "cards": "card_num"}
TRACKED = {"clients": ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"],
           "accounts": ["valid_to", "client"], "cards": ["account"]}


@pytest.fixture(scope="module")
def source(spark, sf0001, tmp_path_factory):
    """The given feeds and made-up rows: too long, in conflict, without a key, and repeated, also where rejected."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name in FEED_TABLES:
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")

    def add(name, **rows):
        for key, changes in rows.items():
            table = read_table(spark, sf0001, name)
            date = F.col("extract_dt") == F.lit(DAY) if "extract_dt" in table.columns else F.col("file_name").contains("15052025")
            one = table.where(date).limit(1)
            times = changes.pop("times", 1)
            made = one.select(*[F.lit(changes[c]).cast(one.schema[c].dataType).alias(c) if c in changes else F.col(c) for c in one.columns])
            made.select("*", F.explode(F.array_repeat(F.lit(1), times)).alias("_")).drop("_").write.mode("append").parquet(f"{folder}/{name}.parquet")

    add("card_transactions", bad=dict(amt="x", times=3), blank=dict(trans_id=" "))
    add("blacklist_sheets", long=dict(passport_num="0006 613144x", times=2), cut=dict(passport_num="0006 613144   "))
    add("terminal_sheets", cut=dict(terminal_id="P9".ljust(32), times=3), again=dict(terminal_id="P9".ljust(40)), none=dict(terminal_id="", times=2),
        long=dict(terminal_id="P8", terminal_city="c" * 26, times=4), one=dict(terminal_id="P7", terminal_city="a", times=2),
        other=dict(terminal_id="P7", terminal_city="b"))
    add("client_extracts", long=dict(client_id="c1", phone="7" * 21, times=3), one=dict(client_id="c2", phone="7" * 21, times=2),
        other=dict(client_id="c2", phone="1"), none=dict(client_id=None, times=2), blank=dict(client_id="  ", times=2))
    add("account_extracts", long=dict(account="a1", client="x" * 26, times=2), fine=dict(account="a2", times=5))
    add("card_extracts", fine=dict(card_num="k1  ", times=2), same=dict(card_num="k1"), long=dict(card_num="k2", account="x" * 31))
    return folder


def rows_of(spark, source, name, day=None):
    table = read_table(spark, source, name)
    return [r.asDict() for r in (table if day is None else table.where(day)).collect()]


def outcome(rows, table, key, judge_widths, limits, cut):
    """Plain version: (n_rows, n_staged, n_rejected, n_repeated) of keyed rows."""
    fit = lambda c, v: v[:limits[c]] if cut and c in limits and v is not None and len(v.rstrip(" ")) <= limits[c] else v
    seen = Counter()
    for row in rows:
        row = {c: fit(c, v) for c, v in row.items()}
        if cut:
            row = {c: None if isinstance(v, str) and not v.strip(" ") else v for c, v in row.items()}
        if table == "cards" and row["card_num"] is not None:
            row["card_num"] = row["card_num"].rstrip(" ")
        seen[tuple(row.items())] += 1
    versions = Counter(dict(row)[key] for row in seen)
    good = [n for row, n in seen.items() if dict(row)[key] is not None and versions[dict(row)[key]] == 1
            and all(dict(row)[c] is None or len(dict(row)[c].rstrip(" ")) <= w for c, w in limits.items())]
    total = sum(seen.values())
    return total, len(good), total - sum(good), sum(good) - len(good)


def history_of(rows, name):
    """Plain version: walk the extracts in order and keep each key's current state."""
    key, out, state = KEYS[name], [], {}
    text = lambda v: None if v is None else str(v)
    for date in sorted({r["extract_dt"] for r in rows}):
        found = {}
        for r in rows:
            if r["extract_dt"] == date and r[key] is not None:
                k = r[key].rstrip(" ") if name == "cards" else r[key]
                found.setdefault(k, set()).add(tuple((c, k if c == key else v) for c, v in sorted(r.items())))
        now = {k: tuple(text(dict(next(iter(v)))[c]) for c in TRACKED[name]) for k, v in found.items() if len(v) == 1}
        now |= {k: state[k][1] for k, v in found.items() if len(v) > 1 and k in state}
        for k, (since, values) in list(state.items()):
            if now.get(k) != values:
                out.append((name, k, since, date, "changed" if k in now else "gone", values))
                del state[k]
        state |= {k: (date, values) for k, values in now.items() if k not in state}
    return out + [(name, k, since, None, None, values) for k, (since, values) in state.items()]


def test_history_equals_walking_the_extracts(spark, sf0001, tmp_path):
    """Made up: a hundred keys that come, go, change, repeat and contradict themselves over nine extracts."""
    import random
    rng, days = random.Random(4), [dt.date(2025, 1, 1) + dt.timedelta(days=7 * i) for i in range(9)]
    for name in KEYS:
        table = read_table(spark, sf0001, f"{name[:-1]}_extracts")
        rows = []
        for day in days:
            for k in range(100):
                for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2])):
                    row = dict.fromkeys(table.columns)
                    row |= {"extract_dt": day, KEYS[name]: None if k == 0 else f"k{k}" + " " * (name == "cards"), TRACKED[name][-1]: rng.choice(["x", "x", "y", None])}
                    rows.append(row)
        table_rows = spark.createDataFrame([tuple(r[c] for c in table.columns) for r in rows], table.schema)
        table_rows.write.parquet(f"{tmp_path}/{name[:-1]}_extracts.parquet")
    found = [(*tuple(r)[:5], tuple(r.attributes)) for r in build_dimension_history(spark, str(tmp_path)).collect()]
    want = [row for name in KEYS for row in history_of(rows_of(spark, str(tmp_path), f"{name[:-1]}_extracts"), name)]
    order = lambda r: (r[0], r[1], r[2])
    assert sorted(found, key=order) == sorted(want, key=order) and len({order(r) for r in found}) == len(found)
    assert {r[4] for r in found} == {None, "changed", "gone"}
