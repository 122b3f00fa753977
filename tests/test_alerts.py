"""Card-use rules against brute force on made-up operations; alert spans and missed listings on the tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from nightledger.operators import card_series
from nightledger.plans import alerts
from tests.conftest import multiset

DAY = dt.date(2025, 5, 29)
START = dt.datetime(2025, 5, 1, 22, 0)


def made_up_operations(n=600):
    """Made-up card use around midnight, with ties, repeats and missing values."""
    draw = random.Random(5)
    rows = [(str(draw.randrange(400)), draw.choice(["a", "b", "b", None]),
             START + dt.timedelta(minutes=5 * draw.randrange(100)) if draw.random() > 0.03 else None,
             Decimal(draw.randrange(1, 9)) if draw.random() > 0.03 else None,
             draw.choice(["REJECT", "REJECT", "SUCCESS", None]), draw.choice(["x", "x", "x", "x", "y", None]))
            for _ in range(n)]
    return rows + rows[:20]


SCHEMA = "trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(8,3), result string, city string"


def test_distant_cities(spark):
    rows = made_up_operations()
    known = [r for r in rows if None not in (r[1], r[2], r[5])]
    want = [r for r in known if any(o[1] == r[1] and o[5] != r[5] and dt.timedelta(0) <= r[2] - o[2] <= dt.timedelta(hours=1)
                                    for o in known)]
    assert 0 < len(want) < len(known)
    assert multiset(card_series.distant_cities(spark.createDataFrame(rows, SCHEMA)).collect()) == multiset(want)


def test_guessed_amounts(spark):
    rows = made_up_operations()
    cards = defaultdict(set)
    for trans_id, card, at, amt, result, _ in rows:
        if None not in (card, at, amt):
            cards[card].add((at, trans_id, -amt, result or ""))
    want = []
    for card, found in cards.items():
        series = sorted(found)
        for i, (at, trans_id, amt, result) in enumerate(series):
            j = i
            while j and series[j - 1][3] == "REJECT" and series[j - 1][2] < series[j][2] \
                    and at - series[j - 1][0] <= dt.timedelta(minutes=20):
                j -= 1
            if result == "SUCCESS" and i - j >= 2:
                want.append((card, at, trans_id, -amt, result, i - j))
    assert want
    assert multiset(card_series.guessed_amounts(spark.createDataFrame(rows, SCHEMA)).collect()) == multiset(want)


def test_rules_on_a_busy_card_read_each_operation_once(spark):
    rows = spark.createDataFrame([], SCHEMA)
    for rule in (card_series.distant_cities, card_series.guessed_amounts):
        plan = rule(rows)._jdf.queryExecution().optimizedPlan().toString()
        assert "specifiedwindowframe(RangeFrame" in plan or "specifiedwindowframe(RowFrame" in plan
        assert "specifiedwindowframe(RangeFrame, -" not in plan


def test_rules_run_over_all_transactions(spark, sf0001):
    for rule, code in ((alerts.distant_cities_fraud_rule, "3"), (alerts.amount_guessing_fraud_rule, "4")):
        assert {r.event_type for r in rule(spark, sf0001).select("event_type").distinct().collect()} <= {code}
