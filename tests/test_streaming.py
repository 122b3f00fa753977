"""Streaming loads resume after a stop and replayed batches change nothing."""

import datetime as dt
from nightledger.streaming import transactions as stx

SCHEMA = "trans_id string, trans_date string, amt string, card_num string, oper_type string, " \
         "oper_result string, terminal string, file_name string"


def file_rows(day, rows):
    name = f"transactions_{day.strftime('%d%m%Y')}.txt"
    return [r + (name,) for r in rows]


# made-up lines for the test: a re-sent id, an exact repeat, a late line and a bad amount
FILES = [
    file_rows(dt.date(2025, 5, 1), [("1", "2025-05-01 10:00:00", "1,50", "K1", "PAYMENT", "SUCCESS", "P1"),
                                     ("2", "2025-04-28 23:59:59", "2,00", "K2", "PAYMENT", "REJECT", "P1"),
                                     ("2", "2025-04-28 23:59:59", "2,00", "K2", "PAYMENT", "REJECT", "P1")]),
    file_rows(dt.date(2025, 5, 2), [("1", "2025-05-01 10:00:00", "9,99", "K1", "PAYMENT", "SUCCESS", "P1"),
                                     ("3", "2025-05-02 08:30:00", "1.000,50", "K3", "WITHDRAW", "SUCCESS", "A1"),
                                     ("4", "2025-05-02 08:45:00", "3,25", "K3   ", "WITHDRAW", "SUCCESS", "A1")]),
    file_rows(dt.date(2025, 5, 3), [("4", "2025-05-02 08:45:00", "3,25", "K3", "WITHDRAW", "SUCCESS", "A1"),
                                     ("5", "2025-05-03 01:00:00", None, None, "DEPOSIT", "SUCCESS", "M1")]),
]


def land(spark, landing, i):
    spark.createDataFrame(FILES[i], SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_batch_is_not_kept_in_memory(spark, tmp_path):
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before, seen = set(kept().keySet()), []
    stx.load_batch(spark, spark.createDataFrame(FILES[0], SCHEMA), f"{tmp_path}/fact", f"{tmp_path}/quarantine",
                   on_loaded=lambda loaded, dates: seen.append((set(kept().keySet()) - before, loaded.count(), dates)))
    assert seen == [(set(), 3, [dt.date(2025, 5, 1)])]
