"""Validation of transaction lines, blacklist passports and terminal sheets on small built rows."""

import datetime as dt
from decimal import Decimal

from nightledger.operators import staging
from nightledger.plans.activity import resent_id_conflicts

TX = "trans_id string, trans_date string, amt string, card_num string, oper_type string, oper_result string, " \
     "terminal string, file_name string"
F1 = "transactions_15052025.txt"


def line(tid="1", when="2025-05-15 10:00:00", amt="1,00", card="4000000000000001", kind="PAYMENT",
         result="SUCCESS", terminal="P1", file=F1):
    return (tid, when, amt, card, kind, result, terminal, file)


def check(spark, rows):
    return staging.check_transaction_lines(spark.createDataFrame(rows, TX))


def test_amounts_round_half_away_from_zero(spark):
    rows = [line(tid=str(i), amt=a) for i, a in enumerate(["1046,40", "1,2345", "-1,2345", "59.89", "99999,9994"])]
    got = {r.trans_id: r.amt for r in staging.valid_transaction_lines(check(spark, rows)).collect()}
    assert got == {"0": Decimal("1046.400"), "1": Decimal("1.235"), "2": Decimal("-1.235"),
                   "3": Decimal("59.890"), "4": Decimal("99999.999")}


def test_bad_amounts_are_quarantined(spark):
    bad = ["100000,00", "99999,9995", "1.000,50", "12,3,4", "-", "250000,00"]
    rows = [line(tid=str(i), amt=a) for i, a in enumerate(bad)]
    got = staging.quarantined_transaction_lines(check(spark, rows)).collect()
    assert sorted((r.trans_id, r.failed_column, r.raw_value) for r in got) == sorted(
        (str(i), "amt", a) for i, a in enumerate(bad))


def test_operation_times(spark):
    ok = {"2025-05-01 00:00:01": dt.datetime(2025, 5, 1, 0, 0, 1),
          "2025-5-1 0:00:01": dt.datetime(2025, 5, 1, 0, 0, 1),
          "2025-5-7 9:03:12": dt.datetime(2025, 5, 7, 9, 3, 12)}
    bad = ["2025-05-32 10:00:00", "31.05.2025 12:00", "n/a", "2025-02-29 10:00:00", "2025-05-01 10:00:60",
           " 2025-05-01 10:00:00", "2025-05-01  10:00:00", "25-05-01 10:00:00"]
    rows = [line(tid=f"ok{i}", when=w) for i, w in enumerate(ok)] + [line(tid=f"bad{i}", when=w)
                                                                      for i, w in enumerate(bad)]
    rows.append(line(tid="blank", when="   "))
    checked = check(spark, rows)
    valid = {r.trans_id: r.trans_date for r in staging.valid_transaction_lines(checked).collect()}
    assert valid == {**{f"ok{i}": v for i, v in enumerate(ok.values())}, "blank": None}
    failed = {r.trans_id: r.failed_column for r in staging.quarantined_transaction_lines(checked).collect()}
    assert failed == {f"bad{i}": "trans_date" for i in range(len(bad))}


def test_each_field_is_parsed_once_in_generated_code(spark):
    valid = staging.valid_transaction_lines(check(spark, [line()]))
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp_ntz)") == 1 and plan.count("as decimal(8,3))") == 1
    assert "lambda" not in plan


def test_only_whole_file_names_give_a_date(spark):
    names = [F1, "transactions_15052025.txt\n", "x" + F1, "transactions_1505202.txt", "transactions_1505202x.txt", "transactions_32052025.txt",
             "transactions_15052025_txt", "terminals_15052025.txt", None]
    found = [r.file_dt for r in check(spark, [line(file=name) for name in names]).collect()]
    assert found == [dt.date(2025, 5, 15)] + [None] * 8


def test_first_failing_check_and_blanks(spark):
    long_reason = "REJECT: " + "x" * 60
    rows = [line(tid=None), line(tid="  "), line(tid="9" * 51), line(tid="a", when="bad", amt="bad"),
            line(tid="b", amt="bad", card="1" * 21), line(tid="c", card="4000000000000001    ", result=long_reason),
            line(tid="d", kind="P" * 26), line(tid="e", terminal="T" * 26),
            line(tid="007", amt="", card="", kind=" ", result=None, terminal="")]
    checked = check(spark, rows)
    failed = sorted((r.trans_id or "<null>", r.failed_column)
                    for r in staging.quarantined_transaction_lines(checked).collect())
    assert failed == sorted([("<null>", "trans_id"), ("  ", "trans_id"), ("9" * 51, "trans_id"), ("a", "trans_date"),
                             ("b", "amt"), ("c", "oper_result"), ("d", "oper_type"), ("e", "terminal")])
    valid = staging.valid_transaction_lines(checked).collect()
    assert [(r.trans_id, r.amt, r.card_num, r.oper_type, r.oper_result, r.terminal) for r in valid] == [
        ("007", None, None, None, None, None)]


def test_card_numbers_lose_trailing_blanks(spark):
    rows = [line(tid="1", card="4000000000000001    ")]
    assert staging.valid_transaction_lines(check(spark, rows)).first().card_num == "4000000000000001"


def test_blacklist_passport_width(spark):
    rows = [(dt.date(2025, 5, 15), p, "passport_blacklist_15052025.xlsx")
            for p in ["0006 613144", "0006 613144 ", "0006613144 ", "0006 6131445", "", None, "0006 613144   x"]]
    checked = staging.check_blacklist_rows(spark.createDataFrame(rows, "entry_dt date, passport_num string, "
                                                                       "file_name string"))
    kept = sorted((r.passport_num or "") for r in staging.staged_blacklist_rows(checked).collect())
    assert kept == sorted(["0006 613144", "0006 613144", "0006613144 ", "", ""])
    assert checked.where("failed_column is not null").count() == 2


def test_terminal_sheet_checks(spark):
    f = "terminals_15052025.xlsx"
    rows = [("P1", "POS", "City", "Lenina 1", f), ("P1", "POS", "City", "Lenina 1", f),
            ("P2", "POS", "City", "A", f), ("P2", "POS", "City", "B", f),
            (None, "POS", "City", "C", f), ("P3", "ATM", "City", "x" * 51, f), ("P4", " ", "Город", "  Mira 3", f)]
    raw = spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, "
                                      "terminal_address string, file_name string")
    staged = sorted(tuple(r)[1:] for r in staging.staged_terminal_rows(raw).collect())
    assert staged == [("P1", "POS", "City", "Lenina 1"), ("P4", None, "Город", "  Mira 3")]
    reasons = sorted((r.terminal_id or "", r.reason) for r in staging.quarantined_terminal_rows(raw).collect())
    assert reasons == [("", "null_id"), ("P2", "conflict"), ("P2", "conflict"), ("P3", "too_long:terminal_address")]


def test_extract_keys(spark):
    e = dt.date(2025, 5, 1)
    rows = [("A1", e, "C1", e), ("A1", e, "C1", e), ("A2", e, "C1", e), ("A2", e, "C2", e), (None, e, "C3", e)]
    raw = spark.createDataFrame(rows, "account string, valid_to date, client string, extract_dt date")
    conformed = staging.conform_extract(raw, "accounts")
    staged = [r.account_num for r in staging.staged_extract_rows(conformed, "accounts").collect()]
    assert staged == ["A1"]
    problems = sorted((r.key_value or "", r.problem, r.n_rows)
                      for r in staging.extract_key_problems(conformed, "accounts").collect())
    assert problems == [("", "null", 1), ("A2", "conflict", 2)]


def test_only_resent_ids_are_compared_by_version(spark, tmp_path):
    other = "transactions_16052025.txt"
    rows = [line("1"), line("1", file=other), line("1", amt="2,00", file=other), line("2"), line("2"), line("3", file=other)]
    spark.createDataFrame(rows, TX).write.parquet(f"{tmp_path}/card_transactions.parquet")
    found = resent_id_conflicts(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("1", dt.date(2025, 5, 15), 2, 3, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand"):]
