"""Text files, workbooks and JDBC extracts read into the staged columns."""

import datetime as dt
import tracemalloc
import zipfile

import pytest

from nightledger.sources import xlsx
from nightledger.sources.delimited import read_delimited
from nightledger.sources.feeds import feed_date
from pyspark.sql import functions as F

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="other" sheetId="1" r:id="rId2"/><sheet name="{name}" sheetId="2" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>entry_dt</t></si><si><t>passport_num</t></si><si><t>1111 000001</t></si><si><r><t>Петров</t></r></si></sst>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>
<row r="2"><c r="A2"><v>44256</v></c><c r="B2" t="s"><v>2</v></c></row>
<row r="3"><c r="A3"><v>44257</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>2222 000002</t></is></c></row>
<row r="5"><c r="A5"><v>44258</v></c><c r="B5" t="s"><v>3</v></c></row>
</sheetData></worksheet>"""


def workbook(path, sheet_name, sheet=SHEET):
    # a made-up workbook for the test
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", WORKBOOK.format(name=sheet_name))
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", SHEET.replace("44256", "1"))


def test_workbook_sheet(spark, tmp_path):
    workbook(tmp_path / "passport_blacklist_01032021.xlsx", "blacklist")
    rows = xlsx.read_sheet(spark, str(tmp_path / "*.xlsx"), "blacklist",
                           [("entry_dt", "date"), ("passport_num", "string")]).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2021, 3, 1), "1111 000001", "passport_blacklist_01032021.xlsx"),
        (dt.date(2021, 3, 2), None, "passport_blacklist_01032021.xlsx"),
        (None, "2222 000002", "passport_blacklist_01032021.xlsx"),
        (dt.date(2021, 3, 3), "Петров", "passport_blacklist_01032021.xlsx")]


def test_memory_stays_flat_over_a_long_sheet(tmp_path):
    # made-up sheets of 2,000 and 40,000 rows
    head, tail = SHEET.split("<row", 1)[0], "</sheetData></worksheet>"
    peaks = []
    for n in (2_000, 40_000):
        path = tmp_path / f"{n}.xlsx"
        workbook(path, "terminals", head + "".join(f'<row r="{i}"><c r="B{i}"><v>{i}</v></c></row>' for i in range(1, n + 1)) + tail)
        with open(path, "rb") as file:
            tracemalloc.start()
            rows, _ = xlsx.sheet_rows(file, "terminals")
            assert sum(row == [None, str(i)] for i, row in enumerate(rows, 1)) == n
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_missing_sheet_fails(spark, tmp_path):
    workbook(tmp_path / "book.xlsx", "terminals")
    with pytest.raises(Exception, match="no sheet named"):
        xlsx.read_sheet(spark, str(tmp_path / "book.xlsx"), "blacklist", [("entry_dt", "date")]).collect()


def test_delimited_text(spark, tmp_path):
    path = tmp_path / "transactions_01032021.txt"
    # made-up lines for the test
    path.write_text("id;date;amount;card;type;result;term\n"
                    "007;2021-03-01 10:00:00;1046,40;4000000000000001;PAYMENT;SUCCESS;P1\n"
                    "008;;;4000000000000002 ;DEPOSIT;REJECT;A1\n", encoding="utf-8")
    rows = read_delimited(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [
        ("007", "2021-03-01 10:00:00", "1046,40", "4000000000000001", "PAYMENT", "SUCCESS", "P1",
         "transactions_01032021.txt"),
        ("008", None, None, "4000000000000002 ", "DEPOSIT", "REJECT", "A1", "transactions_01032021.txt")]


def test_feed_dates_from_listing(spark):
    names = ["transactions_01032021.txt", "terminals_31022021.xlsx", "passport_blacklist_01032021.xlsx",
             "~$terminals_01032021.xlsx", "transactions_010321.txt", "transactions_01032021 (1).txt"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [(r.t, r.m, r.b) for r in df.select(feed_date(F.col("name"), "transactions").alias("t"),
                                              feed_date(F.col("name"), "terminals").alias("m"),
                                              feed_date(F.col("name"), "blacklist").alias("b")).collect()]
    d = dt.date(2021, 3, 1)
    assert got == [(d, None, None), (None, None, None), (None, None, d), (None, None, None),
                   (None, None, None), (None, None, None)]
