"""The workbook decoder on a hand-made workbook with awkward cells."""

from __future__ import annotations

import datetime as dt
import io
import uuid
import zipfile
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerflow.functions.headers import normalize_header
from ledgerflow.plans.config import DEFAULT
from ledgerflow.plans.funnel import FunnelStore, decoded_funnel_inputs, read_rollup, run_loan_funnel
from ledgerflow.plans.landing import decode_workbooks
from ledgerflow.plans.named_tables import create_database
from ledgerflow.sources.workbooks import decode_values, landing_workbooks, named_lines
from ledgerflow.sources.xlsx_cells import single_sheets, uses_1904_dates, value_rows
from ledgerflow.streaming.workbook_stream import run_workbook_stream

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def made_up_workbook() -> bytes:
    # Made up for the test: shared strings with rich-text and phonetic runs, inline
    # strings, a boolean, a cached formula value, skipped cells, a blank row, an
    # empty sheet, and a sheet part named out of order.
    shared = (f'<sst xmlns="{MAIN}"><si><t>MT_ACCT</t></si><si><r><t>TXN_</t></r><r><t>AMOUNT</t></r></si>'
              f'<si><t>007</t><rPh><t>x</t></rPh></si><si><t>Flag</t></si></sst>')
    sheet_a = (f'<worksheet xmlns="{MAIN}"><sheetData>'
               '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="D2" t="s"><v>3</v></c></row>'
               '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>10.5</v></c><c r="D3" t="b"><v>1</v></c></row>'
               '<row r="4"/>'
               '<row r="5"><c r="A5" t="inlineStr"><is><t xml:space="preserve"> 0042 </t></is></c>'
               '<c r="B5"><f>1+1</f><v>2</v></c><c r="C5" t="e"><v>#VALUE!</v></c></row>'
               '<row r="6"><c r="B6" t="str"><v>n/a</v></c></row>'
               '</sheetData></worksheet>')
    sheet_b = f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Jan wk1" sheetId="1" r:id="rId7"/><sheet name="Empty" sheetId="2" r:id="rId3"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet9.xml"/>'
                   '<Relationship Id="rId3" Type="worksheet" Target="/xl/worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet9.xml", sheet_a)
        z.writestr("xl/worksheets/sheet1.xml", sheet_b)
    return buf.getvalue()


def test_cells_keep_their_text():
    assert list(value_rows(made_up_workbook())) == [
        (0, "Jan wk1", 0, ["MT_ACCT", "TXN_AMOUNT", None, "Flag"]),
        (0, "Jan wk1", 1, ["007", "10.5", None, "true"]),
        (0, "Jan wk1", 3, [" 0042 ", "2", None]),
        (0, "Jan wk1", 4, [None, "n/a"]),
        (1, "Empty", 0, []),
    ]


def test_lines_bind_by_header(spark):
    files = spark.createDataFrame([(1, bytearray(made_up_workbook()))], "file_id long, content binary")
    lines = named_lines(decode_values(files), normalize_header, ["flag", "mt_acct", "txn_amount", "gone"])
    found = {row.row_no: (row.flag, row.mt_acct, row.txn_amount, row.gone) for row in lines.collect()}
    assert found == {1: ("true", "007", "10.5", None), 3: (None, " 0042 ", "2", None), 4: (None, None, "n/a", None)}


def made_up_long_workbook(sheets: int, lines: int) -> bytes:
    # Made up for the test: sheets of numbered lines under one header, dates counted from 1904.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        listed = "".join(f'<sheet name="part {n}" sheetId="{n + 1}" r:id="r{n}"/>' for n in range(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="1"/>'
                   f"<sheets>{listed}</sheets></workbook>")
        targets = "".join(f'<Relationship Id="r{n}" Target="worksheets/s{n}.xml"/>' for n in range(sheets))
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   f'2006/relationships">{targets}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Amount</t></si></sst>')
        for n in range(sheets):
            rows = "".join(f'<row r="{r + 2}"><c><v>{n * lines + r}</v></c></row>' for r in range(lines))
            z.writestr(f"xl/worksheets/s{n}.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c t="s"><v>0</v></c>'
                       f"</row>{rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_sheets_taken_apart_hold_the_same_rows():
    for content in (made_up_workbook(), made_up_long_workbook(3, 5), made_up_long_workbook(1, 2), made_up_long_workbook(0, 0)):
        parts = list(single_sheets(content))
        assert [row for number, part in parts for row in value_rows(part, number)] == list(value_rows(content))
        assert {uses_1904_dates(part) for _, part in parts} <= {uses_1904_dates(content)}


def test_one_workbook_is_decoded_by_several_tasks(spark):
    content = made_up_long_workbook(24, 40)
    damaged = made_up_long_workbook(2, 3)
    at = damaged.index(b"xl/worksheets/s1.xml") + 40
    damaged = damaged[:at] + b"?" * 8 + damaged[at + 8:]
    files = spark.createDataFrame([(1, bytearray(content)), (2, bytearray(damaged)), (3, None)], "file_id long, content binary")
    rows = decode_values(files.coalesce(1)).withColumn("task", F.spark_partition_id()).collect()
    long = [row for row in rows if row.file_id == 1]
    assert len({row.task for row in long}) > 1
    assert sorted(int(row["values"][0]) for row in long if row.row_no) == list(range(24 * 40))
    assert {row.file_id for row in rows if not row.readable} == {2, 3}


def made_up_funnel_workbook(from_1904: bool) -> bytes:
    # Made up for the test: a customer-level sheet with typed cells, a serial date, an
    # error cell, a text for a missing value and a column without a header.
    def text(ref: str, value: str) -> str:
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'

    head = "".join(text(f"{c}1", h) for c, h in zip("ABCDE", ["Source", "Customer ID", "GET OTP", "Booking Timestamp", "Booked Status"]))
    serial = 45296.5 - (1462 if from_1904 else 0)
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{head}</row>'
             f'<row r="2">{text("A2", "web")}<c r="B2"><v>4.2E1</v></c><c r="C2"><v>1.0</v></c><c r="D2"><v>{serial}</v></c>'
             f'{text("E2", "N/A")}{text("F2", "stray")}</row><row r="3"><c r="A3" s="1"/></row>'
             f'<row r="4">{text("A4", "web")}{text("B4", "43")}<c r="C4" t="b"><v>1</v></c><c r="E4" t="e"><v>#N/A</v></c></row>'
             '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(from_1904)}"/>'
                   '<sheets><sheet name="Customer Level" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_funnel_lines_from_workbook_bytes(spark, tmp_path):
    noon, folder = dt.datetime(2024, 1, 5, 12), "/mnt/landing/loans/"
    files = spark.createDataFrame([
        (1, f"{folder}a_2024-01-05.xlsx", noon, 1, bytearray(made_up_funnel_workbook(False))),
        (2, f"{folder}b_2024-01-05.xlsx", noon, 1, bytearray(made_up_funnel_workbook(True))),
        (3, f"{folder}c_2024-01-05.xlsx", noon, 1, bytearray(b"no workbook")),
    ], "file_id long, path string, modification_time timestamp, length long, content binary")
    store = FunnelStore(str(tmp_path))
    inputs = decoded_funnel_inputs(spark, files, store)
    got = inputs.loan_rows.orderBy("file_id", "row_no").select(
        "file_id", "row_no", "source", "customer_id", "get_otp", "booking_timestamp", "booked_status", "remarks").collect()
    assert [tuple(r) for r in got] == [
        row for file_id in (1, 2) for row in [
            (file_id, 1, "web", "42", "1", noon, None, None), (file_id, 3, "web", "43", "true", None, None, None)]]
    assert sorted(r.file_id for r in inputs.landing_files.collect()) == [1, 2]
    assert [(r.file_id, r.reason) for r in spark.read.parquet(store.rejected_files).collect()] == [(3, "unreadable")]


def test_files_in_a_landing_folder_load_once_or_as_a_stream(spark, tmp_path):
    folder = tmp_path / "loans"
    folder.mkdir()
    for name, content in (("a_2024-01-05.xlsx", made_up_funnel_workbook(False)), ("b_2024-01-06.xlsx", made_up_funnel_workbook(True)),
                          ("~$a_2024-01-05.xlsx", b"lock"), ("c_2024-01-07.XLSX", b"other")):
        (folder / name).write_bytes(content)
    assert landing_workbooks(spark, str(tmp_path / "none")).count() == 0
    cfg = replace(DEFAULT, loan_folder=str(folder))
    store = FunnelStore(str(tmp_path / "once"))
    inputs = decoded_funnel_inputs(spark, landing_workbooks(spark, str(folder)), store, cfg)
    once = run_loan_funnel(spark, inputs, inputs.landing_files, store, cfg).collect()
    assert {(row.loan_id, row.file_date.day) for row in once} == {("web_42", 6), ("web_43", 6)}
    database = f"landing_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, str(tmp_path / "warehouse"))
    streamed = FunnelStore(str(tmp_path / "stream"), database)
    run_workbook_stream(spark, landing_workbooks(spark, str(folder), stream=True), streamed, cfg)
    assert sorted(map(str, read_rollup(spark, streamed).collect())) == sorted(map(str, once))


def test_decoded_sheets_of_the_sample_have_one_header_row_each(spark, small):
    rows = decode_workbooks(spark, small)
    headers = rows.filter("kind = 'header'")
    assert headers.count() == rows.select("file_id", "sheet_no").distinct().count() > 10
    assert rows.filter("kind = 'line'").count() > headers.count()
