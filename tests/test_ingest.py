"""Downloads taken to staged data, report PDFs and named datasets, on small invented files."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surtidor.plans import constraint_ledger, dictionary
from surtidor.sources import report_pages
from surtidor.sources.tables import read_table

PRICES = b'\xef\xbb\xbf<?xml version="1.0"?><places><place place_id="7"><gas_price type="regular">22.5</gas_price><gas_price type="diesel"> </gas_price></place><place place_id="8"/></places>'
STATIONS = '<places><place place_id="7"><name>Á & B</name></place><place place_id="9"><name>Uno</name><location><x>-99.5</x><y>19</y></location></place><place place'.encode()


def pdf(pages: list[bytes], nested: bool = True, compress: bool = True) -> bytes:
    """A small report made up for the tests; its objects stand in reverse order."""
    objects: dict[int, bytes] = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    kids = []
    for k, content in enumerate(pages):
        stream = zlib.compress(content) if compress else content
        head = b"<< /Length %d%s >>" % (len(stream), b" /Filter /FlateDecode" if compress else b"")
        objects[10 + 2 * k] = head + b"\nstream\n" + stream + b"\nendstream"
        objects[11 + 2 * k] = b"<< /Type /Page /Contents %d 0 R >>" % (10 + 2 * k)
        kids.append(b"%d 0 R" % (11 + 2 * k))
    if nested:
        objects[3] = b"<< /Type /Pages /Count 1 /Kids [" + kids[0] + b"] >>"
        kids[0] = b"3 0 R"
    objects[2] = b"<< /Type /Pages /Count %d /Kids [" % len(pages) + b" ".join(kids) + b"] >>"
    out, offsets = b"%PDF-1.4\n", {}
    for number in sorted(objects, reverse=True):
        offsets[number] = len(out)
        out += b"%d 0 obj\n" % number + objects[number] + b"\nendobj\n"
    table = b"".join(b"%010d 00000 %s \n" % (offsets.get(n, 0), b"n" if n in offsets else b"f") for n in range(max(objects) + 1))
    start = len(out)
    return out + b"xref\n0 %d\n" % (max(objects) + 1) + table + b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (max(objects) + 1, start)


def ruled_page(rows: list[list[str]], boxes: bool, by_column: bool = False) -> bytes:
    """A page with a title and a table whose cells are 50 points wide and 20 high."""
    out = [b"BT /F1 9 Tf 10.0 590.0 Td (Title) Tj ET"]
    width, height = len(rows[0]), len(rows)
    if boxes:
        out += [b"%d %d 50 20 re S" % (10 + 50 * c, 500 - 20 * (r + 1)) for r in range(height) for c in range(width)]
    else:
        out += [b"10 %d m %d %d l S" % (500 - 20 * r, 10 + 50 * width, 500 - 20 * r) for r in range(height + 1)]
        out += [b"%d 500 m %d %d l S" % (10 + 50 * c, 10 + 50 * c, 500 - 20 * height) for c in range(width + 1)]
    cells = [(r, c) for c in range(width) for r in range(height)] if by_column else [(r, c) for r in range(height) for c in range(width)]
    for r, c in cells:
        for k, line in enumerate(rows[r][c].split("\n") if rows[r][c] else []):
            text = line.encode("cp1252").replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)").replace(b"\xf3", b"\\363")
            out.append(b"BT /F1 6 Tf %d.5 %d Td (%s) Tj ET" % (12 + 50 * c, 492 - 20 * r - 8 * k, text))
    return b"\n".join(out)


TABLE = [["T1", "PL/1", "Uno (S.A.)\nde \\ C.V.", "E1", "", "", "Razón", "Centro", "01234", "Leon", "Jalisco"], ["T2"] + [""] * 6 + ["Colonia"] + [""] * 3]


@pytest.mark.parametrize("boxes", [True, False])
def test_report_tables_give_back_what_was_drawn(spark, boxes):
    pages = [b"BT /F1 9 Tf 30 565 Td (cover) Tj ET", ruled_page(TABLE, boxes), ruled_page(TABLE[:1], boxes, by_column=True)]
    files = [(1, pdf(pages, compress=boxes)), (2, pdf(pages)[:-30]), (3, b"<!DOCTYPE html><html></html>"), (4, b""), (5, None)]
    got = report_pages.report_tables(spark.createDataFrame(files, "file_id long, content binary")).orderBy("file_id", "page_no", "row_no").collect()
    assert [tuple(r) for r in got] == [(1, 1, 0, TABLE[0]), (1, 1, 1, TABLE[1]), (1, 2, 0, TABLE[0])]


@pytest.fixture()
def answers(spark):
    html = b"<!DOCTYPE html><html>maintenance</html>"
    rows = [
        (1, 10, 1, "prices", None, None, None), (2, 10, 2, "prices", 200, "application/xml", PRICES),  # one retry helps
        (3, 11, 1, "places", 500, "text/html", html), (4, 11, 2, "places", 503, "text/html", html), (5, 11, 3, "places", 200, None, STATIONS),  # a second would come too late
        (6, 12, 1, "places", 200, "text/html", html),
        (7, 13, 1, "places", 200, None, STATIONS), (8, 13, 2, "places", 200, None, PRICES),
        (9, 14, 1, "places_detail", 200, "application/pdf", pdf([ruled_page(TABLE, True)])),
        (10, 15, 1, "places_detail", 200, "application/pdf", pdf([ruled_page(TABLE, True)])[:300]),
        (11, 16, 1, "prices", 404, "text/html", None),
    ]
    return spark.createDataFrame(rows, "answer_id long, request_id long, attempt_no int, feed string, http_status int, content_type string, body binary")


def test_ledger_checks_only_new_records_and_later_stations_clear_violations(spark, tiny_folder, scratch):
    quotes, stations, permits = (read_table(spark, tiny_folder, t) for t in ("price_records", "station_records", "permit_rows"))
    whole = sorted(map(tuple, constraint_ledger.update_ledger(spark, quotes, stations, permits, os.path.join(scratch, "once")).collect()))
    cut = F.lit("2026-02-10").cast("timestamp")  # some records of earlier downloads land after this
    root = os.path.join(scratch, "twice")
    early = [t.where(F.col("landed_at") <= cut) for t in (quotes, stations)]
    assert sorted(map(tuple, constraint_ledger.update_ledger(spark, *early, permits, root).collect())) != whole
    # rows checked before may be gone
    late = [t.where(F.col("landed_at") > cut) for t in (quotes, stations)]
    assert sorted(map(tuple, constraint_ledger.update_ledger(spark, *late, permits, root).collect())) == whole


def test_marks_are_handed_on_page_by_page():
    page = ruled_page([["a", "b"], ["c", "d"]], boxes=True)
    pages = pa.RecordBatch.from_pylist([{"file_id": 1, "page_no": k, "compressed": False, "stream": page} for k in range(3)])
    assert [set(b.column("page_no").to_pylist()) for b in report_pages.marked_pages(iter([pages]))] == [{0}, {1}, {2}]
