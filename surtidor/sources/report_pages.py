"""Permit report PDFs: from the bytes of each file to the rows of the one ruled table on each page.

A small reader looks up the pages of a file and says what stands where on each: lines of text, and the rules
of the table. Pages, not files, are dealt to tasks, so one long edition keeps all executors busy. Spark builds the tables from
the positions: sorted with the rules, each text falls between two of them, which are its row and its column.

The reader covers what the reports use: a classic cross-reference table, a nested page tree, plain or Flate-compressed
streams, and text in one simple font. A file that is no whole PDF has no pages.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle as pyspark_cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors need not have this package installed: its task functions travel by value.
pyspark_cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "file_id long, page_no int, compressed boolean, stream binary"
MARK_SCHEMA = "file_id long, page_no int, kind string, x double, y double, text string"
#: Rules closer than this, in points, are one.
SAME_RULE = 1.0

NUMBER = rb"(-?\d*\.?\d+)"
#: A line of text at its place, a straight line, or a box.
TEXT = NUMBER + rb"\s+" + NUMBER + rb"\s+Td\s*\(((?:\\.|[^\\()])*)\)\s*Tj"
LINE = rb"\s+".join([NUMBER, NUMBER, rb"m", NUMBER, NUMBER, rb"l\b"])
BOX = rb"\s+".join([NUMBER] * 4 + [rb"re\b"])
MARKS = re.compile(b"|".join([TEXT, LINE, BOX]), re.DOTALL)
ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def object_offsets(data: bytes) -> dict[int, int]:
    """Where each object of a file starts, from the cross-reference table that its end points to; empty for other files."""
    end = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*$", data[-1024:])
    table = data[int(end[1]) :] if end and data.startswith(b"%PDF-") else b""
    offsets, at = {}, re.match(rb"xref\s+", table)
    at = at.end() if at else 0
    while at and (section := re.compile(rb"(\d+)\s+(\d+)\s+").match(table, at)):
        at = section.end()
        for k in range(int(section[2])):
            if table[at + 17 : at + 18] == b"n":
                offsets[int(section[1]) + k] = int(table[at : at + 10])
            at += 20
    offsets[0] = int(end[1]) if at else 0
    return offsets


def references(header: bytes, key: bytes) -> list[int]:
    """The objects that an entry of a dictionary names, one or several."""
    found = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", header)
    return [int(n) for n in re.findall(rb"(\d+)\s+\d+\s+R", found[1])] if found else []


def page_streams(data: bytes) -> Iterator[tuple[int, bool, bytes]]:
    """Number (from 0), compression and content of each part of each page, in page order."""
    offsets = object_offsets(data)

    def header(number: int) -> tuple[bytes, int]:
        start = offsets[number]
        end = re.compile(rb"\bstream\r?\n|\bendobj\b").search(data, start)
        return data[start : end.start()], end.end()

    def number_at(head: bytes, key: bytes) -> int:
        other = references(head, key)
        return int(re.findall(rb"\d+", header(other[0])[0])[2]) if other else int(re.search(rb"/" + key + rb"\s+(\d+)", head)[1])

    trailer = data[offsets[0] :] if len(offsets) > 1 else b""
    waiting, page = [n for root in references(trailer, b"Root") for n in references(header(root)[0], b"Pages")], 0
    while waiting:
        head, _ = header(waiting.pop(0))
        if kids := references(head, b"Kids"):
            waiting = kids + waiting
        elif b"/Contents" in head or b"/Page" in head:
            for part in references(head, b"Contents"):
                own, begin = header(part)
                yield page, b"/FlateDecode" in own, data[begin : begin + number_at(own, b"Length")]
            page += 1


def page_marks(stream: bytes) -> Iterator[tuple[str, float | None, float | None, str | None]]:
    """What stands on a page: ``text`` at its place, and the places of ``rule`` lines, with x for upright and y for level ones."""
    for found in MARKS.finditer(stream):
        x, y, text, x0, y0, x1, y1, left, low, width, height = found.groups()
        if text is not None:
            plain = ESCAPE.sub(lambda m: bytes([int(m[1], 8) & 255]) if m[1][:1].isdigit() else ESCAPED.get(m[1], m[1]), text)
            yield "text", float(x), float(y), plain.decode("cp1252", "replace")
        elif x0 is not None:
            if x0 == x1:
                yield "rule", float(x0), None, None
            elif y0 == y1:
                yield "rule", None, float(y0), None
        else:
            for at in (float(left), float(left) + float(width)):
                yield "rule", at, None, None
            for at in (float(low), float(low) + float(height)):
                yield "rule", None, at, None


def listed_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.int64()), ("page_no", pa.int32()), ("compressed", pa.bool_()), ("stream", pa.binary())])
    for batch in batches:
        for i in range(batch.num_rows):
            file_id, content = batch.column("file_id")[i].as_py(), batch.column("content")[i].as_py()
            rows = [(file_id, *page) for page in page_streams(content or b"")]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 4, schema, strict=True)], schema=schema)


def marked_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.int64()), ("page_no", pa.int32()), ("kind", pa.string()), ("x", pa.float64()), ("y", pa.float64()), ("text", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):  # a page at a time: its marks take far more memory than its stream
            page = batch.slice(i, 1).to_pylist()[0]
            stream = zlib.decompress(page["stream"]) if page["compressed"] else page["stream"]
            rows = [(page["file_id"], page["page_no"], *mark) for mark in page_marks(stream)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 6, schema, strict=True)], schema=schema)


def report_pages(files: DataFrame) -> DataFrame:
    """The pages of ``files(file_id, content)`` with their content, one row for each part of a page; other files have none."""
    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(listed_pages, PAGE_SCHEMA)


def _passed_rules(place: str, downwards: bool) -> Column:
    """How many distinct rules stand before each mark of a page, going right or down."""
    page = ["file_id", "page_no"]
    order = [F.col(place).desc() if downwards else F.col(place), F.col("kind")]
    return F.sum(F.col(f"{place}_rule").cast("int")).over(Window.partitionBy(*page).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def table_rows(marks: DataFrame) -> DataFrame:
    """Rows ``(file_id, page_no, row_no, cells)`` of the ruled table on each page of ``marks``.

    ``row_no`` counts from 0. The lines of a cell are joined by line breaks; a cell without text is ''. Text outside the table
    is left out, and so are pages without rules.
    """
    page = ["file_id", "page_no"]
    rules = marks.where(F.col("kind") == "rule").select(*page, "x", "y").distinct()
    for place in ("x", "y"):  # rules drawn twice, or nearly so, count once
        own = rules.where(F.col(place).isNotNull())
        gap = F.col(place) - F.lag(place).over(Window.partitionBy(*page).orderBy(place))
        own = own.withColumn("apart", F.coalesce(gap > SAME_RULE, F.lit(True))).where("apart").select(*page, F.lit("rule").alias("kind"), "x", "y")
        kept = own if place == "x" else kept.unionByName(own)
    texts = marks.where(F.col("kind") == "text")
    placed = texts.unionByName(kept, allowMissingColumns=True).select("*", *((F.col(p).isNotNull() & (F.col("kind") == "rule")).alias(f"{p}_rule") for p in "xy"))
    # each window sees the texts and the rules of its own direction; the others have no place in it
    placed = placed.withColumn("col_no", F.when(F.col("x").isNotNull(), _passed_rules("x", False)) - 1).withColumn("row_no", F.when(F.col("y").isNotNull(), _passed_rules("y", True)) - 1)
    sizes = kept.groupBy(*page).agg((F.count("y") - 1).cast("int").alias("rows"), (F.count("x") - 1).cast("int").alias("columns")).where("rows > 0 and columns > 0")
    inside = placed.where("kind = 'text'").join(sizes, page).where("row_no between 0 and rows - 1 and col_no between 0 and columns - 1")
    cells = inside.groupBy(*page, "row_no", "col_no").agg(F.array_sort(F.collect_list(F.struct((-F.col("y")).alias("down"), "x", "text"))).alias("lines"))
    rows = cells.groupBy(*page, "row_no").agg(F.map_from_entries(F.collect_list(F.struct("col_no", F.array_join("lines.text", "\n")))).alias("texts"))
    whole = sizes.select(*page, "columns", F.explode(F.expr("sequence(0, rows - 1)")).alias("row_no"))
    filled = F.transform(F.expr("sequence(0, columns - 1)"), lambda c: F.coalesce(F.element_at("texts", c.cast("int")), F.lit("")))
    return whole.join(rows.withColumn("row_no", F.col("row_no").cast("int")), [*page, "row_no"], "left").select(*page, "row_no", filled.alias("cells"))


def report_tables(files: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Table rows of all pages of ``files(file_id, content)``, with pages dealt to ``parallelism`` tasks (by default as many as run at once)."""
    pages = report_pages(files).repartition(parallelism or files.sparkSession.sparkContext.defaultParallelism)
    return table_rows(pages.mapInArrow(marked_pages, MARK_SCHEMA))
