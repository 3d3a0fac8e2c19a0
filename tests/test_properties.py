"""Property tests: parsers against Python references, normalisation laws, round trips.

Each example is a batch of generated values evaluated in one Spark job.
"""

from __future__ import annotations

import os
import re
import unicodedata
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surtidor.functions import clean_station_name, normalize_product, parse_decimal, parse_lenient_int
from surtidor.operators import staging

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

number_like = st.one_of(
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]{0,2}\Z"),
    st.sampled_from(["", "N/D", "22,49", "sin precio", ".", "1e", "Infinity", "NaN", "1.5d", "0x10", " 23.10 ", "2.31e1", "-1", "0"]),
)


def ref_decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return None
    return float(t)


def ref_lenient(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"([+-]?\d+)(\.\d+)?", t, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=60))
def test_parse_decimal_matches_reference(spark, values):
    got = [r[0] for r in _column(spark, values).select(parse_decimal(F.col("v"))).collect()]
    assert got == [ref_decimal(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,12}(\.[0-9]{0,2})?[ \t]?\Z"), st.sampled_from(["S/N", "", ".5", "44100.", "01234"])), min_size=1, max_size=60))
def test_lenient_int_matches_reference(spark, values):
    got = [r[0] for r in _column(spark, values).select(parse_lenient_int(F.col("v"))).collect()]
    assert got == [ref_lenient(v) for v in values]


labels = st.text(alphabet=st.sampled_from(list("abcdeéíóúñ ÁÉDIESLPRMGUN\t")), min_size=0, max_size=12)


def _variants(label):
    decomposed = unicodedata.normalize("NFD", label)
    return [label, label.upper(), label.lower(), f"  {label} ", decomposed, label.title()]


@SETTINGS
@given(st.lists(labels, min_size=1, max_size=20))
def test_product_ignores_case_accents_and_outer_blanks(spark, values):
    rows = [(i, v) for i, label in enumerate(values) for v in _variants(label)]
    df = spark.createDataFrame(rows, "i int, v string").select("i", normalize_product(F.col("v")).alias("p"))
    per = {}
    for i, p in df.collect():
        per.setdefault(i, set()).add(p)
    assert all(len(ps) == 1 for ps in per.values())


names = st.text(alphabet=st.sampled_from(list("ABCÑÉ &;amp.xyz ")), min_size=0, max_size=20)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=20))
def test_clean_name_ignores_case_and_spacing(spark, values):
    rows = []
    for i, n in enumerate(values):
        for v in (n, n.lower(), "  " + re.sub(" ", "   ", n) + "\t", n.upper()):
            rows.append((i, v))
    df = spark.createDataFrame(rows, "i int, v string").select("i", clean_station_name(F.col("v")).alias("c"))
    per = {}
    for i, c in df.collect():
        per.setdefault(i, set()).add(c)
    assert all(len(cs) == 1 for cs in per.values())


quote = st.tuples(st.one_of(st.none(), st.sampled_from(["regular", "premium", "diesel", "Diésel", " magna "])), st.one_of(st.none(), number_like))
record = st.tuples(st.one_of(st.none(), st.integers(-5, 2**33)), st.one_of(st.none(), st.lists(quote, max_size=4)))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_explode_row_count_is_sum_of_array_sizes(spark, records):
    rows = [(pid, [{"_type": t, "_VALUE": v} for t, v in arr] if arr is not None else None, 1) for pid, arr in records]
    df = spark.createDataFrame(rows, "_place_id long, gas_price array<struct<_type:string,_VALUE:string>>, fetch_id long")
    out = staging.build_prices(df).collect()
    assert len(out) == sum(len(arr) for _, arr in records if arr)
    expected_prices = [ref_decimal(v) for _, arr in records if arr for _, v in arr]
    got = [r["price"] for r in out]
    assert sorted(map(str, got)) == sorted(str(None if p is None else float(np.float32(p))) for p in expected_prices)


xml_text = st.text(alphabet=st.sampled_from(list("abc XYZ&<>\"'ñ0123.")), min_size=0, max_size=8)


def _render(records):
    """Feed document text for records (place_id, [(type, value)]), written like the feed."""
    parts = ['<?xml version="1.0" encoding="utf-8"?>', "<places>"]
    for pid, quotes in records:
        attr = f" place_id={quoteattr(str(pid))}"
        if not quotes:
            parts.append(f"  <place{attr}/>")
            continue
        inner = "".join(
            f"<gas_price{'' if t is None else ' type=' + quoteattr(t)}>{escape(v)}</gas_price>" if v else f"<gas_price{'' if t is None else ' type=' + quoteattr(t)}/>"
            for t, v in quotes
        )
        parts.append(f"  <place{attr}>{inner}</place>")
    parts.append("</places>")
    return "\n".join(parts) + "\n"
