"""Small golden cases: feed documents through the XML reader, report cells through staging."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from surtidor.operators import staging

# Made-up feed documents for the tests.
PRICES_XML = """<?xml version="1.0" encoding="utf-8"?>
<places>
  <place place_id="1">
    <gas_price type="magna">22.49</gas_price>
    <gas_price type="premium">24.5</gas_price>
    <gas_price type="diesel">25.25</gas_price>
  </place>
  <place place_id="2"><gas_price type="magna">21.75</gas_price></place>
  <place place_id="2"><gas_price type="magna">21.75</gas_price></place>
  <place place_id="3"></place>
  <place place_id="4">
    <gas_price type="Diesel">26</gas_price>
    <gas_price>23.5</gas_price>
    <gas_price type="premium"/>
  </place>
  <place place_id="99"><gas_price type="diésel">24</gas_price></place>
</places>
"""

PLACES_XML = """<?xml version="1.0" encoding="utf-8"?>
<places>
  <place place_id="1"><name>PEÑA &amp; HIJOS</name><cre_id>P/1</cre_id><location><x>-116.92144</x><y>32.5</y></location></place>
  <place place_id="2"><cre_id>P/2</cre_id><location><x>-99.25</x><y>19.5</y></location></place>
  <place place_id="3"><name>SIN MAPA</name><cre_id>P/3</cre_id></place>
  <place place_id="4"><name>NORTE</name><cre_id>P/4</cre_id><location><x>-100</x><y>25</y></location></place>
  <place place_id="4"><name>SUR</name><cre_id>P/444444444444444444444444</cre_id><location><x>-93</x><y>17</y></location></place>
</places>
"""

PRICE_SCHEMA = "_place_id STRING, gas_price ARRAY<STRUCT<_type: STRING, _VALUE: STRING>>, _corrupt_record STRING"
PLACE_SCHEMA = "_place_id STRING, cre_id STRING, name STRING, location STRUCT<x: STRING, y: STRING>, _corrupt_record STRING"


def _write(tmp_path, name, text):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _f32(x):
    return None if x is None else float(np.float32(x))


def test_report_cells(spark):
    # Made-up report rows for the test, two pages; the second has a short and a long row.
    rows = [
        (1, 0, 0, ["h1", "h2", "h3", "h4", "h5", "h6", "h7", "Colonia", "h9", "h10", "h11"]),
        (1, 0, 1, ["T1", "P/1", "PEÑA &\nHIJOS", "E1", "05/03/2016", "17/03/2016", "Calle 1", "Centro", "01234", "Villa", "Norte"]),
        (1, 0, 2, ["T2", "P/2", "DOS", "E2", "31/02/2016", "", "Calle 2", "", "S/N", "Villa", "Norte"]),
        (1, 2, 0, ["h1", "h2", "h3", "h4", "h5", "h6", "h7", "Colonia", "h9", "h10", "h11"]),
        (1, 2, 1, ["T3", "P/3", "TRES", "E3", "", "", "Calle 3", None, "44100", "Puerto", "Sur"]),
        (1, 2, 2, ["T4", "P/4", "CUATRO", "E4", "1/4/2016", "", "Calle 4", "COLONIA", "44100.0", "Puerto", "Sur", "extra"]),
        (1, 2, 3, ["T5", "P/5", "CINCO"]),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, page_no int, row_no int, cells array<string>")
    details = staging.build_places_details(df)
    got = {r["turn"]: r for r in details.collect()}
    assert set(got) == {"T1", "T2", "T4"}
    assert (got["T1"]["cp"], got["T2"]["cp"], got["T4"]["cp"]) == (1234, None, 44100)
    assert got["T1"]["place_name"] == "PEÑA &\nHIJOS"
    conformed = {r["turn_code"]: r for r in staging.conform_places_details(details).collect()}
    assert conformed["T1"]["date_entry"] == dt.date(2016, 3, 5)
    assert conformed["T2"]["date_entry"] is None
    assert conformed["T4"]["date_entry"] == dt.date(2016, 4, 1)
    named = {r["turn"]: r for r in staging.name_cells(df).collect()}
    assert named["T5"]["state"] is None and named["T4"]["state"] == "Sur"
    kept_null = {r["turn"] for r in staging.drop_header_rows(staging.name_cells(df), keep_null=True).collect()}
    assert "T3" in kept_null and "T5" in kept_null
