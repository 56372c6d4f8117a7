"""Extraction from JSON and XML files with declared schemas, and column extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.sources.extract import extract, extract_since, read_json, read_xml
from starload.sources.store import TableStore

SCHEMA = "territory_id bigint, name string, group_name string"


def test_json_lines_with_a_schema(spark, tmp_path):
    path = tmp_path / "t.json"
    path.write_text('{"territory_id": 1, "name": "North ", "group_name": "A"}\n'
                    '{"territory_id": 2, "name": "Île", "extra": 5}\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in read_json(spark, str(path), SCHEMA).collect())
    assert rows == [(1, "North ", "A"), (2, "Île", None)]


def test_json_malformed_line_fails(spark, tmp_path):
    path = tmp_path / "bad.json"
    path.write_text('{"territory_id": 1}\n{"territory_id": \n', encoding="utf-8")
    with pytest.raises(Exception):
        read_json(spark, str(path), SCHEMA).collect()


def test_xml_rows_by_tag(spark, tmp_path):
    path = tmp_path / "t.xml"
    path.write_text("<territories><territory><territory_id>1</territory_id><name>North</name>"
                    "<group_name>A</group_name></territory><territory><territory_id>2</territory_id>"
                    "<name>South</name></territory></territories>", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_xml(spark, str(path), "territory", SCHEMA).collect())
    assert rows == [(1, "North", "A"), (2, "South", None)]


def test_extract_and_extract_since(spark):
    df = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 9, 30)), (2, "b", dt.datetime(2024, 10, 1)), (2, "b", dt.datetime(2024, 10, 1)),
         (3, "c", None)], "id bigint, v string, m timestamp_ntz")
    assert extract(df, ["v", "id"]).columns == ["v", "id"]
    assert [tuple(r) for r in extract_since(df, "m", dt.datetime(2024, 10, 1)).collect()] == [
        (2, "b", dt.datetime(2024, 10, 1))]


def test_compact_keeps_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for i in range(3):
        store.append("t", spark.range(i * 10, i * 10 + 5))
    before = sorted(r.id for r in store.read("t").collect())
    store.compact("t")
    assert len(store.live_versions("t")) == 1
    assert sorted(r.id for r in store.read("t").collect()) == before
