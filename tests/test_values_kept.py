"""Values and messages that must come through whole."""

from __future__ import annotations

import pytest

from starload.jobs import staging
from starload.operators.profile import column_cardinality
from starload.plans.audit import TableLoad, audited_load
from starload.sources.csv import export_csv, read_csv
from starload.sources.extract import read_xml
from starload.sources.store import TableStore
from tests.conftest import data_dir


def test_csv_tells_empty_strings_from_null(spark, tmp_path):
    rows = spark.createDataFrame([("1", ""), ("2", None), ("3", " a, \"b\" ")], "id string, v string")
    export_csv(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(tuple, rows.collect()))


def test_xml_keeps_surrounding_spaces(spark, tmp_path):
    (tmp_path / "rows.xml").write_text("<rows><row><v> a b </v></row></rows>")
    assert read_xml(spark, str(tmp_path / "rows.xml"), "row", "v string").first().v == " a b "


def test_cardinality_counts_the_empty_string(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert column_cardinality(rows).first().approx_distinct == 2


def test_run_log_keeps_the_whole_message(spark, tmp_path):
    message = "first line\n" + "x" * 3000 + "\ncause at the end"

    def fail():
        raise ValueError(message)
    assert audited_load(TableStore(spark, str(tmp_path)), TableLoad("t", fail))["error_message"] == message


def test_quarantine_fails_if_a_write_fails(spark, monkeypatch):
    monkeypatch.setattr(staging, "audited_load", lambda *_: {"status": "Failed", "error_message": "disk full"})
    with pytest.raises(RuntimeError, match="disk full"):
        staging.csv_quarantine(spark, data_dir("sf0.001"))
