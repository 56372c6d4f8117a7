"""Staging loads: run logs, failure isolation, CSV reading, typing and export round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.jobs import staging as jobs
from starload.jobs.common import STORE_CONF, fresh_store, source
from starload.plans.audit import RUN_LOG, TableLoad, audited_load
from starload.plans.sales import staging
from starload.sources.csv import clean_cells, export_csv, read_csv
from starload.sources.store import TableStore
from tests.conftest import data_dir, rows_of


def test_load_staging_log_and_stamp(spark):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-staging")
    at = dt.datetime(2025, 7, 1, 2, 0)
    entries = staging.load_staging(src, store, staging.MAIN_TABLES, at)
    assert [e["table_name"] for e in entries] == [s.table for s in staging.MAIN_TABLES]
    for spec, entry in zip(staging.MAIN_TABLES, entries):
        assert entry["status"] == "Success" and entry["error_message"] is None
        assert entry["rows_extracted"] == src.table(spec.source).count()
        assert entry["start_time"] <= entry["end_time"]
        stamps = store.read(spec.table).select(staging.LOAD_DATE).distinct().collect()
        assert [r[0] for r in stamps] == [at]
    territory = store.read("stg_SalesTerritory")
    assert "territory_group" in territory.columns and "group_name" not in territory.columns
    assert store.read(RUN_LOG).count() == 6


def test_failed_table_keeps_contents_and_others_load(spark):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-isolation")
    staging.load_staging(src, store, staging.MAIN_TABLES, dt.datetime(2025, 1, 1))
    before = store.read("stg_EmailAddress").count()

    def reader(name):
        if name == "email_address":
            return spark.read.parquet(f"{folder}/no_such_table.parquet")
        return src.table(name)

    entries = staging.load_staging(src, store, staging.MAIN_TABLES, dt.datetime(2025, 1, 2), reader=reader)
    status = {e["table_name"]: (e["status"], e["rows_extracted"]) for e in entries}
    assert status["stg_EmailAddress"] == ("Failed", 0)
    assert all(s == "Success" for t, (s, _) in status.items() if t != "stg_EmailAddress")
    assert store.read("stg_EmailAddress").count() == before
    failed = [e for e in entries if e["status"] == "Failed"][0]
    assert failed["error_message"]


def test_read_csv_binds_by_header_and_cleans(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up CSV lines: reordered columns, an upper-case GUID header, doubled quotes and a line break.
    path.write_text('account_number,ROWGUID,customer_id\n'
                    '"AC ""7""",{0123ABCD-4567-89AB-CDEF-0123456789AB}, (12) \n'
                    '"two\nlines",nope, 42\n', encoding="utf-8")
    rows = clean_cells(read_csv(spark, str(path))).collect()
    assert [r.asDict() for r in rows] == [
        {"account_number": 'AC "7', "ROWGUID": "0123abcd-4567-89ab-cdef-0123456789ab", "customer_id": "12"},
        {"account_number": "two\nlines", "ROWGUID": None, "customer_id": "42"},
    ]


def test_short_row_and_missing_file_are_logged_failures(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("a,b\n1,2\n3\n", encoding="utf-8")
    store = fresh_store(spark, "test-csv-fail")
    short = audited_load(store, TableLoad("t", lambda: read_csv(spark, str(path))))
    missing = audited_load(store, TableLoad("u", lambda: read_csv(spark, str(tmp_path / "missing.csv"))))
    assert (short["status"], short["rows_extracted"]) == ("Failed", 0)
    assert (missing["status"], missing["rows_extracted"]) == ("Failed", 0)


def test_csv_export_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame([(1, " lead", 'q"uote', "a,b", "x\ny", None, dt.datetime(2024, 1, 2, 3, 4, 5, 6000))],
                               "id bigint, s1 string, s2 string, s3 string, s4 string, s5 string, t timestamp_ntz")
    export_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in back] == [("1", " lead", 'q"uote', "a,b", "x\ny", None, "2024-01-02 03:04:05.006")]


def test_schema_conform_refuses_a_load_with_a_bad_value_and_types_good_rows(spark, folder):
    good = [("1", "10", None, "3", "0123ABCD456789ABCDEF0123456789AB", "AC1", "2024-01-02"),
            (" (2) ", None, "+5", None, None, "AC2", "2024-01-02 10:11:12.5")]
    cols = "customer_id string, person_id string, store_id string, territory_id string, rowguid string, " \
           "account_number string, modified_date string"
    spark.createDataFrame(good, cols).write.parquet(f"{folder}/customer_feed.parquet")
    rows = sorted(jobs.schema_conform(spark, folder).collect())
    assert rows[0].customer_id == 1 and rows[0].rowguid == "0123abcd-4567-89ab-cdef-0123456789ab"
    assert rows[1].store_id == 5 and rows[1].modified_date == dt.datetime(2024, 1, 2, 10, 11, 12, 500000)
    bad_folder = f"{folder}/bad"
    spark.createDataFrame(good + [("3", None, None, None, None, "AC3", "2024/01/02")], cols).write.parquet(
        f"{bad_folder}/customer_feed.parquet")
    spark.conf.set(STORE_CONF, f"{folder}/store")
    try:
        assert sorted(jobs.schema_conform(spark, bad_folder).collect()) == rows
    finally:
        spark.conf.unset(STORE_CONF)
    store = TableStore(spark, f"{folder}/store")
    log = store.read(RUN_LOG).orderBy("start_time").collect()
    assert [(r.status, r.rows_extracted) for r in log] == [("Failed", 0), ("Success", 2)]
    assert "does not convert" in log[0].error_message and len(store.live_versions("stg_Customer")) == 1


def test_extra_tables_are_staged_whole(spark, folder):
    spark.conf.set(STORE_CONF, f"{folder}/store")
    try:
        log = {r.table_name: r.rows_extracted for r in jobs.load_staging_extra(spark, data_dir("sf0.001")).collect()}
    finally:
        spark.conf.unset(STORE_CONF)
    src, store = source(spark, data_dir("sf0.001")), TableStore(spark, f"{folder}/store")
    for table, given in (("stg_Product", src.product), ("stg_ProductCategory", src.category)):
        kept = store.read(table)
        assert rows_of(kept.drop("etl_load_date")) == rows_of(given) and log[table] == given.count()
        assert kept.select("etl_load_date").distinct().count() == 1


def test_csv_quarantine_reasons(spark, folder):
    rows = [("1", "x", None, None, None, "A", None), (None, None, None, None, None, "B", None),
            ("z", None, None, None, None, "C", None), ("4", None, None, None, None, "D", "2023-13-45"),
            ("5", None, None, "7", None, "E", "2023-01-15 10:30:00")]
    cols = "customer_id string, person_id string, store_id string, territory_id string, rowguid string, " \
           "account_number string, modified_date string"
    spark.createDataFrame(rows, cols).write.parquet(f"{folder}/customer_feed.parquet")
    got = {r.account_number: r.reject_reason for r in jobs.csv_quarantine(spark, folder).collect()}
    assert got == {"A": "bad person_id", "B": "customer_id is NULL", "C": "bad customer_id",
                   "D": "bad modified_date", "E": None}


def test_run_log_counts_rows_written(spark):
    folder = data_dir("sf0.001")
    row = jobs.run_log(spark, folder).first()
    assert row.rows_extracted == source(spark, folder).header.count() and row.status == "Success"


def test_raw_stage_text_dates(spark):
    rows = jobs.raw_stage(spark, data_dir("sf0.001")).select(F.length("modified_date")).distinct().collect()
    assert [r[0] for r in rows] == [23]
