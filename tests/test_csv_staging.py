"""Schema conformance and staging several CSV files with one run log."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.convert import to_timestamp_ntz
from starload.jobs.common import fresh_store, source
from starload.plans.sales import staging
from starload.sources.conform import conform
from starload.sources import csv
from starload.sources.csv import clean_cells, export_csv, read_csv
from tests.conftest import data_dir

SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("d", T.DecimalType(19, 4)),
    T.StructField("b", T.BooleanType()), T.StructField("day", T.DateType()),
    T.StructField("s", T.StringType()), T.StructField("absent", T.LongType()),
])


def test_conform_types_by_name(spark):
    df = spark.createDataFrame([("s1", "-12", "3.5", "TRUE", "2024-02-29")], "s string, i string, d string, b string, day string")
    row = conform(df, SCHEMA, {"s": 5}).first()
    assert tuple(row) == (-12, decimal.Decimal("3.5000"), True, dt.date(2024, 2, 29), "s1", None)


@pytest.mark.parametrize("column,value", [("i", "2147483648"), ("d", "1e5"), ("b", "yes"), ("day", "2023-02-29"),
                                          ("s", "too long")])
def test_conform_fails_on_a_bad_value(spark, column, value):
    df = spark.createDataFrame([(value,)], f"{column} string")
    with pytest.raises(Exception, match=f"in column {column}"):
        conform(df, SCHEMA, {"s": 5}).collect()


def test_conform_refuses_an_unknown_column(spark):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("1",)], "nope string"), SCHEMA)


def test_six_csv_files_one_missing(spark, tmp_path):
    src = source(spark, data_dir("sf0.001"))
    files = {}
    for spec in staging.MAIN_TABLES:
        path = str(tmp_path / spec.source)
        if spec.table != "stg_Person":
            export_csv(src.table(spec.source), path)
        files[spec.table] = path
    store = fresh_store(spark, "test-csv-six")
    entries = staging.load_csv_tables(store, files, schemas={"stg_Customer": staging.CUSTOMER_SCHEMA},
                                      renames={"stg_SalesTerritory": {"group_name": "territory_group"}})
    status = {e["table_name"]: e["status"] for e in entries}
    assert status.pop("stg_Person") == "Failed" and set(status.values()) == {"Success"}
    customers = store.read("stg_Customer")
    assert dict(customers.dtypes)["customer_id"] == "bigint"
    assert sorted(map(tuple, customers.collect()), key=repr) == sorted(map(tuple, src.customer.collect()), key=repr)
    assert "territory_group" in store.read("stg_SalesTerritory").columns
    counts = {e["table_name"]: e["rows_extracted"] for e in entries}
    assert counts["stg_SalesOrderDetail"] == src.detail.count()


def test_stage_raw_keeps_dates_as_text(spark):
    src = source(spark, data_dir("sf0.001"))
    raw = staging.raw_customer(src.customer)
    assert dict(raw.dtypes)["modified_date"] == "string"
    assert raw.count() == src.customer.count()


def test_exported_files_load_typed_and_a_bad_one_alone_fails(spark, folder):
    """Lines made up for the test: a quantity that is no number, a territory column named as exports name it."""
    with open(f"{folder}/sales_order_detail.csv", "w") as file:
        file.write("sales_order_id,order_qty\n1,2\n1,many\n")
    with open(f"{folder}/sales_territory.csv", "w") as file:
        file.write('Group,territory_id,name,sales_ytd\n(Europe),7," France ",12.5000\n,8,,\n')
    store = fresh_store(spark, "test-exports")
    log = staging.load_csv_exports(store, {name: f"{folder}/{name}.csv" for name in ("sales_territory", "sales_order_detail", "person")})
    assert {(e["table_name"], e["rows_extracted"], e["status"]) for e in log} == {
        ("stg_Person", 0, "Failed"), ("stg_SalesOrderDetail", 0, "Failed"), ("stg_SalesTerritory", 2, "Success")}
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in staging.column_report(store, [e["table_name"] for e in log]).collect()}
    assert len(report) == 13 + 11 + 10 and report["stg_SalesOrderDetail", "order_qty"] == ("int", 0, 0, None)
    assert report["stg_SalesTerritory", "territory_group"] == ("string", 2, 1, 6) and report["stg_SalesTerritory", "name"] == ("string", 2, 1, 6)
    assert report["stg_SalesTerritory", "sales_ytd"] == ("decimal(19,4)", 2, 1, None) and report["stg_Person", "title"] == ("string", 0, 0, 0)


def test_files_without_line_breaks_are_read_by_several_tasks(spark, folder):
    with open(f"{folder}/numbers.csv", "w") as file:
        file.write("n\n" + "".join(f"{n}\n" for n in range(40_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        assert read_csv(spark, f"{folder}/numbers.csv").rdd.getNumPartitions() == 1
        split = read_csv(spark, f"{folder}/numbers.csv", multi_line=False)
        assert split.rdd.getNumPartitions() > 1 and split.distinct().count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_timestamps_convert_only_from_exact_texts(spark):
    texts = {"2024-02-29": dt.datetime(2024, 2, 29), "2024-02-29 23:59:59.5": dt.datetime(2024, 2, 29, 23, 59, 59, 500000),
             "2023-02-29": None, "2024-01-01 24:00:00": None, "2024-01-01 10:00:60": None, "2024-01-01 10:00": None,
             "2024-01-01T10:00:00": None, "2024-01-01 10:00:00Z": None, " 2024-01-01": None, "2024-1-1": None, "2024-01-01 10:00:00.1234": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_timestamp_ntz(F.col("t")))
    assert dict(map(tuple, rows.collect())) == texts


def test_cells_are_not_cleaned_again_to_refuse_bad_values(spark):
    cells = spark.createDataFrame([("1", "2")], "i string, d string")
    assert "Filter" not in conform(clean_cells(cells), SCHEMA)._jdf.queryExecution().optimizedPlan().toString()


def test_large_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id", "concat('line\\n', id) AS text").coalesce(1)
    export_csv(rows, str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 4
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "rows")).collect())) == sorted((str(i), f"line\n{i}") for i in range(35))
