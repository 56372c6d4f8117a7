"""The approximate profiles against exact counts: cardinalities within 5% (exact up to 100), heavy hitters."""

from __future__ import annotations

import pytest

from starload.jobs import profiling
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_cardinality_within_bounds(spark, duck_views, scale):
    folder = data_dir(scale)
    got = {r.column_name: r.approx_distinct for r in profiling.column_cardinality_profile(spark, folder).collect()}
    columns = duck_views(folder).sql("SELECT * FROM sales_order_detail LIMIT 0").columns
    assert sorted(got) == sorted(columns)
    exact = duck_views(folder).sql(
        "SELECT " + ", ".join(f"count(DISTINCT {c})" for c in columns) + " FROM sales_order_detail").fetchall()[0]
    for column, count in zip(columns, exact):
        if count <= 100:
            assert got[column] == count, column
        else:
            assert abs(got[column] - count) <= 0.05 * count, column


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frequent_values_report_heavy_products(spark, duck_views, scale):
    folder = data_dir(scale)
    got = {r.product_id: r.share for r in profiling.frequent_values_profile(spark, folder).collect()}
    shares = duck_views(folder).sql(
        "SELECT product_id, count(*) / (SELECT count(*) FROM sales_order_detail) FROM sales_order_detail "
        "GROUP BY product_id").fetchall()
    for product, share in shares:
        if share >= 0.01:
            assert product in got and abs(got[product] - share) <= 0.1 * share
        if share < 0.005:
            assert product not in got


def test_mixed_date_formats(spark):
    from starload.functions.text import ISO_DATE_PREFIX, date_shape
    from starload.operators.profile import frequencies, violation_count

    rows = [(1, "2023/01/15"), (2, "15-01-2023"), (3, "Jan 15 2023"), (4, "2023-01-15")]
    df = spark.createDataFrame(rows, "id bigint, d string")
    assert sorted(r.occurrences for r in frequencies(df, "d").collect()) == [1, 1, 1, 1]
    assert violation_count(df, "d", ISO_DATE_PREFIX, "n").first().n == 3
    more = df.union(spark.createDataFrame([(5, None), (6, "2023-13-45"), (7, "2023-01-15 10:30:00")], df.schema))
    assert violation_count(more, "d", ISO_DATE_PREFIX, "n").first().n == 3
    empty = more.union(spark.createDataFrame([(8, "")], df.schema))
    assert violation_count(empty, "d", ISO_DATE_PREFIX, "n").first().n == 4
    shapes = {r.shape: r.occurrences for r in frequencies(more, date_shape("d"), "shape").collect()}
    assert shapes == {"9999/99/99": 1, "99-99-9999": 1, "AAA 99 9999": 1, "9999-99-99": 2, None: 1,
                      "9999-99-99 99:99:99": 1}
