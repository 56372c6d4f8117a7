"""Keys, text patterns and lasting column profiles of whole tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from starload.jobs import profiling, staging
from starload.operators import candidate_keys as key_search
from starload.operators.candidate_keys import candidate_keys, smallest_hitting_sets
from starload.operators.patterns import text_patterns
from starload.operators.profile_history import add_profiles, profile_history
from starload.sources.store import TableStore
from tests.conftest import data_dir, rows_of, sql_rows


def plain_keys(columns: list[str], rows: list[tuple]) -> list[tuple[str, ...]]:
    """Every column set by size; one counts if it has as many values as there are different rows."""
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1) if rows else ():
        for chosen in itertools.combinations(range(len(columns)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                keys.append(chosen)
    return [tuple(columns[i] for i in key) for key in keys]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidate_keys_equal_a_search_of_all_sets(spark, duck_views, scale):
    con, expected = duck_views(data_dir(scale)), []
    for table in profiling.KEYED_TABLES:
        rows = con.sql(f"SELECT * FROM {table}")
        expected += [(table, ",".join(key), len(key)) for key in plain_keys(rows.columns, rows.fetchall())]
    assert expected and rows_of(profiling.candidate_keys(spark, data_dir(scale))) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", None)],
    [(1, "a", None), (1, "a", None)],
    [(1, "a", None), (1, "A", None), (1, "a ", None)],
    [(1, "a", None), (1, None, None), (None, "a", None)],
    [(1, "a", 1), (1, "b", 2), (2, "a", 2), (2, "b", 1)],
])
def test_candidate_keys_of_small_tables(spark, rows):
    table = spark.createDataFrame(rows, "`an id` bigint, `b.c` string, n bigint")
    assert [tuple(k) for k in candidate_keys(table)] == plain_keys(table.columns, rows)


def test_a_pass_finds_several_pairs_for_a_set_that_fails(spark):
    table = spark.createDataFrame([(n, n * (side if n < 50 else 1), n * (side if n >= 50 else 1)) for n in range(1, 100) for side in (1, 2)],
                                  "a bigint, b bigint, c bigint")
    found = key_search._differences(table, [frozenset({0}), frozenset({0, 1, 2})])
    assert found == {frozenset({0}): {frozenset({1}), frozenset({2})}}


def test_smallest_hitting_sets():
    groups = [frozenset({0, 1}), frozenset({1, 2}), frozenset({3})]
    assert smallest_hitting_sets(groups) == {frozenset({1, 3}), frozenset({0, 2, 3})}
    assert smallest_hitting_sets([frozenset()]) == set()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_patterns_match_sql(spark, duck_views, scale):
    assert rows_of(profiling.column_patterns(spark, data_dir(scale))) == sql_rows(duck_views(data_dir(scale)), profiling.COLUMN_PATTERNS_SQL)


def test_patterns_merge_values_of_one_build(spark):
    long = "x-" * 100
    values = ["a1-7", "bc-8", "bc-8", "a1_7", "", None, None, "\U00010400\n1", "é\n٣", long + "1", long + "b", "X9", "99"]
    found = text_patterns(spark.createDataFrame([(v,) for v in values], "v string"))
    assert rows_of(found) == sorted([
        ("v", "AX-9", 3, 2), ("v", "A9_9", 1, 1), ("v", "", 1, 1), ("v", None, 2, 0), ("v", "A\n9", 2, 2),
        ("v", "A-" * 100 + "X", 2, 2), ("v", "X9", 2, 2)], key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_history_is_close_to_exact_counts(spark, duck_views, scale):
    con, found = duck_views(data_dir(scale)), profiling.column_profile_history(spark, data_dir(scale)).collect()
    con.sql("CREATE OR REPLACE TEMP TABLE months AS SELECT DISTINCT CAST(date_trunc('month', modified_date) AS DATE) AS m FROM sales_order_detail")
    expected = {}
    for name in con.sql("SELECT * FROM sales_order_detail").columns:
        expected |= {(m, name): counts for m, *counts in con.sql(f"""
            SELECT m, count(*), count(*) - count({name}), count(DISTINCT {name}) FILTER (WHERE date_trunc('month', modified_date) = m), count(DISTINCT {name})
            FROM months JOIN sales_order_detail ON date_trunc('month', modified_date) <= m GROUP BY m""").fetchall()}
    assert len(found) == len(expected) and {(r.load_month, r.column_name) for r in found} == set(expected)
    for r in found:
        rows, nulls, alone, together = expected[r.load_month, r.column_name]
        assert (r.rows_so_far, r.nulls_so_far) == (rows, nulls)
        for estimate, exact in ((r.distinct_in_load, alone), (r.distinct_so_far, together)):
            assert estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_profiles_of_loads_that_arrive_one_by_one(spark, folder):
    store = TableStore(spark, folder)
    for day, values in ((2, ["a", "b", None]), (1, ["a"]), (3, ["c", ""]), (3, ["c", "", "b"])):
        add_profiles(store, "profiles", spark.createDataFrame([(v,) for v in values], "v string"), F.lit(dt.date(2024, 1, day)))
    assert [tuple(r)[2:] for r in profile_history(store, "profiles").orderBy("load").collect()] == [(1, 0, 1, 1), (4, 1, 2, 2), (7, 1, 3, 4)]


def test_offer_staging_logs_missing_tables(spark, folder):
    spark.createDataFrame([(7, "Bikes", "<a/>")], "business_entity_id bigint, name string, demographics string").write.parquet(f"{folder}/store.parquet")
    spark.createDataFrame([(1, "Price"), (2, "Review")], "sales_reason_id bigint, name string").write.parquet(f"{folder}/sales_reason.parquet")
    log = {r.table_name: (r.status, r.rows_extracted) for r in staging.load_staging_offers(spark, folder).collect()}
    assert log == {"stg_SalesReason": ("Success", 2), "stg_SpecialOffer": ("Failed", 0), "stg_SpecialOfferProduct": ("Failed", 0), "stg_Store": ("Success", 1)}
