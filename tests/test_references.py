"""References between tables and similar names, against plain versions over all pairs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starload.jobs import profiling
from starload.operators.similar_names import similar_name_groups
from tests.conftest import data_dir, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_equal_a_comparison_of_all_columns(spark, duck_views, scale):
    con, values, keys = duck_views(data_dir(scale)), {}, set()
    for table in profiling.REFERENCE_TABLES:
        rows = con.sql(f"SELECT DISTINCT * FROM {table}")
        for name, kind in zip(rows.columns, rows.types, strict=True):
            if str(kind) == "BIGINT":
                column = [r[0] for r in con.sql(f"SELECT {name} FROM (SELECT DISTINCT * FROM {table})").fetchall()]
                values[table, name] = set(column) - {None}
                if column and None not in column and len(set(column)) == len(column):
                    keys.add((table, name))
    expected = [(*c, *k, len(values[c]), len(values[c] & values[k]), len(values[k])) for c in values for k in keys if c != k and values[c] & values[k]]
    assert rows_of(profiling.column_references(spark, data_dir(scale))) == sorted(expected, key=repr)


def one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:] and len(b) - len(a) < 2


def plain_groups(rows: list[tuple]) -> list[tuple]:
    forms = {i: re.sub(r"[\W_]", "", (name or "").lower()) for i, name in rows}
    group = {i: i for i in forms if forms[i]}
    for a in group:
        for b in group:
            if a < b and group[a] != group[b] and one_edit(forms[a], forms[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    sizes, names = Counter(group.values()), dict(rows)
    return sorted(((i, names[i], g, sizes[g]) for i, g in group.items() if sizes[g] > 1), key=repr)


def test_similar_names_form_groups(spark):
    names = ["Bike Shop", "bike-shop!", "Bike Shops", "Bikes Shops", "Hike Shop", "Ebik Shop", "ab", "ba", "a", "", "?!", None, "\u00c9t\u00e9 7", "ete7", "\u00e9t\u00e97", "x1", "x2", "x3"]
    rows = list(enumerate(names))
    found = similar_name_groups(spark.createDataFrame(rows, "id bigint, name string"), "id", "name")
    assert rows_of(found) == plain_groups(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_stores(spark, duck_views, scale):
    con = duck_views(data_dir(scale))
    accounts = dict(con.sql("SELECT store_id, count(*) FROM sales_customer WHERE store_id IS NOT NULL GROUP BY ALL").fetchall())
    expected = [(i, g, n, name, accounts.get(i, 0)) for i, name, g, n in plain_groups(con.sql("SELECT business_entity_id, name FROM store").fetchall())]
    assert expected and rows_of(profiling.duplicate_stores(spark, data_dir(scale))) == sorted(expected, key=repr)
