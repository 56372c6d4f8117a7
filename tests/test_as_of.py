"""As-of joins against a plain version, and the fact that uses them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starload.jobs.common import fresh_store, source
from starload.operators.as_of import as_of_join
from starload.plans.sales import as_of
from tests.conftest import data_dir, rows_of

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("or_earliest", [True, False])
@pytest.mark.parametrize("period", ["week", "year"])
def test_as_of_join_equals_a_plain_version(spark, or_earliest, period):
    rng = random.Random(5)
    versions = {(rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(hours=rng.randrange(9000))): n for n in range(80)}
    orders = [(n, rng.choice([1, 1, 2, 4, None]), START + dt.timedelta(hours=rng.randrange(-500, 9500))) for n in range(300)]
    orders += [(900 + n, key, at) for n, (key, at) in enumerate(versions)] + [(999, 1, None)]

    def held(key, at):
        own = sorted((start, n) for (k, start), n in versions.items() if k == key and k is not None)
        before = [n for start, n in own if at is not None and start <= at]
        return before[-1] if before else own[0][1] if own and or_earliest and at is not None else None

    left = spark.createDataFrame(orders, "version int, key bigint, at timestamp_ntz")
    right = spark.createDataFrame([(k, at, n) for (k, at), n in versions.items()], "key bigint, since timestamp_ntz, n int")
    found = as_of_join(left, right, "key", "at", "since", ["n"], or_earliest, period)
    assert found.columns == ["version", "key", "at", "n"]
    assert rows_of(found) == sorted(((*order, held(*order[1:])) for order in orders), key=repr)


def test_loading_again_changes_nothing(spark):
    src, store = source(spark, data_dir("sf0.001")), fresh_store(spark, "test-as-of")
    first = rows_of(as_of.load_fact_as_of(src, store))
    versions = store.read(as_of.CUSTOMER_VERSIONS).collect()
    assert rows_of(as_of.load_fact_as_of(src, store)) == first
    assert len(store.read(as_of.CUSTOMER_VERSIONS).collect()) == len(versions) == len({v.version_key for v in versions})
    starts = {v.version_key: (v.customer_id, v.version_start) for v in versions}
    lines = store.read(as_of.FACT_AS_OF).where("version_key is not null").collect()
    assert lines and all(starts[r.version_key] == (r.customer_id, r.version_start) for r in lines) and min(starts) > 0
