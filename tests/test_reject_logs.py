"""Reject logs: rows against SQL on their deterministic columns, generated ids and one run time."""

from __future__ import annotations

import pytest

from starload.jobs import marketing
from tests.conftest import data_dir

CASES = {
    "marketing_rejects": (marketing.marketing_rejects, marketing.MARKETING_REJECTS_ROWS_SQL),
    "marketing_rejects_strict": (marketing.marketing_rejects_strict, marketing.MARKETING_REJECTS_STRICT_ROWS_SQL),
    "marketing_transform_strict": (marketing.marketing_transform_strict,
                                   marketing.MARKETING_REJECTS_STRICT_ROWS_SQL),
    "reject_log": (marketing.reject_log, marketing.REJECT_LOG_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_reject_log_rows(spark, duck_views, scale, name):
    job, query = CASES[name]
    folder = data_dir(scale)
    rows = job(spark, folder).collect()
    got = sorted(((r.source_table, r.record_id, r.error_reason) for r in rows), key=repr)
    expected = sorted((tuple(r) for r in duck_views(folder).sql(query).fetchall()), key=repr)
    assert got == expected
    ids = [r.error_id for r in rows]
    assert len(ids) == len(set(ids)) and (not ids or min(ids) > 0)
    assert len({r.error_date for r in rows}) <= 1
