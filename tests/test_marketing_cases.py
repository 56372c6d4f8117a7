"""The two marketing variants on hand-built customers covering every rule."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from starload.jobs import marketing


def write_tables(spark, folder):
    # Made-up customers, persons and e-mail addresses for this test.
    customers = [(1, 101), (2, 102), (3, None), (4, 104), (5, 105), (6, 106), (7, 107), (8, 108), (None, 109)]
    spark.createDataFrame([(c, p, None, 1, "g", "AC", dt.datetime(2024, 1, 1)) for c, p in customers],
                          "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, "
                          "rowguid string, account_number string, modified_date timestamp_ntz"
                          ).write.parquet(f"{folder}/sales_customer.parquet")
    persons = [101, 102, 104, 105, 106, 107, 109]
    spark.createDataFrame([(p, f"F{p}", f"L{p}") for p in persons],
                          "business_entity_id bigint, first_name string, last_name string"
                          ).write.parquet(f"{folder}/person.parquet")
    emails = [(101, 1, "a@example.com"), (102, 2, "b@example.com"), (105, 5, "  "), (106, 6, "c@example.com"),
              (106, 7, "d@example.com"), (107, 8, "e@example.com"), (107, 9, None), (108, 10, "f@example.com"),
              (109, 11, "g@example.com")]
    spark.createDataFrame(emails, "business_entity_id bigint, email_address_id bigint, email_address string"
                          ).write.parquet(f"{folder}/email_address.parquet")
    spark.createDataFrame([(1, "North")], "territory_id bigint, name string").write.parquet(
        f"{folder}/sales_territory.parquet")
    orders = {1: 2, 3: 3, 4: 2, 5: 1, 6: 2, 7: 2, 8: 1}
    rows, oid = [], 1000
    for customer, n in orders.items():
        for _ in range(n):
            oid += 1
            rows.append((oid, customer, dt.datetime(2024, 5, 1), Decimal("10.0000"), True))
    rows.append(rows[0])  # an identical repeated header row counts once
    spark.createDataFrame(rows, "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, "
                                "total_due decimal(19,4), online_order_flag boolean"
                          ).write.parquet(f"{folder}/sales_order_header.parquet")


@pytest.fixture()
def cases(spark, folder):
    write_tables(spark, folder)
    return folder


def per_customer(df, column="customer_id"):
    return Counter(r[column] for r in df.collect())


def per_record(df):
    return Counter(r.record_id for r in df.collect())


def test_set_based_variant(spark, cases):
    valid = per_customer(marketing.marketing_customer(spark, cases))
    assert valid == Counter({1: 2, 2: 1, 5: 1, 6: 4, 7: 2, 8: 1})
    rejects = marketing.marketing_rejects(spark, cases)
    assert per_record(rejects) == Counter({"3": 1, "4": 1, "7": 1})
    reasons = {r.record_id: r.error_reason for r in rejects.collect()}
    assert reasons["3"] == "Store customer - No PersonID, no email possible"
    assert reasons["4"] == "PersonID exists but no EmailAddress record"


def test_strict_variant(spark, cases):
    valid = per_customer(marketing.marketing_customer_strict(spark, cases))
    assert valid == Counter({1: 2, 2: 1, 6: 4, 7: 2, 8: 1})
    rejects = marketing.marketing_rejects_strict(spark, cases)
    assert per_record(rejects) == Counter({"3": 3, "4": 2, "5": 1, "7": 2, "NULL": 1})
    rows = rejects.collect()
    assert len({r.error_id for r in rows}) == len(rows) and min(r.error_id for r in rows) > 0
    assert len({r.error_date for r in rows}) == 1


def test_strict_law_valid_plus_rejected_is_joined(spark, cases):
    for row in marketing.marketing_reconciliation(spark, cases).collect():
        assert row.joined_rows == row.valid_rows + row.rejected_rows >= 1


def test_names_and_orderless_customers(spark, cases):
    rows = marketing.marketing_customer(spark, cases).collect()
    no_person = [r for r in rows if r.customer_id == 8]
    assert [r.customer_name for r in no_person] == [" "]
    no_orders = [r for r in rows if r.customer_id == 2]
    assert no_orders[0].sales_order_id is None and no_orders[0].customer_name == "F102 L102"


def test_transforms_replace_both_outputs(spark, cases):
    first = sorted(map(tuple, marketing.marketing_transform(spark, cases).collect()), key=repr)
    second = sorted(map(tuple, marketing.marketing_transform(spark, cases).collect()), key=repr)
    assert first == second
    log = marketing.marketing_transform_strict(spark, cases)
    assert log.count() == 9
