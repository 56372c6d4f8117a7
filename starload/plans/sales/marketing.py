"""The marketing customer transform, set-based and row-by-row (strict) variants.

Both start from the customer-wide join: customer, person and e-mail rows on
the customer's person id, territory, and orders.  The set-based variant
keeps rows with an id, a person and a non-NULL e-mail and logs rejects per
customer and e-mail row; the strict variant also refuses blank e-mails and
logs one reject per joined row, so valid + rejected = joined rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import blank_to_null, full_name
from starload.operators.joins import left_join_fanout
from starload.operators.quality import Rule, reason_column, to_reject_log
from starload.plans.sales.source import SalesSource

SOURCE_TABLE = "stg_Customer"

# Reject reasons written to the reject log, in rule order.
REASON_NULL_CUSTOMER = "CustomerID is NULL"
REASON_STORE_CUSTOMER = "Store customer - No PersonID, no email possible"
REASON_NO_EMAIL = "PersonID exists but no EmailAddress record"

WIDE_COLUMNS = ["customer_id", "first_name", "last_name", "email_address", "territory_name",
                "sales_order_id", "order_date", "total_due", "person_id"]
MARKETING_COLUMNS = ["customer_id", "customer_name", "email_address", "territory_name",
                     "sales_order_id", "order_date", "total_due"]



def strict_rules() -> list[Rule]:
    """Row-by-row rules: NULL id, then no person, then a NULL or blank e-mail."""
    return [
        Rule(REASON_NULL_CUSTOMER, F.col("customer_id").isNull()),
        Rule(REASON_STORE_CUSTOMER, F.col("person_id").isNull()),
        Rule(REASON_NO_EMAIL, blank_to_null(F.col("email_address")).isNull()),
    ]


def set_based_rules() -> list[Rule]:
    """Set-based rules: no person, then a NULL e-mail (blank e-mails pass)."""
    return [
        Rule(REASON_STORE_CUSTOMER, F.col("person_id").isNull()),
        Rule(REASON_NO_EMAIL, F.col("email_address").isNull()),
    ]


def customers_with_contacts(src: SalesSource) -> DataFrame:
    """Customers with territory name, person names and e-mail rows (one row per e-mail).

    Person and e-mail rows are joined first, then the customers once, so
    that adaptive execution can split the many customers without a person.
    """
    person = src.person.select(F.col("business_entity_id").alias("__p"), "first_name", "last_name")
    email = src.email.select(F.col("business_entity_id").alias("__e"), "email_address_id", "email_address")
    contact = (person.join(email, F.col("__p") == F.col("__e"), "full_outer")
               .withColumn("__contact", F.coalesce("__p", "__e")).drop("__p", "__e"))
    return (src.customer.select("customer_id", "person_id", "territory_id")
            .join(src.territory_names, "territory_id", "left")
            .join(contact, F.col("person_id") == F.col("__contact"), "left").drop("__contact"))


def customer_wide(src: SalesSource, contacts: DataFrame | None = None) -> DataFrame:
    """One row per customer x matched e-mail x matched order (NULLs where nothing matches).

    ``contacts`` is the result of ``customers_with_contacts`` if the caller has it already.
    """
    orders = src.orders("sales_order_id", "customer_id", "order_date", "total_due")
    wide = left_join_fanout(customers_with_contacts(src) if contacts is None else contacts, orders, "customer_id",
                            ["sales_order_id", "order_date", "total_due"])
    return wide.select(*WIDE_COLUMNS)


def _marketing_rows(rows: DataFrame) -> DataFrame:
    return rows.select("customer_id", full_name("first_name", "last_name").alias("customer_name"),
                       "email_address", "territory_name", "sales_order_id", "order_date", "total_due")


def marketing_customer(src: SalesSource, contacts: DataFrame | None = None) -> DataFrame:
    """Set-based marketing rows: id, person and e-mail all present (blank e-mails pass)."""
    wide = customer_wide(src, contacts).where(
        F.col("customer_id").isNotNull() & F.col("person_id").isNotNull() & F.col("email_address").isNotNull())
    return _marketing_rows(wide)


def marketing_rejects(src: SalesSource, at: _dt.datetime) -> DataFrame:
    """Set-based rejects: one per customer (non-NULL id) and e-mail row, orders ignored."""
    email = src.email.select(F.col("business_entity_id").alias("__e"), "email_address")
    rows = (src.customer.select("customer_id", "person_id").where(F.col("customer_id").isNotNull())
            .join(email, F.col("person_id") == F.col("__e"), "left"))
    return _set_based_rejects(rows, at)


def snapshot_rejects(contacts: DataFrame, at: _dt.datetime) -> DataFrame:
    """``marketing_rejects`` of customers that are already joined to their e-mail rows."""
    return _set_based_rejects(contacts.where(F.col("customer_id").isNotNull()), at)


def _set_based_rejects(rows: DataFrame, at: _dt.datetime) -> DataFrame:
    rejected = rows.withColumn("reason", reason_column(set_based_rules())).where(F.col("reason").isNotNull())
    return to_reject_log(rejected, SOURCE_TABLE, "customer_id", "reason", at)


def classify_strict(src: SalesSource) -> DataFrame:
    """customer_wide rows with ``reason``, the first strict rule they fail (NULL if valid)."""
    return customer_wide(src).withColumn("reason", reason_column(strict_rules()))


def strict_valid(classified: DataFrame) -> DataFrame:
    return _marketing_rows(classified.where(F.col("reason").isNull()))


def strict_rejects(classified: DataFrame, at: _dt.datetime) -> DataFrame:
    return to_reject_log(classified.where(F.col("reason").isNotNull()), SOURCE_TABLE, "customer_id", "reason", at)


def reconciliation(classified: DataFrame) -> DataFrame:
    """Per customer id (NULL ids as one group): joined, valid and rejected row counts."""
    return classified.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
