"""Marketing jobs: the customer-wide join, both marketing variants and their reject logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import fresh_store, source
from starload.operators.quality import reason_column, reject_report as summarise_rejects, to_reject_log
from starload.plans.sales import marketing as plan
from starload.session import run_clock

MARKETING_TABLE = "trn_MarketingCustomer"
REJECT_LOG = "etl_error_log"

# Reference SQL (DuckDB, the source tables as views) for the deterministic jobs.
CUSTOMER_WIDE_SQL = """
WITH c AS (SELECT DISTINCT * FROM sales_customer),
     p AS (SELECT DISTINCT * FROM person),
     e AS (SELECT DISTINCT * FROM email_address),
     t AS (SELECT DISTINCT * FROM sales_territory),
     s AS (SELECT DISTINCT * FROM sales_order_header)
SELECT c.customer_id, p.first_name, p.last_name, e.email_address, t.name AS territory_name,
       s.sales_order_id, s.order_date, s.total_due, c.person_id
FROM c
LEFT JOIN p ON p.business_entity_id = c.person_id
LEFT JOIN e ON e.business_entity_id = c.person_id
LEFT JOIN t ON t.territory_id = c.territory_id
LEFT JOIN s ON s.customer_id = c.customer_id
"""

MARKETING_CUSTOMER_SQL = f"""
WITH w AS ({CUSTOMER_WIDE_SQL})
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       email_address, territory_name, sales_order_id, order_date, total_due
FROM w
WHERE customer_id IS NOT NULL AND person_id IS NOT NULL AND email_address IS NOT NULL
"""

_BLANK_SQL = (r"regexp_matches(coalesce({c}, ''), '^[\x{{9}}-\x{{D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}"
              r"\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]*$')")

STRICT_REASON_SQL = f"""
CASE WHEN customer_id IS NULL THEN 'CustomerID is NULL'
     WHEN person_id IS NULL THEN 'Store customer - No PersonID, no email possible'
     WHEN {_BLANK_SQL.format(c='email_address')} THEN 'PersonID exists but no EmailAddress record'
END"""

MARKETING_CUSTOMER_STRICT_SQL = f"""
WITH w AS ({CUSTOMER_WIDE_SQL})
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       email_address, territory_name, sales_order_id, order_date, total_due
FROM w
WHERE ({STRICT_REASON_SQL}) IS NULL
"""

MARKETING_RECONCILIATION_SQL = f"""
WITH w AS ({CUSTOMER_WIDE_SQL}),
     r AS (SELECT customer_id, ({STRICT_REASON_SQL}) AS reason FROM w)
SELECT customer_id, count(*) AS joined_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows
FROM r GROUP BY customer_id
"""

REJECT_REPORT_SQL = f"""
WITH w AS ({CUSTOMER_WIDE_SQL}),
     r AS (SELECT ({STRICT_REASON_SQL}) AS reason FROM w)
SELECT 'stg_Customer' AS source_table, reason AS error_reason, count(*) AS rejected_rows
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

RULE_ROUTING_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM sales_customer),
     e AS (SELECT DISTINCT * FROM email_address)
SELECT c.customer_id, e.email_address_id,
       CASE WHEN c.customer_id IS NULL THEN 'CustomerID is NULL'
            WHEN c.person_id IS NULL THEN 'Store customer - No PersonID, no email possible'
            WHEN {_BLANK_SQL.format(c='e.email_address')} THEN 'PersonID exists but no EmailAddress record'
       END AS reason
FROM c LEFT JOIN e ON e.business_entity_id = c.person_id
"""


def customer_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer x person x e-mail x territory x orders, one row per e-mail and order."""
    return plan.customer_wide(source(spark, source_dir))


def marketing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing rows for customers with an id, a person and a non-NULL e-mail."""
    return plan.marketing_customer(source(spark, source_dir))


def marketing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set-based reject log: store customers and customers without an e-mail."""
    return plan.marketing_rejects(source(spark, source_dir), run_clock())


def marketing_customer_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing rows under the strict rules (blank e-mails refused too)."""
    return plan.strict_valid(plan.classify_strict(source(spark, source_dir)))


def marketing_rejects_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reject per joined row failing the strict rules, with the first reason."""
    return plan.strict_rejects(plan.classify_strict(source(spark, source_dir)), run_clock())


def marketing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: joined rows = valid rows + rejected rows under the strict rules."""
    return plan.reconciliation(plan.classify_strict(source(spark, source_dir)))


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strict reject log summarised per source table and reason."""
    return summarise_rejects(marketing_rejects_strict(spark, source_dir))


def _customer_email_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    email = src.email.select(F.col("business_entity_id").alias("__e"), "email_address_id", "email_address")
    return (src.customer.select("customer_id", "person_id")
            .join(email, F.col("person_id") == F.col("__e"), "left"))


def rule_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer x e-mail rows with the first failing strict rule (NULL when valid)."""
    rows = _customer_email_rows(spark, source_dir)
    return rows.select("customer_id", "email_address_id", reason_column(plan.strict_rules()).alias("reason"))


def reject_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the reject log with the rejected customer x e-mail rows; returns the log."""
    rows = _customer_email_rows(spark, source_dir).withColumn("reason", reason_column(plan.strict_rules()))
    log = to_reject_log(rows.where(F.col("reason").isNotNull()), plan.SOURCE_TABLE, "customer_id",
                        "reason", run_clock())
    store = fresh_store(spark, "reject-log")
    store.replace(REJECT_LOG, log)
    return store.read(REJECT_LOG)


def marketing_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the marketing table and the reject log (set-based rules); returns the table."""
    src = source(spark, source_dir)
    at = run_clock()
    store = fresh_store(spark, "marketing")
    contacts = plan.customers_with_contacts(src).checkpoint(eager=True)  # both outputs come from one snapshot
    store.replace(MARKETING_TABLE, plan.marketing_customer(src, contacts))
    store.replace(REJECT_LOG, plan.snapshot_rejects(contacts, at))
    return store.read(MARKETING_TABLE)


def marketing_transform_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every joined row once; write valid rows and rejects; returns the reject log."""
    store = fresh_store(spark, "marketing-strict")
    classified = plan.classify_strict(source(spark, source_dir)).checkpoint(eager=True)
    store.replace(MARKETING_TABLE, plan.strict_valid(classified))
    store.replace(REJECT_LOG, plan.strict_rejects(classified, run_clock()))
    return store.read(REJECT_LOG)


# The reject logs without their generated columns (error_id, error_date), whose
# values are open: source table, record id and reason per rejected row.
MARKETING_REJECTS_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM sales_customer), e AS (SELECT DISTINCT * FROM email_address),
     r AS (SELECT c.customer_id,
                  CASE WHEN c.person_id IS NULL THEN 'Store customer - No PersonID, no email possible'
                       WHEN e.email_address IS NULL THEN 'PersonID exists but no EmailAddress record' END AS reason
           FROM c LEFT JOIN e ON e.business_entity_id = c.person_id
           WHERE c.customer_id IS NOT NULL)
SELECT 'stg_Customer' AS source_table, CAST(customer_id AS VARCHAR) AS record_id, reason AS error_reason
FROM r WHERE reason IS NOT NULL
"""

MARKETING_REJECTS_STRICT_ROWS_SQL = f"""
WITH w AS ({CUSTOMER_WIDE_SQL}),
     r AS (SELECT customer_id, ({STRICT_REASON_SQL}) AS reason FROM w)
SELECT 'stg_Customer' AS source_table, coalesce(CAST(customer_id AS VARCHAR), 'NULL') AS record_id,
       reason AS error_reason
FROM r WHERE reason IS NOT NULL
"""

REJECT_LOG_ROWS_SQL = f"""
WITH r AS ({RULE_ROUTING_SQL})
SELECT 'stg_Customer' AS source_table, coalesce(CAST(customer_id AS VARCHAR), 'NULL') AS record_id,
       reason AS error_reason
FROM r WHERE reason IS NOT NULL
"""
