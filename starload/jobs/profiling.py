"""Profiling jobs over the staged customer data and the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import (
    ISO_DATE_PREFIX, blank_to_null, channel_label, date_shape, format_timestamp, strip_whitespace,
)
from starload.jobs import sql
from starload.jobs.common import fresh_store, source
from starload.operators import candidate_keys as keys
from starload.operators import profile, profile_history, references
from starload.operators.joins import bounded_broadcast
from starload.operators.patterns import text_patterns
from starload.operators.similar_names import similar_name_groups
from starload.plans.sales import warehouse
from starload.plans.sales.source import SMALL_LOOKUP_ROWS
from starload.sources.csv import clean_cells

# Heavy-hitter threshold for the order-line product profile: values on at
# least 1% of all lines are reported.
FREQUENT_SHARE = 0.01

_ISO_SQL = "regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"

NULL_COUNT_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {sql.blank_null(sql.clean(c))} IS NULL) AS BIGINT) AS null_{c}"
    for c in sql.FEED_COLUMNS) + " FROM customer_feed"

VALUE_FREQUENCY_SQL = "SELECT modified_date, count(*) AS occurrences FROM customer_feed GROUP BY modified_date"

NON_ISO_FILTER_SQL = f"SELECT * FROM customer_feed WHERE NOT {_ISO_SQL.format(c='modified_date')}"

NON_ISO_COUNT_SQL = (f"SELECT CAST(count(*) FILTER (WHERE modified_date IS NOT NULL AND NOT "
                     f"{_ISO_SQL.format(c='modified_date')}) AS BIGINT) AS non_iso_dates FROM customer_feed")

DISTINCT_FORMATTED_SQL = ("SELECT count(DISTINCT strftime(modified_date, '%Y-%m-%d %H:%M:%S')) "
                          "AS distinct_date_formats FROM sales_customer")

DATE_SHAPE_PROFILE_SQL = (r"SELECT regexp_replace(regexp_replace(modified_date, '\p{Nd}', '9', 'g'), "
                          r"'\p{L}', 'A', 'g') AS shape, count(*) AS occurrences FROM customer_feed GROUP BY 1")

TERRITORY_DISTRIBUTION_SQL = """
SELECT t.name AS territory_name, count(c.customer_id) AS customer_count
FROM sales_customer c LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
GROUP BY t.name
"""

ORDER_BY_COUNT_SQL = f"""
WITH d AS ({TERRITORY_DISTRIBUTION_SQL})
SELECT row_number() OVER (ORDER BY customer_count DESC, territory_name ASC NULLS LAST) AS position,
       territory_name, customer_count
FROM d
"""

DISTINCT_MEMBERS_SQL = f"SELECT DISTINCT {sql.channel('online_order_flag')} AS channel_name FROM sales_order_header"

STAGING_PROFILE_SQL = f"""
SELECT 'null_customer_id' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS result FROM sales_customer
UNION ALL SELECT 'non_iso_dates', count(*) FILTER (WHERE modified_date IS NOT NULL AND NOT
    {_ISO_SQL.format(c='modified_date')}) FROM customer_feed
UNION ALL SELECT 'no_territory_customers', count(c.customer_id) FROM sales_customer c
    LEFT JOIN sales_territory t ON t.territory_id = c.territory_id WHERE t.territory_id IS NULL
UNION ALL SELECT 'store_customers', count(*) FROM sales_customer WHERE person_id IS NULL
UNION ALL SELECT 'missing_email_record', count(*) FROM sales_customer c WHERE person_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM email_address e WHERE e.business_entity_id = c.person_id)
UNION ALL SELECT 'null_email_value', count(*) FROM email_address WHERE email_address IS NULL
"""

ORDER_INTEGRITY_REPORT_SQL = """
SELECT 'lines_without_order' AS check_name, count(DISTINCT d.sales_order_detail_id) AS violations
  FROM sales_order_detail d WHERE NOT EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = d.sales_order_id)
UNION ALL SELECT 'orders_without_lines', count(DISTINCT h.sales_order_id)
  FROM sales_order_header h WHERE NOT EXISTS (SELECT 1 FROM sales_order_detail d WHERE d.sales_order_id = h.sales_order_id)
UNION ALL SELECT 'orders_unknown_customer', count(DISTINCT h.sales_order_id)
  FROM sales_order_header h WHERE NOT EXISTS (SELECT 1 FROM sales_customer c WHERE c.customer_id = h.customer_id)
UNION ALL SELECT 'lines_unknown_product', count(DISTINCT d.sales_order_detail_id)
  FROM sales_order_detail d WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id)
UNION ALL SELECT 'repeated_line_rows', (SELECT count(*) FROM sales_order_detail)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_detail))
UNION ALL SELECT 'repeated_order_rows', (SELECT count(*) FROM sales_order_header)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_header))
"""

FACT_COUNT_BY_DIMENSION_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM sales_order_header), d AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT {sql.channel('h.online_order_flag')} AS channel_name, c.name AS brand_name, count(*) AS line_count
FROM d JOIN h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
GROUP BY 1, 2
"""


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return source(spark, source_dir).feed


def null_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of the cleaned customer feed, one row."""
    return profile.null_counts(clean_cells(_feed(spark, source_dir), guid_column=None))


def value_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each raw modification-date text in the feed."""
    return profile.frequencies(_feed(spark, source_dir), "modified_date")


def non_iso_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose raw date does not start with a yyyy-mm-dd shape."""
    return profile.pattern_violations(_feed(spark, source_dir), "modified_date", ISO_DATE_PREFIX)


def non_iso_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many feed rows have a raw date without the yyyy-mm-dd prefix."""
    return profile.violation_count(_feed(spark, source_dir), "modified_date", ISO_DATE_PREFIX, "non_iso_dates")


def distinct_formatted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer modification times rendered to the second."""
    c = source(spark, source_dir).customer
    return profile.distinct_count(c, format_timestamp("modified_date"), "distinct_date_formats")


def date_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw feed dates follow each textual shape (digits as 9, letters as A)."""
    return profile.frequencies(_feed(spark, source_dir), date_shape("modified_date"), "shape")


def territory_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per territory name; unmatched customers under a NULL name."""
    src = source(spark, source_dir)
    return profile.distribution(src.customer, src.territory, "territory_id", "name", "customer_id",
                                "territory_name", "customer_count")


def order_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory counts ranked largest first, ties by name, the NULL name last."""
    counts = territory_distribution(spark, source_dir)
    ranked = profile.ranked(counts, [F.col("customer_count").desc(), F.col("territory_name").asc_nulls_last()])
    return ranked.select("position", "territory_name", "customer_count")


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel labels that occur among orders."""
    return warehouse.channel_names(source(spark, source_dir))


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six staging data-quality counts, computed in one job."""
    src = source(spark, source_dir)
    c = src.customer
    no_territory = (c.select("territory_id", "customer_id")
                    .join(src.territory.select("territory_id"), "territory_id", "left_anti"))
    missing_email = c.where(F.col("person_id").isNotNull()).join(
        src.email.select(F.col("business_entity_id").alias("person_id")), "person_id", "left_anti")
    checks = [
        ("null_customer_id", c.agg(F.count_if(F.col("customer_id").isNull()))),
        ("non_iso_dates", profile.violation_count(src.feed, "modified_date", ISO_DATE_PREFIX, "n")),
        ("no_territory_customers", no_territory.agg(F.count("customer_id"))),
        ("store_customers", c.agg(F.count_if(F.col("person_id").isNull()))),
        ("missing_email_record", missing_email.agg(F.count(F.lit(1)))),
        ("null_email_value", src.email.agg(F.count_if(F.col("email_address").isNull()))),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("bigint").alias("result"))
             for name, df in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _repeated_rows(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows, from a single grouping of whole rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)))


def order_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential and duplicate defects of the order tables, one row per check."""
    src = source(spark, source_dir)
    header, detail = src.header, src.detail
    header_ids = header.select("sales_order_id")
    checks = [
        ("lines_without_order", detail.join(header_ids, "sales_order_id", "left_anti")
         .agg(F.count_distinct("sales_order_detail_id"))),
        ("orders_without_lines", header_ids.join(detail.select("sales_order_id"), "sales_order_id", "left_anti")
         .agg(F.count_distinct("sales_order_id"))),
        ("orders_unknown_customer", header.select("sales_order_id", "customer_id")
         .join(src.customer.select("customer_id"), "customer_id", "left_anti")
         .agg(F.count_distinct("sales_order_id"))),
        ("lines_unknown_product", detail.select("sales_order_detail_id", "product_id")
         .join(src.product.select("product_id"), "product_id", "left_anti")
         .agg(F.count_distinct("sales_order_detail_id"))),
        ("repeated_line_rows", _repeated_rows(detail)),
        ("repeated_order_rows", _repeated_rows(header)),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("bigint").alias("violations"))
             for name, df in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every order-line column, in one pass."""
    return profile.column_cardinality(source(spark, source_dir).detail)


def frequent_values_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines, with their share, to expose skew before joins."""
    return profile.frequent_values(source(spark, source_dir).detail, "product_id", FREQUENT_SHARE)


def fact_count_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per channel label and brand (category) name; unresolved brands as NULL."""
    src = source(spark, source_dir)
    lines = warehouse.order_lines(src)
    names = warehouse.product_hierarchy(src).select("product_id", F.col("category_name").alias("brand_name"))
    with_names = lines.join(bounded_broadcast(names, SMALL_LOOKUP_ROWS), "product_id", "left")
    return (with_names.groupBy(channel_label("online_order_flag").alias("channel_name"), "brand_name")
            .agg(F.count(F.lit(1)).alias("line_count")))


# Lines changed this many days or more after their order are late: the
# insert-only fact keeps the values it loaded first and never sees the change.
LATE_AFTER_DAYS = 30

LATE_LINE_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT sales_order_id, order_date FROM sales_order_header),
     d AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT strftime(h.order_date, '%Y-%m') AS order_month, count(*) AS order_lines,
       count(*) FILTER (WHERE d.modified_date >= h.order_date + INTERVAL {LATE_AFTER_DAYS} DAY) AS late_lines
FROM d JOIN h ON h.sales_order_id = d.sales_order_id
GROUP BY 1
"""


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: distinct order lines and those changed 30 days or more after the order."""
    lines = warehouse.order_lines_with_modified(source(spark, source_dir))
    late = F.col("line_modified") >= F.col("order_date") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return (lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_lines"), F.count_if(late).alias("late_lines")))


EMAIL_QUALITY_PROFILE_SQL = f"""
SELECT 'null_value' AS check_name, count(*) FILTER (WHERE email_address IS NULL) AS result FROM email_address
UNION ALL SELECT 'blank_value', count(*) FILTER (WHERE email_address IS NOT NULL
    AND regexp_full_match(email_address, '{sql.WS}*')) FROM email_address
UNION ALL SELECT 'padded_value', count(*) FILTER (WHERE NOT regexp_full_match(email_address, '{sql.WS}*')
    AND {sql.strip_ws('email_address')} <> email_address) FROM email_address
UNION ALL SELECT 'upper_case_value', count(*) FILTER (WHERE lower(email_address) <> email_address) FROM email_address
UNION ALL SELECT 'no_at_sign', count(*) FILTER (WHERE NOT regexp_full_match(email_address, '{sql.WS}*')
    AND strpos(email_address, '@') = 0) FROM email_address
UNION ALL SELECT 'persons_with_several', count(*) FROM (SELECT business_entity_id FROM email_address
    GROUP BY business_entity_id HAVING count(*) > 1)
"""

CSV_REPEATED_LINES_SQL = """
SELECT count(*) AS lines, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS distinct_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS repeated_lines
FROM customer_feed
"""


def email_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail value defects in one job: NULL, blank, padded, upper case, no '@', persons with several rows."""
    email = source(spark, source_dir).email
    value = F.col("email_address")
    blank = blank_to_null(value).isNull() & value.isNotNull()
    present = blank_to_null(value).isNotNull()
    checks = email.agg(
        F.count_if(value.isNull()).alias("null_value"),
        F.count_if(blank).alias("blank_value"),
        F.count_if(present & (strip_whitespace(value) != value)).alias("padded_value"),
        F.count_if(F.lower(value) != value).alias("upper_case_value"),
        F.count_if(present & ~value.contains("@")).alias("no_at_sign"))
    several = (email.groupBy("business_entity_id").agg(F.count(F.lit(1)).alias("__n"))
               .where(F.col("__n") > 1).agg(F.count(F.lit(1)).alias("persons_with_several")))
    names = ["null_value", "blank_value", "padded_value", "upper_case_value", "no_at_sign"]
    out = checks.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("result"))
                                           for n in names])))
    return out.unionByName(several.select(F.lit("persons_with_several").alias("check_name"),
                                          F.col("persons_with_several").alias("result")))


def csv_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines, distinct lines and lines that repeat an earlier line exactly (a file appended twice)."""
    feed = source(spark, source_dir).feed
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("lines"),
                      F.count(F.lit(1)).alias("distinct_lines"),
                      F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("repeated_lines"))


# Every table whose id columns may refer to another one.
REFERENCE_TABLES = ("sales_customer", "customer_prev", "person", "email_address", "sales_territory", "store", "sales_order_header",
                    "sales_order_detail", "product", "product_subcategory", "product_category", "customer_dim_prior", "brand_dim_prior",
                    "channel_dim_prior", "sales_fact_prior")


def column_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the values of every id column occur in every key column of any table."""
    src = source(spark, source_dir)
    return references.column_references({name: src.table(name) for name in REFERENCE_TABLES})


def duplicate_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores entered more than once under names a character apart at most, with the customer accounts of each."""
    src = source(spark, source_dir)
    groups = similar_name_groups(src.table("store").select("business_entity_id", "name"), "business_entity_id", "name")
    accounts = src.customer.groupBy(F.col("store_id").alias("business_entity_id")).agg(F.count("*").alias("customer_count"))
    return (groups.join(accounts, "business_entity_id", "left")
            .select("business_entity_id", "group_id", "group_size", "name", F.coalesce("customer_count", F.lit(0)).alias("customer_count")))


# Tables that are merged from repeated deliveries, so that their key matters.
KEYED_TABLES = ("customer_feed", "sales_customer", "email_address", "sales_order_detail", "sales_fact_prior")


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest column sets that identify a row of each merged table, to choose the key of the merge by."""
    src = source(spark, source_dir)
    found = [(table, ",".join(key), len(key)) for table in KEYED_TABLES for key in keys.candidate_keys(src.table(table))]
    return spark.createDataFrame(found, "table_name string, column_names string, column_count int")


COLUMN_PATTERNS_SQL = r"""
WITH cells AS (FROM customer_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
     counted AS (SELECT column_name, cell, count(*) AS lines FROM cells GROUP BY ALL),
     shaped AS (SELECT *, regexp_replace(cell, '[\p{L}\p{Nd}]', 'X', 'g') AS build,
                regexp_replace(regexp_replace(cell, '\p{Nd}', '9', 'g'), '\p{L}', 'A', 'g') AS shape FROM counted),
     places AS (SELECT column_name, build, shape, unnest(range(1, length(shape) + 1)) AS place FROM shaped),
     merged AS (SELECT column_name, build, place, min(shape[place]) AS low, max(shape[place]) AS high FROM places GROUP BY ALL),
     patterns AS (SELECT column_name, build, string_agg(CASE WHEN low = high THEN low ELSE 'X' END, '' ORDER BY place) AS pattern
                  FROM merged GROUP BY ALL)
SELECT s.column_name, CASE WHEN s.build IS NOT NULL THEN coalesce(any_value(p.pattern), '') END AS pattern,
       CAST(sum(s.lines) AS BIGINT) AS line_count, count(s.cell) AS distinct_values
FROM shaped s LEFT JOIN patterns p ON p.column_name = s.column_name AND p.build = s.build
GROUP BY s.column_name, s.build
"""


def column_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The formats behind each column of the raw customer feed, with the lines and distinct values of each."""
    return text_patterns(_feed(spark, source_dir))


ORDER_LINE_PROFILES = "profile_SalesOrderDetail"


def column_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles of the order lines by month of change: each month alone and together with all earlier ones.

    The months are profiled in one pass over the lines and stored; everything
    over several months comes from the stored profiles.
    """
    store = fresh_store(spark, "profiles")
    month = F.trunc("modified_date", "month")
    profile_history.add_profiles(store, ORDER_LINE_PROFILES, source(spark, source_dir).detail, month)
    return profile_history.profile_history(store, ORDER_LINE_PROFILES).withColumnRenamed("load", "load_month")
