"""Column-level jobs: cleaning, GUIDs, labels, names, record ids, renames and stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.convert import ntz_literal
from starload.functions.text import (
    as_text, blank_to_null as blank_to_null_expr, channel_label as channel_label_expr,
    clean_text as clean_text_expr, format_timestamp as format_timestamp_expr,
    full_name as full_name_expr, normalize_guid, record_id as record_id_expr,
)
from starload.jobs import sql
from starload.jobs.common import source
from starload.sources.csv import clean_cells

# The scheduled time of the nightly staging run, stamped on every staged row.
SCHEDULED_RUN_TIME = _dt.datetime(2025, 7, 1, 2, 0, 0)

# Source column renamed on the way into staging, for the territory table only.
TERRITORY_RENAMES = {"group_name": "territory_group"}

CLEAN_TEXT_SQL = "SELECT " + ", ".join(
    f"{sql.clean(c)} AS {c}" for c in sql.FEED_COLUMNS) + " FROM customer_feed"

CSV_INGEST_SQL = sql.cleaned_feed()

BLANK_TO_NULL_SQL = (f"SELECT business_entity_id, email_address_id, "
                     f"{sql.blank_null('email_address')} AS email_address FROM email_address")

GUID_NORMALIZE_SQL = (f"SELECT customer_id, rowguid AS rowguid_raw, "
                      f"{sql.guid(sql.blank_null(sql.clean('rowguid')))} AS rowguid FROM customer_feed")

RECORD_ID_SQL = ("SELECT customer_id, coalesce(CAST(person_id AS VARCHAR), 'NULL') AS person_record_id "
                 "FROM sales_customer")

DOCUMENT_AS_TEXT_SQL = "SELECT business_entity_id, additional_contact_info, demographics FROM person"

FORMAT_TIMESTAMP_SQL = ("SELECT sales_order_id, strftime(modified_date, '%Y-%m-%d %H:%M:%S') AS modified_text "
                        "FROM sales_order_header")

FULL_NAME_SQL = ("SELECT business_entity_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') "
                 "AS full_name FROM person")

CHANNEL_LABEL_SQL = (f"SELECT DISTINCT sales_order_id, {sql.channel('online_order_flag')} AS channel_name "
                     f"FROM sales_order_header")

COLUMN_MAPPING_SQL = ("SELECT territory_id, name, country_region_code, group_name AS territory_group, sales_ytd, "
                      "sales_last_year, cost_ytd, cost_last_year, rowguid, modified_date FROM sales_territory")

LOAD_TIMESTAMP_SQL = "SELECT *, TIMESTAMP '2025-07-01 02:00:00' AS etl_load_date FROM person"


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer-feed cell stripped of white space, quotes, braces and parentheses."""
    feed = source(spark, source_dir).feed
    return feed.select(*[clean_text_expr(c).alias(c) for c in feed.columns])


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feed cleaned cell by cell, blanks as NULL and the row GUID validated."""
    return clean_cells(source(spark, source_dir).feed)


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail rows with empty or all-white-space addresses as NULL."""
    email = source(spark, source_dir).email
    return email.select("business_entity_id", "email_address_id",
                        blank_to_null_expr("email_address").alias("email_address"))


def guid_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed row's raw row GUID and its canonical form (NULL when invalid)."""
    feed = source(spark, source_dir).feed
    cleaned = blank_to_null_expr(clean_text_expr("rowguid"))
    return feed.select("customer_id", F.col("rowguid").alias("rowguid_raw"),
                       normalize_guid(cleaned).alias("rowguid"))


def record_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's person id as log text, 'NULL' when missing."""
    return source(spark, source_dir).customer.select(
        "customer_id", record_id_expr("person_id").alias("person_record_id"))


def document_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons' contact-information and demographics documents as unbounded text."""
    person = source(spark, source_dir).person
    return person.select("business_entity_id", as_text("additional_contact_info").alias("additional_contact_info"),
                         as_text("demographics").alias("demographics"))


def format_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's modification time as 'yyyy-MM-dd HH:mm:ss' text."""
    header = source(spark, source_dir).header
    return header.select("sales_order_id", format_timestamp_expr("modified_date").alias("modified_text"))


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's display name: first name, one space, last name."""
    person = source(spark, source_dir).person
    return person.select("business_entity_id", full_name_expr("first_name", "last_name").alias("full_name"))


def channel_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order with its channel label, Online or Offline."""
    orders = source(spark, source_dir).orders("sales_order_id", "online_order_flag")
    return orders.select("sales_order_id", channel_label_expr("online_order_flag").alias("channel_name"))


def map_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename columns by name; every other column keeps its name and value."""
    return df.withColumnsRenamed(renames)


def column_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The territory table with its group column renamed for staging."""
    return map_columns(source(spark, source_dir).territory, TERRITORY_RENAMES)


def stamp(df: DataFrame, at: _dt.datetime, column: str = "etl_load_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(column, ntz_literal(at))


def load_timestamp(spark: SparkSession, source_dir: str, run_time: _dt.datetime = SCHEDULED_RUN_TIME) -> DataFrame:
    """Person rows stamped with the run's load time."""
    return stamp(source(spark, source_dir).person, run_time)
