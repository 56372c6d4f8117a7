"""Staging loads: source tables and the customer CSV export into audited staging tables.

Every load replaces (or appends to) a staging table through the table
store, so a reader never sees part of a load and a failed table keeps its
previous contents; each table's outcome is appended to the run log.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.convert import ntz_literal
from starload.functions.text import as_text
from starload.plans.audit import TableLoad, load_tables
from starload.plans.sales.source import CUSTOMER_COLUMNS, SalesSource
from starload.sources.conform import conform, typed_with_flags
from starload.sources.csv import clean_cells, read_csv
from starload.sources.store import TableStore

STG_CUSTOMER = "stg_Customer"
STG_CUSTOMER_RAW = "stg_Customer_Raw"
CSV_QUARANTINE = "stg_Customer_quarantine"
LOAD_DATE = "etl_load_date"


@dataclass(frozen=True)
class StagingSpec:
    """A staging table: its source table, column renames and text-only document columns."""

    table: str
    source: str
    renames: dict[str, str] = field(default_factory=dict)
    documents: tuple[str, ...] = ()


# The six tables of the main staging load, in load order.
MAIN_TABLES = [
    StagingSpec("stg_Customer", "sales_customer"),
    StagingSpec("stg_EmailAddress", "email_address"),
    StagingSpec("stg_Person", "person", documents=("additional_contact_info", "demographics")),
    StagingSpec("stg_SalesOrderDetail", "sales_order_detail"),
    StagingSpec("stg_SalesOrderHeader", "sales_order_header"),
    StagingSpec("stg_SalesTerritory", "sales_territory", renames={"group_name": "territory_group"}),
]
# The product tables, staged by a separate load.
EXTRA_TABLES = [
    StagingSpec("stg_Product", "product"),
    StagingSpec("stg_ProductCategory", "product_category"),
]
# Sales reasons, offers and stores, staged by a third load.
OFFER_TABLES = [
    StagingSpec("stg_SalesReason", "sales_reason"),
    StagingSpec("stg_SpecialOffer", "special_offer"),
    StagingSpec("stg_SpecialOfferProduct", "special_offer_product"),
    StagingSpec("stg_Store", "store", documents=("demographics",)),
]


def staged(src: SalesSource, spec: StagingSpec, at: _dt.datetime,
           reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """The rows of one staging table: every source row, renamed, documents as text, stamped."""
    df = (reader or src.table)(spec.source)
    df = df.withColumnsRenamed(spec.renames)
    for doc in spec.documents:
        df = df.withColumn(doc, as_text(doc))
    return df.withColumn(LOAD_DATE, ntz_literal(at))


def load_staging(src: SalesSource, store: TableStore, specs: list[StagingSpec], at: _dt.datetime,
                 reader: Callable[[str], DataFrame] | None = None,
                 after_each: Callable[[dict], None] | None = None, skip: set[str] | None = None) -> list[dict]:
    """Replace each staging table in turn; returns this run's log rows.

    Tables named in ``skip`` are left alone (a restart passes the tables
    whose load already succeeded).
    """
    loads = [TableLoad(spec.table, (lambda s=spec: staged(src, s, at, reader)))
             for spec in specs if spec.table not in (skip or set())]
    return load_tables(store, loads, after_each)


# -- CSV staging ---------------------------------------------------------------
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("person_id", T.LongType()),
    T.StructField("store_id", T.LongType()), T.StructField("territory_id", T.LongType()),
    T.StructField("rowguid", T.StringType()), T.StructField("account_number", T.StringType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])


def typed_customer(cleaned: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Cleaned customer text typed by column name, with ``__bad_<column>`` flags."""
    return typed_with_flags(cleaned, CUSTOMER_SCHEMA, keep=keep)


def quarantine_reason() -> Column:
    """The first reason a typed customer row cannot be staged, or NULL."""
    rules = [
        ("customer_id is NULL", F.col("customer_id").isNull() & ~F.col("__bad_customer_id")),
        ("bad customer_id", F.col("__bad_customer_id")),
        ("bad person_id", F.col("__bad_person_id")),
        ("bad store_id", F.col("__bad_store_id")),
        ("bad territory_id", F.col("__bad_territory_id")),
        ("bad modified_date", F.col("__bad_modified_date")),
    ]
    out = F.when(rules[0][1], F.lit(rules[0][0]))
    for reason, cond in rules[1:]:
        out = out.when(cond, F.lit(reason))
    return out


def conform_customer(feed: DataFrame) -> DataFrame:
    """Clean and type the customer feed; the job fails on any value that does not convert."""
    return conform(clean_cells(feed), CUSTOMER_SCHEMA)


def convertible_customer(feed: DataFrame) -> DataFrame:
    """Clean and type the customer feed, without the lines that hold a value which does not convert."""
    bad = [F.col(f"__bad_{name}") for name in CUSTOMER_COLUMNS]
    return typed_customer(clean_cells(feed)).where(~F.greatest(*bad)).select(*CUSTOMER_COLUMNS)


@dataclass(frozen=True)
class CsvSpec:
    """A CSV export: its staging table, the exported table, the types of its columns as staged and its own column names.

    ``multi_line`` says that fields may hold line breaks; files without them
    are read by several tasks.
    """

    table: str
    source: str
    columns: str
    headings: dict[str, str] = field(default_factory=dict)
    multi_line: bool = False


# The six exported tables, in load order.
CSV_TABLES = [
    CsvSpec("stg_Customer", "sales_customer",
            "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, rowguid string, account_number string, "
            "modified_date timestamp_ntz"),
    CsvSpec("stg_Person", "person",
            "business_entity_id bigint, person_type string, name_style boolean, title string, first_name string, middle_name string, "
            "last_name string, suffix string, email_promotion int, additional_contact_info string, demographics string, rowguid string, "
            "modified_date timestamp_ntz", multi_line=True),
    CsvSpec("stg_EmailAddress", "email_address",
            "business_entity_id bigint, email_address_id bigint, email_address string, rowguid string, modified_date timestamp_ntz"),
    CsvSpec("stg_SalesOrderHeader", "sales_order_header",
            "sales_order_id bigint, revision_number int, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, status int, "
            "online_order_flag boolean, sales_order_number string, purchase_order_number string, account_number string, customer_id bigint, "
            "sales_person_id bigint, territory_id bigint, bill_to_address_id bigint, ship_to_address_id bigint, ship_method_id int, "
            "credit_card_id bigint, credit_card_approval_code string, currency_rate_id bigint, sub_total decimal(19,4), tax_amt decimal(19,4), "
            "freight decimal(19,4), total_due decimal(19,4), comment string, rowguid string, modified_date timestamp_ntz", multi_line=True),
    CsvSpec("stg_SalesOrderDetail", "sales_order_detail",
            "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, order_qty int, product_id bigint, "
            "special_offer_id bigint, unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6), rowguid string, "
            "modified_date timestamp_ntz"),
    CsvSpec("stg_SalesTerritory", "sales_territory",
            "territory_id bigint, name string, country_region_code string, territory_group string, sales_ytd decimal(19,4), "
            "sales_last_year decimal(19,4), cost_ytd decimal(19,4), cost_last_year decimal(19,4), rowguid string, modified_date timestamp_ntz",
            headings={"Group": "territory_group"}),
]


def load_csv_exports(store: TableStore, files: Mapping[str, str]) -> list[dict]:
    """Append the exported CSV files (source table name to path) to their typed staging tables; returns the log rows."""
    known = [spec for spec in CSV_TABLES if spec.source in files]
    schemas = {spec.table: T.StructType.fromDDL(spec.columns) for spec in known}
    for table, schema in schemas.items():
        if not store.exists(table):
            store.create(table, schema)
    return load_csv_tables(store, {spec.table: files[spec.source] for spec in known}, schemas,
                           {spec.table: spec.headings for spec in known}, multi_line={spec.table for spec in known if spec.multi_line})


def column_report(store: TableStore, tables: Sequence[str]) -> DataFrame:
    """One row per column of the tables: its type, the table's rows, the filled cells and the characters of its texts.

    Each table is read once, whatever its number of columns.
    """
    found = None
    for table in tables:
        rows = store.read(table)
        kinds = dict(rows.dtypes)
        cells = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.count(name).alias("filled_cells"),
                          (F.coalesce(F.sum(F.length(name)), F.lit(0)) if kind == "string" else F.lit(None)).cast("bigint").alias("characters"))
                 for name, kind in kinds.items()]
        part = (rows.agg(F.count(F.lit(1)).alias("rows_extracted"), F.array(*cells).alias("cells"))
                .select(F.lit(table).alias("table_name"), "rows_extracted", F.explode("cells").alias("cell")))
        found = part if found is None else found.unionByName(part)
    return found.select("table_name", "cell.column_name", "cell.data_type", "rows_extracted", "cell.filled_cells", "cell.characters")


def load_csv_tables(store: TableStore, files: Mapping[str, str], schemas: Mapping[str, T.StructType] | None = None,
                    renames: Mapping[str, Mapping[str, str]] | None = None,
                    after_each: Callable[[dict], None] | None = None, multi_line: Collection[str] | None = None) -> list[dict]:
    """Append CSV files to staging tables, one audited load per table, in the given order.

    Each file is read as text bound by its header, every cell is cleaned,
    columns are renamed, typed to the table's schema when one is given
    (failing that table's load on a bad value), and appended by name.  A
    missing or malformed file fails only its own table.  ``multi_line`` names
    the tables whose fields may hold line breaks, by default all; the files of
    the others are read by several tasks.
    """
    def build(table: str, path: str) -> DataFrame:
        df = clean_cells(read_csv(store.spark, path, multi_line is None or table in multi_line)).withColumnsRenamed(dict((renames or {}).get(table, {})))
        schema = (schemas or {}).get(table)
        return conform(df, schema) if schema is not None else df

    loads = [TableLoad(table, (lambda t=table, p=path: build(t, p)), mode="append") for table, path in files.items()]
    return load_tables(store, loads, after_each)


def stage_raw(df: DataFrame, schema: T.StructType, text_columns: Mapping[str, str],
              max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Rows typed to ``schema``, with the ``text_columns`` rendered as text by a pattern.

    Used to stage a copy whose dates stay text, so that their formats can be
    profiled; text longer than its maximum length fails the load.
    """
    columns = []
    for field in schema.fields:
        if field.name in text_columns:
            value = F.date_format(F.col(field.name), text_columns[field.name])
        else:
            value = F.col(field.name).cast(field.dataType)
        limit = (max_lengths or {}).get(field.name)
        if limit is not None:
            value = F.when(F.length(value) > limit, F.raise_error(
                F.lit(f"{field.name} longer than {limit} characters"))).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def raw_customer(customers: DataFrame) -> DataFrame:
    """Customers with the modification date kept as text (at most 50 characters) for profiling."""
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("person_id", T.LongType()),
                           T.StructField("territory_id", T.LongType()),
                           T.StructField("modified_date", T.StringType())])
    return stage_raw(customers, schema, {"modified_date": "yyyy-MM-dd HH:mm:ss.SSS"}, {"modified_date": 50})
