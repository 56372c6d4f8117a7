"""Each deterministic job equals its reference SQL (DuckDB) on the small and the odd tables."""

from __future__ import annotations

import decimal

import pytest

from starload.jobs import audits, columns, incremental, lookups, marketing, profiling, staging, streams, warehouse
from tests.conftest import data_dir

CASES = {
    "clean_text": (columns.clean_text, columns.CLEAN_TEXT_SQL),
    "csv_ingest": (columns.csv_ingest, columns.CSV_INGEST_SQL),
    "blank_to_null": (columns.blank_to_null, columns.BLANK_TO_NULL_SQL),
    "guid_normalize": (columns.guid_normalize, columns.GUID_NORMALIZE_SQL),
    "record_id": (columns.record_id, columns.RECORD_ID_SQL),
    "document_as_text": (columns.document_as_text, columns.DOCUMENT_AS_TEXT_SQL),
    "format_timestamp": (columns.format_timestamp, columns.FORMAT_TIMESTAMP_SQL),
    "full_name": (columns.full_name, columns.FULL_NAME_SQL),
    "channel_label": (columns.channel_label, columns.CHANNEL_LABEL_SQL),
    "column_mapping": (columns.column_mapping, columns.COLUMN_MAPPING_SQL),
    "load_timestamp": (columns.load_timestamp, columns.LOAD_TIMESTAMP_SQL),
    "table_extract": (lookups.table_extract, lookups.TABLE_EXTRACT_SQL),
    "null_filter": (lookups.null_filter, lookups.NULL_FILTER_SQL),
    "left_lookup": (lookups.left_lookup, lookups.LEFT_LOOKUP_SQL),
    "orphan_keys": (lookups.orphan_keys, lookups.ORPHAN_KEYS_SQL),
    "store_customers": (lookups.store_customers, lookups.STORE_CUSTOMERS_SQL),
    "missing_email_record": (lookups.missing_email_record, lookups.MISSING_EMAIL_RECORD_SQL),
    "null_email_value": (lookups.null_email_value, lookups.NULL_EMAIL_VALUE_SQL),
    "customer_contact": (lookups.customer_contact, lookups.CUSTOMER_CONTACT_SQL),
    "product_hierarchy": (lookups.product_hierarchy, lookups.PRODUCT_HIERARCHY_SQL),
    "order_lines": (lookups.order_lines, lookups.ORDER_LINES_SQL),
    "surrogate_lookup": (lookups.surrogate_lookup, lookups.SURROGATE_LOOKUP_SQL),
    "email_fanout_check": (lookups.email_fanout_check, lookups.EMAIL_FANOUT_CHECK_SQL),
    "unique_key_check": (lookups.unique_key_check, lookups.UNIQUE_KEY_CHECK_SQL),
    "null_count": (profiling.null_count, profiling.NULL_COUNT_SQL),
    "value_frequency": (profiling.value_frequency, profiling.VALUE_FREQUENCY_SQL),
    "non_iso_filter": (profiling.non_iso_filter, profiling.NON_ISO_FILTER_SQL),
    "non_iso_count": (profiling.non_iso_count, profiling.NON_ISO_COUNT_SQL),
    "distinct_formatted": (profiling.distinct_formatted, profiling.DISTINCT_FORMATTED_SQL),
    "date_shape_profile": (profiling.date_shape_profile, profiling.DATE_SHAPE_PROFILE_SQL),
    "territory_distribution": (profiling.territory_distribution, profiling.TERRITORY_DISTRIBUTION_SQL),
    "order_by_count": (profiling.order_by_count, profiling.ORDER_BY_COUNT_SQL),
    "distinct_members": (profiling.distinct_members, profiling.DISTINCT_MEMBERS_SQL),
    "staging_profile": (profiling.staging_profile, profiling.STAGING_PROFILE_SQL),
    "order_integrity_report": (profiling.order_integrity_report, profiling.ORDER_INTEGRITY_REPORT_SQL),
    "fact_count_by_dimension": (profiling.fact_count_by_dimension, profiling.FACT_COUNT_BY_DIMENSION_SQL),
    "customer_wide": (marketing.customer_wide, marketing.CUSTOMER_WIDE_SQL),
    "marketing_customer": (marketing.marketing_customer, marketing.MARKETING_CUSTOMER_SQL),
    "marketing_customer_strict": (marketing.marketing_customer_strict, marketing.MARKETING_CUSTOMER_STRICT_SQL),
    "marketing_reconciliation": (marketing.marketing_reconciliation, marketing.MARKETING_RECONCILIATION_SQL),
    "reject_report": (marketing.reject_report, marketing.REJECT_REPORT_SQL),
    "rule_routing": (marketing.rule_routing, marketing.RULE_ROUTING_SQL),
    "marketing_transform": (marketing.marketing_transform, marketing.MARKETING_CUSTOMER_SQL),
    "surrogate_keys": (warehouse.surrogate_keys, warehouse.SURROGATE_KEYS_SQL),
    "merge_upsert": (warehouse.merge_upsert, warehouse.MERGE_UPSERT_SQL),
    "merge_insert_only": (warehouse.merge_insert_only, warehouse.MERGE_INSERT_ONLY_SQL),
    "dim_customer": (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    "dim_channel": (warehouse.dim_channel, warehouse.DIM_CHANNEL_SQL),
    "dim_brand": (warehouse.dim_brand, warehouse.DIM_BRAND_SQL),
    "load_dimensions": (warehouse.load_dimensions, warehouse.LOAD_DIMENSIONS_SQL),
    "reload_check": (warehouse.reload_check, warehouse.RELOAD_CHECK_SQL),
    "fact_unresolved_keys": (warehouse.fact_unresolved_keys, warehouse.FACT_UNRESOLVED_KEYS_SQL),
    "monthly_sales_report": (warehouse.monthly_sales_report, warehouse.MONTHLY_SALES_REPORT_SQL),
    "fact_key_repair": (warehouse.fact_key_repair, warehouse.FACT_KEY_REPAIR_SQL),
    "incremental_load_runs": (incremental.incremental_load_runs, incremental.INCREMENTAL_LOAD_RUNS_SQL),
    "fact_change_audit": (audits.fact_change_audit, audits.FACT_CHANGE_AUDIT_SQL),
    "dimension_orphans": (audits.dimension_orphans, audits.DIMENSION_ORPHANS_SQL),
    "load_csv_staging": (staging.load_csv_staging, columns.CSV_INGEST_SQL),
    "schema_conform": (staging.schema_conform, staging.SCHEMA_CONFORM_SQL),
    "csv_quarantine": (staging.csv_quarantine, staging.CSV_QUARANTINE_SQL),
    "raw_stage": (staging.raw_stage, staging.RAW_STAGE_SQL),
    "csv_export": (staging.csv_export, staging.CSV_EXPORT_SQL),
    "incremental_extract": (incremental.incremental_extract, incremental.INCREMENTAL_EXTRACT_SQL),
    "delta_extract": (incremental.delta_extract, incremental.DELTA_EXTRACT_SQL),
    "incremental_load": (incremental.incremental_load, incremental.INCREMENTAL_LOAD_SQL),
    "snapshot_replay": (incremental.snapshot_replay, incremental.SNAPSHOT_REPLAY_SQL),
    "stream_csv_staging": (streams.stream_csv_staging, columns.CSV_INGEST_SQL),
    "stream_order_dedupe": (streams.stream_order_dedupe, streams.STREAM_ORDER_DEDUPE_SQL),
    "stream_order_join": (streams.stream_order_join, lookups.ORDER_LINES_SQL),
    "sales_report_refresh": (warehouse.sales_report_refresh, warehouse.SALES_REPORT_REFRESH_SQL),
    "fact_sales_as_of": (lambda spark, folder: warehouse.fact_sales_as_of(spark, folder).drop("version_key"), warehouse.FACT_SALES_AS_OF_SQL),
    "staging_reconciliation": (staging.staging_reconciliation, staging.STAGING_RECONCILIATION_SQL),
    "late_line_report": (profiling.late_line_report, profiling.LATE_LINE_REPORT_SQL),
    "email_quality_profile": (profiling.email_quality_profile, profiling.EMAIL_QUALITY_PROFILE_SQL),
    "csv_repeated_lines": (profiling.csv_repeated_lines, profiling.CSV_REPEATED_LINES_SQL),
}


def normalized(rows):
    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, decimal.Decimal):
            return v.normalize()
        return v
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck_views, scale, name):
    job, query = CASES[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    expected = duck_views(folder).sql(query)
    assert df.columns == expected.columns
    assert normalized(df.collect()) == normalized(expected.fetchall())
