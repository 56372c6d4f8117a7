"""Shared plumbing for jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starload.plans.sales.source import SalesSource
from starload.session import new_run_dir, shared_dir
from starload.sources.store import TableStore

STORE_CONF = "spark.starload.store"


def source(spark: SparkSession, source_dir: str) -> SalesSource:
    return SalesSource(spark, source_dir)


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """The lasting store that the setting ``spark.starload.store`` names, or one in a folder no earlier run has used."""
    shared_dir(spark)
    return TableStore(spark, spark.conf.get(STORE_CONF, None) or new_run_dir(spark, label))
