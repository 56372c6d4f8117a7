"""Validation rules, the reject log and its report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.convert import ntz_literal
from starload.functions.text import record_id
from starload.operators.keys import append_ids

REJECT_LOG_SCHEMA = ("error_id bigint, source_table string, record_id string, "
                     "error_reason string, error_date timestamp_ntz")


@dataclass(frozen=True)
class Rule:
    """A named failure condition; a row for which ``fails`` is true is rejected."""

    reason: str
    fails: Column


def reason_column(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that fails, or NULL when every rule passes."""
    out = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        out = F.when(cond, F.lit(rule.reason)) if out is None else out.when(cond, F.lit(rule.reason))
    return out if out is not None else F.lit(None).cast("string")


def validate(df: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); ``rejected`` carries the ``reason`` column.

    Every row lands in exactly one of the two.  Persist or checkpoint ``df``
    first when both halves are written, so the input is read once.
    """
    routed = df.withColumn(reason, reason_column(rules))
    return routed.where(F.col(reason).isNull()).drop(reason), routed.where(F.col(reason).isNotNull())


def to_reject_log(rejected: DataFrame, source_table: str, id_column: str, reason: str,
                  at: _dt.datetime, start_after: int = 0) -> DataFrame:
    """Reject-log rows: generated id, source table, record id as text, reason and time."""
    logged = rejected.select(
        F.lit(source_table).alias("source_table"),
        record_id(F.col(id_column)).alias("record_id"),
        F.col(reason).alias("error_reason"),
        ntz_literal(at).alias("error_date"))
    return append_ids(logged, "error_id", start_after).select(
        "error_id", "source_table", "record_id", "error_reason", "error_date")


def reject_report(log: DataFrame) -> DataFrame:
    """How many rows were rejected, per source table and reason."""
    return log.groupBy("source_table", "error_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
