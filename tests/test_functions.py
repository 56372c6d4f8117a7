"""Column functions on small rows, including odd ones (NULLs, blanks, no-break spaces)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.functions import (
    blank_to_null, channel_label, clean_text, date_shape, format_timestamp, full_name,
    has_iso_date_prefix, normalize_guid, record_id, to_bigint, to_timestamp_ntz,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


CLEANING_CASES = [
    (' "{(x)}" ', "x"),
    ("({x})", "{x}"),
    ("{ x }", " x "),
    ("Acme (UK)", "Acme (UK"),
    ("(12.50)", "12.50"),
    ('{"k": 1}', '"k": 1'),
    ("NULL", "NULL"),
    (" \t 42  ", "42"),
    ("   ", ""),
    ("x}\n\"", "x}\n"),
    (None, None),
]


def test_clean_text_cases(spark):
    got = one_column(spark, [c for c, _ in CLEANING_CASES], clean_text)
    assert got == [e for _, e in CLEANING_CASES]


def test_clean_then_blank_to_null(spark):
    values = ["{}", "( )", '" "', "  a ", None, ""]
    got = one_column(spark, values, lambda c: blank_to_null(clean_text(c)))
    assert got == [None, None, None, "a", None, None]


def test_blank_to_null_keeps_values_unchanged(spark):
    values = ["", "  ", " 　", " A@x.com ", "a@x.com", None]
    assert one_column(spark, values, blank_to_null) == [None, None, None, " A@x.com ", "a@x.com", None]


def test_normalize_guid(spark):
    values = ["0123ABCD456789ABCDEF0123456789AB", "0123abcd-4567-89ab-cdef-0123456789AB", "nope",
              "0123abcd-4567-89ab-cdef0123456789ab", "0123ABCD456789ABCDEF0123456789A", None]
    canonical = "0123abcd-4567-89ab-cdef-0123456789ab"
    assert one_column(spark, values, normalize_guid) == [canonical, canonical, None, None, None, None]


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("Ana", "Díaz"), (None, "Lee"), (None, None), (" Bo", "X ")], "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Ana Díaz", " Lee", " ", " Bo X "]


def test_channel_label_null_is_offline(spark):
    assert one_column(spark, [True, False, None], channel_label, "boolean") == ["Online", "Offline", "Offline"]


def test_record_id(spark):
    assert one_column(spark, [12, -3, None], record_id, "bigint") == ["12", "-3", "NULL"]


def test_date_shape_and_iso_prefix(spark):
    values = ["2023-01-15", "Jan 15 2023", "15-01-2023", "2023/01/15", "Ñov 05 2021", None]
    assert one_column(spark, values, date_shape) == ["9999-99-99", "AAA 99 9999", "99-99-9999", "9999/99/99",
                                                     "AAA 99 9999", None]
    flags = one_column(spark, ["2023-13-45", "2023-01-15 10:30:00", " 2023-01-15", "", "2023/01/15", None],
                       has_iso_date_prefix)
    assert flags == [True, True, False, False, False, None]


def test_format_timestamp_to_the_second(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 5, 9, 999999),)], "t timestamp_ntz")
    assert df.select(format_timestamp("t")).first()[0] == "2024-02-29 23:05:09"


@pytest.mark.parametrize("text,expected", [
    ("42", 42), ("+7", 7), ("-0012", -12), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("12a", None), ("1.0", None), (" 1", None), ("", None), (None, None),
])
def test_to_bigint(spark, text, expected):
    assert one_column(spark, [text], to_bigint) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("2023-01-15", dt.datetime(2023, 1, 15)),
    ("2023-01-15 10:30:00", dt.datetime(2023, 1, 15, 10, 30)),
    ("2023-01-15 10:30:00.5", dt.datetime(2023, 1, 15, 10, 30, 0, 500000)),
    ("2023-01-15 10:30:00.123", dt.datetime(2023, 1, 15, 10, 30, 0, 123000)),
    ("2023-01-15 10:30:00.1234", None), ("2023-13-45", None), ("2023-02-29", None), ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-01-15 24:00:00", None), ("2023-01-15 10:30:60", None), ("2023/01/15", None), ("Jan 15 2023", None),
    (None, None),
])
def test_to_timestamp_ntz(spark, text, expected):
    assert one_column(spark, [text], to_timestamp_ntz) == [expected]


def test_run_times_do_not_shift_with_the_session_time_zone(spark):
    from starload.functions.convert import ntz_literal
    from starload.sources.extract import extract_since

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        at = dt.datetime(2025, 7, 1, 2, 0, 0)
        assert spark.range(1).select(ntz_literal(at)).first()[0] == at
        df = spark.createDataFrame([(1, dt.datetime(2024, 10, 1, 0, 0)), (2, dt.datetime(2024, 9, 30, 23, 0))],
                                   "id bigint, m timestamp_ntz")
        assert [r.id for r in extract_since(df, "m", dt.datetime(2024, 10, 1)).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
