"""Cell cleaning against a plain-Python model on generated strings of awkward characters."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.text import WHITESPACE_CHARS, blank_to_null, clean_text, date_shape, normalize_guid

# Edge characters, zero-width space and file separator (not white space), an Arabic-Indic digit.
ALPHABET = WHITESPACE_CHARS + '"{}()aZ09-é xЖ' + "\u200b\x1c\u0660"
HEX_ALPHABET = "0123456789abcdefABCDEF-{}() \"g"


def model_clean(value: str | None) -> str | None:
    if value is None:
        return None
    out = value.strip(WHITESPACE_CHARS)
    for chars in ('"', "{}", "()"):
        out = out.strip(chars)
    return out


def model_blank_to_null(value: str | None) -> str | None:
    return None if value is None or value.strip(WHITESPACE_CHARS) == "" else value


def model_guid(value: str | None) -> str | None:
    if value is None:
        return None
    if re.fullmatch(r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}", value):
        d = value.replace("-", "").lower()
        return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"
    return None


def model_shape(value: str | None) -> str | None:
    if value is None:
        return None
    return "".join("9" if c.isdecimal() else "A" if c.isalpha() else c for c in value)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=10)), min_size=20, max_size=200))
def test_cleaning_matches_model(spark, values):
    assert run(spark, values, clean_text) == [model_clean(v) for v in values]
    assert run(spark, values, lambda c: blank_to_null(clean_text(c))) == [
        model_blank_to_null(model_clean(v)) for v in values]
    assert run(spark, values, date_shape) == [model_shape(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=HEX_ALPHABET, min_size=30, max_size=38), min_size=20, max_size=200))
def test_guid_matches_model(spark, values):
    assert run(spark, values, normalize_guid) == [model_guid(v) for v in values]
