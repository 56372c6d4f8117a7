"""Typing text columns to a declared schema by column name, strictly.

A value converts only if its text is an exact rendering of the type: an
optional sign and digits within range for integers, a plain decimal for
decimals, 'yyyy-MM-dd[ HH:mm:ss[.fff]]' naming a real time for timestamps,
true/false/1/0 for booleans.  Text columns may carry a maximum length.
``conform`` fails the job on any non-NULL value that does not convert, so a
write of its result publishes nothing; ``typed_with_flags`` instead marks
the failures so the caller can quarantine rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.convert import to_bigint, to_timestamp_ntz

_INTEGER_RANGES = {
    T.ByteType: (-(2 ** 7), 2 ** 7 - 1),
    T.ShortType: (-(2 ** 15), 2 ** 15 - 1),
    T.IntegerType: (-(2 ** 31), 2 ** 31 - 1),
}
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def convert(text: Column, dtype: T.DataType, max_length: int | None = None) -> Column:
    """``text`` converted to ``dtype``, or NULL when it does not convert."""
    if isinstance(dtype, T.StringType):
        return text if max_length is None else F.when(F.length(text) <= max_length, text)
    if isinstance(dtype, T.LongType):
        return to_bigint(text)
    for kind, (low, high) in _INTEGER_RANGES.items():
        if isinstance(dtype, kind):
            wide = to_bigint(text)
            return F.when(wide.between(low, high), wide.cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return to_timestamp_ntz(text)
    if isinstance(dtype, T.DateType):
        return F.to_date(to_timestamp_ntz(F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)))
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(text)
        return (F.when(lowered.isin("true", "1"), F.lit(True))
                .when(lowered.isin("false", "0"), F.lit(False)))
    return text.try_cast(dtype)


def typed_with_flags(df: DataFrame, schema: T.StructType, max_lengths: Mapping[str, int] | None = None,
                     keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Columns of ``schema`` typed by name (absent ones NULL), plus ``__bad_<name>`` flags.

    A flag is true where the text is present but does not convert.  The
    ``keep`` columns of ``df`` pass through.
    """
    lengths = dict(max_lengths or {})
    out, flags = [], []
    for field in schema.fields:
        if field.name in df.columns:
            text = F.col(field.name).cast("string")
            value = convert(text, field.dataType, lengths.get(field.name))
            bad = text.isNotNull() & value.isNull()
        else:
            value, bad = F.lit(None).cast(field.dataType), F.lit(False)
        out.append(value.alias(field.name))
        flags.append(bad.alias(f"__bad_{field.name}"))
    return df.select(*out, *flags, *[F.col(k) for k in keep])


def conform(df: DataFrame, schema: T.StructType, max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """``df`` typed to ``schema`` by column name; reading a column fails on any value of it that does not convert.

    Columns of ``df`` that ``schema`` lacks are an error, as an insert into
    a table without that column would be.
    """
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the target schema")
    lengths = dict(max_lengths or {})
    out = []
    for field in schema.fields:
        value = F.lit(None).cast(field.dataType)
        if field.name in df.columns:
            text = F.col(field.name).cast("string")
            message = F.lit(f"value does not convert to its column type in column {field.name}")
            # Refusing rows in a filter would clean and convert every cell a second time.
            value = F.coalesce(convert(text, field.dataType, lengths.get(field.name)), F.when(text.isNotNull(), F.raise_error(message)))
        out.append(value.alias(field.name))
    return df.select(*out)
