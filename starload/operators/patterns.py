"""The few formats behind text columns: values of the same build merged into one pattern.

Two values have the same build if they are equally long and differ only where
both have a letter or digit.  A pattern shows '9' where all values of a build
have a digit, 'A' where all have a letter, 'X' where both occur, and any other
character as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import date_shape

#: Characters whose digits are noted in the bits of one number.
PIECE = 60


def _merged(piece: Column, all_digits: Column, some_digits: Column) -> Column:
    """The pattern of a piece, from the positions (last one in bit 0) where all and where some values have a digit."""
    def character(i: Column) -> Column:
        shown, bit = F.substring(piece, i, F.lit(1)), F.length(piece) - i
        return (F.when(~shown.isin("9", "A"), shown).when(F.getbit(all_digits, bit) == 1, "9")
                .when(F.getbit(some_digits, bit) == 0, "A").otherwise("X"))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(piece)), character), "")


def text_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column and pattern: ``line_count`` and ``distinct_values``; NULL cells form a row with a NULL pattern.

    Equal values are counted before anything else moves, and values of one
    build are merged where they lie, so a format that all rows share is no
    hot key.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns or df.columns]))
    values = (df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("lines"))
              .select("column_name", "lines", date_shape("value").alias("shape")))
    pieces = values.select("column_name", "lines", "shape", F.sha2(F.translate("shape", "9A", "XX"), 256).alias("build"),
                           F.posexplode_outer(F.regexp_extract_all("shape", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("at", "piece"))
    digits = F.conv(F.translate(F.regexp_replace("piece", "[^9]", "0"), "9", "1"), 2, 10).cast("bigint")
    merged = pieces.groupBy("column_name", "build", "at").agg(
        F.sum("lines").alias("line_count"), F.count("shape").alias("distinct_values"),
        _merged(F.min("piece"), F.bit_and(digits), F.bit_or(digits)).alias("pattern"))
    whole = merged.groupBy("column_name", "build").agg(
        F.max("line_count").alias("line_count"), F.max("distinct_values").alias("distinct_values"),
        F.array_sort(F.collect_list(F.struct("at", "pattern"))).alias("parts"))
    pattern = F.when(F.col("build").isNotNull(), F.array_join(F.col("parts.pattern"), ""))
    return whole.select("column_name", pattern.alias("pattern"), "line_count", "distinct_values")
