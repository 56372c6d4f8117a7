"""Fill-in-the-middle transformation of texts.

A text is cut into prefix, middle and suffix, which are written in another
order behind markers, so that a model learns to fill gaps.  Cuts fall between
units: a run of ASCII letters or any other single character.  The places where
units start form a boundary set, which gives both cut offsets by rank.

Which texts are changed, how, and where they are cut follows from a hash of
seed and id, so reruns agree.  Defined results: a NULL text is an empty one; an
empty text and one that holds a marker stay plain; rows that share an id draw
the same numbers, and a NULL id draws those of an empty one; other columns pass
through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.boundary_set import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Per cent of the texts that are changed, and of those, per cent that start with the suffix.
CHANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20


def unit_starts(text: str) -> BoundarySet:
    """The positions, in code points, at which the units of ``text`` start."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    folded = codes | 0x20
    letter = (folded >= ord("a")) & (folded <= ord("z"))
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return BoundarySet(~inside)


def cut_offsets(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units, and the code points before the cuts that two random numbers choose."""
    starts = unit_starts(text)
    n = len(starts)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, *(starts.select(rank) if rank < n else len(text) for rank in (low, high))


def _cuts(text: Column, first: Column, second: Column) -> Column:
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame([cut_offsets(*row) for row in zip(*columns, strict=True)], columns=["n", "low", "high"], dtype="int64")

    return F.pandas_udf(cut, "n bigint, low bigint, high bigint")(text, first, second)


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Per row of ``docs``: the ``row`` itself (a struct), n (units), form, prefix_chars, middle_chars and the ``output`` text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[id_col].cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = (docs.select(F.struct(*docs.columns).alias("row"))
            .withColumn("text", F.coalesce(F.col("row")[text_col], F.lit("")))
            .withColumn("cuts", _cuts(F.col("text"), drawn[0], drawn[1])))
    text, low, high = F.col("text"), F.col("cuts.low").cast("int"), F.col("cuts.high").cast("int")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (drawn[2] % 100 >= CHANGED_PERCENT), PLAIN)
            .when(drawn[3] % 100 < SUFFIX_FIRST_PERCENT, SPM).otherwise(PSM))
    prefix, middle, suffix = text.substr(F.lit(1), low), text.substr(low + 1, high - low), text.substr(high + 1, F.length(text))
    output = (F.when(F.col("form") == PLAIN, text)
              .when(F.col("form") == PSM, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    changed = F.col("form") != PLAIN
    return (rows.withColumn("form", form)
            .select("row", F.col("cuts.n").alias("n"), "form", F.when(changed, F.col("cuts.low")).alias("prefix_chars"),
                    F.when(changed, F.col("cuts.high") - F.col("cuts.low")).alias("middle_chars"), output.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The original text, from what ``rearrange`` made of it."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after_prefix, after_suffix = F.substring_index(head, PREFIX, -1), F.substring_index(head, SUFFIX, -1)
    return (F.when(form == PLAIN, output)
            .when(form == PSM, F.concat(F.substring_index(after_prefix, SUFFIX, 1), middle, after_suffix))
            .otherwise(F.concat(after_prefix, middle, F.substring_index(after_suffix, PREFIX, 1))))
