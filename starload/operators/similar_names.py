"""Groups of names that differ by at most one character, and chains of such names.

Names of equal form are one node.  Two forms are one edit apart if one is the
other without a character, or if both are the same without the character at one
position.  Both cases are found by equality, so forms are never compared in
pairs, and every form that shares a position with others is linked with the
smallest of them only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.components import connected_components


def name_form(name: Column) -> Column:
    """Lower case, letters and decimal digits only, of any alphabet."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def similar_name_groups(names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``names`` (one row per id) that are similar to others, with ``group_id``, the smallest id of the group, and ``group_size``.

    An empty form is similar to nothing.  A long form of n characters costs n
    shorter ones, so this is for names, not for texts.
    """
    formed = names.withColumn("form", name_form(F.col(name_col))).where("form != ''")
    forms = formed.select("form").distinct()
    shorter = forms.select("form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("at")).withColumn(
        "rest", F.concat(F.col("form").substr(F.lit(1), F.col("at") - 1), F.col("form").substr(F.col("at") + 1, F.length("form"))))
    least = shorter.groupBy("rest", "at").agg(F.min("form").alias("b"), F.count("*").alias("n")).where("n > 1")
    replaced = shorter.join(least, ["rest", "at"]).select(F.col("form").alias("a"), "b")
    removed = shorter.join(forms.select(F.col("form").alias("b")), F.col("rest") == F.col("b")).select(F.col("form").alias("a"), "b")
    linked = connected_components(replaced.unionByName(removed)).select(F.col("node").alias("form"), "component")
    grouped = formed.join(linked, "form", "left").withColumn("component", F.coalesce("component", "form"))
    sizes = grouped.groupBy("component").agg(F.min(id_col).alias("group_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return grouped.join(sizes, "component").select(*names.columns, "group_id", "group_size")
