"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often its documents should
appear on average; long documents should appear more often than short ones,
by a margin that keeps the average and every number between 0 and the most
copies.  Whole copies are certain.  For the remaining fraction p, different
for each document, documents are ranked by random odds divided by inclusion
odds, (u / (1 - u)) / (p / (1 - p)), and taken from the top until the source's
target is reached.  Random numbers are hashes of id and text, so reruns agree.

The cut through a source's ranking is found from word totals of rank
classes, not by sorting the source: only the class in which the cut falls is
ordered, so a source that holds most of the table is no single task's work.

Defined results: NULL texts have size 0 and are never taken; a NULL source
is a source of its own and sorts last; rows that repeat id and text are drawn
alike, so a source can miss its target by the words of one such group; other
columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import word_count
from starload.operators.joins import bounded_broadcast
from starload.session import shared_dir

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Words at which a document's preference is halfway between that of an empty and that of an endless one.
HALF_PREFERRED = 300
#: Classes that divide each source's ranking.
RANK_CLASSES = 4096
#: Source statistics are sent to every executor up to this number of rows; beyond it they are joined by shuffling.
BROADCAST_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source its size and target, from ``sizes`` (source, size): one row for each source.

    Sources in code-point order take the weights in turn.  Targets are the
    weights times one common level, cut at ``most_copies`` times the source's
    size; the level at which they add up to the wanted total follows from
    sorting the sources by the level at which each is cut.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int")))
    cap = F.col("size") * F.lit(float(most_copies))
    by_level = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    full = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("size").over(whole) * total_share - F.coalesce(F.sum(cap).over(full), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    open_level = F.when(level * F.col("weight") <= cap, level)
    return (weighted.withColumn("open", open_level)
            .withColumn("level", F.first("open", ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", F.col("size").alias("source_size"),
                    F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")))


def _uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def _preference() -> Column:
    """From 0 to 1, how much a document of ``size`` words is preferred within its source."""
    return F.col("size") / (F.col("size") + F.lit(float(HALF_PREFERRED)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """Per row of ``docs``: the ``row`` itself (a struct), size, source_size, target, copies and taken (copies times size)."""
    shared_dir(docs.sparkSession)
    sized = (docs.select(F.struct(*docs.columns).alias("row"))
             .select("row", F.col("row")[source_col].cast("string").alias("source"), word_count(F.col("row")[text_col]).alias("size"))
             .withColumn("draw", _uniform(F.col("row")[id_col], F.col("row")[text_col], F.lit(seed))))
    sizes = sized.select("source", "size", "draw").checkpoint()
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * _preference()).alias("preferred")).checkpoint()
    share = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = (source_targets(by_source.select("source", "size")).withColumnRenamed("source", "of_source")
               .join(by_source.select("source", "preferred"), F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
               .withColumn("share", share).withColumn("usual", F.coalesce(F.col("preferred") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
               .drop("preferred").checkpoint())
    targets = bounded_broadcast(targets, BROADCAST_ROWS)

    def expected(frame: DataFrame) -> DataFrame:
        """Add each document's ``whole`` copies and the ``part`` of a copy that is drawn."""
        margin = F.least("share", MOST_COPIES - F.col("share"))
        wanted = F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), F.col("share") + margin * (_preference() - F.col("usual"))))
        return (frame.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left")
                .withColumn("wanted", wanted).withColumn("whole", F.floor("wanted")).withColumn("part", F.col("wanted") - F.col("whole")))

    certain = expected(sizes).groupBy("source").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("missing"))
    missing = bounded_broadcast(certain.withColumnRenamed("source", "in_source").checkpoint(), BROADCAST_ROWS)

    def ranked(frame: DataFrame) -> DataFrame:
        """Add ``odds``, squeezed into 0 to 1, and their ``class``; both NULL where a document has no fraction to draw."""
        odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("part") / (1 - F.col("part")))
        return (expected(frame).withColumn("odds", F.when(F.col("part") > 0, odds / (1 + odds)))
                .withColumn("class", F.floor(F.col("odds") * RANK_CLASSES)))

    order = ranked(sizes).where(F.col("odds").isNotNull())
    classes = (order.groupBy("source", "class").agg(F.sum("size").alias("words"))
               .join(missing, F.col("source").eqNullSafe(F.col("in_source"))).drop("in_source"))
    earlier = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    split = (classes.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
             .where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing")))
             .select(F.col("source").alias("cut_source"), F.col("class").alias("cut_class"), "before", "missing").checkpoint())
    split = bounded_broadcast(split, BROADCAST_ROWS)
    inside = order.join(split, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("class") == F.col("cut_class")))
    so_far = Window.partitionBy("source").orderBy("odds", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document that passes the target is taken if that comes nearer to it.
    reached = F.col("before") + F.sum("size").over(so_far) - F.col("size") / 2
    last = (inside.withColumn("reached", reached).where(F.col("reached") <= F.col("missing"))
            .groupBy(F.col("source").alias("last_source")).agg(F.max("odds").alias("last")))
    cuts = (split.join(last, F.col("cut_source").eqNullSafe(F.col("last_source")), "left")
            .select("cut_source", "cut_class", "last").checkpoint())

    final = ranked(sized).join(bounded_broadcast(cuts, BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    extra = F.coalesce(F.col("class") < F.col("cut_class"), F.lit(False)) | F.coalesce(F.col("odds") <= F.col("last"), F.lit(False))
    return (final.withColumn("copies", (F.col("whole") + extra.cast("int")).cast("int"))
            .select("row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns unchanged."""
    mixed = mix_sources(docs, id_col, text_col, source_col)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
