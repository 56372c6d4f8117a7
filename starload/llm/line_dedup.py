"""Lines that many documents share, such as menus and licences, dropped from all but one document.

A line's key is the line without white space at its ends and with A-Z in lower
case.  The keys of every document are hashed once.  A key of enough characters
that enough documents hold loses its lines, except in the document with the
largest id among them.  Documents that lose lines are put together again from
the positions that stay; the others keep their text as it is.

Each document counts a key once before rows move, and counts are added up
before the shuffle, so a line that every document holds is no task's burden.
All of it runs as built-in expressions.

Defined results: a NULL or empty text is one empty line; rows that share an id
count as a document each, and lines stay in all rows of the largest id; a NULL
id is smaller than any other; other columns pass through unchanged.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import SPACES
from starload.operators.joins import bounded_broadcast
from starload.session import new_run_dir

LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
#: Repeated keys, and positions to drop, are sent to every executor up to these numbers; beyond them they are joined by shuffling.
BROADCAST_KEYS, BROADCAST_POSITIONS = 1_000_000, 1_000_000


def line_key(line: Column) -> Column:
    """The form of a line under which it counts as the same line."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS,
                        least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: the ``row`` itself (a struct), ``kept`` (its text without repeated lines), ``n_lines`` and ``n_dropped``."""
    folder = new_run_dir(docs.sparkSession, "lines")
    hashed = F.transform(_lines(F.col(text_col)), lambda line: F.when(F.length(F.btrim(line, F.lit(SPACES))) >= least_chars, F.md5(line_key(line))))
    keys = _written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), hashed.alias("keys"))
                    .where(F.exists("keys", lambda key: key.isNotNull())), folder, "keys")

    repeated = (keys.select("id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
                .groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("stays_in"))
                .where(F.col("n") >= least_documents).drop("n"))
    repeated = bounded_broadcast(_written(repeated, folder, "repeated"), BROADCAST_KEYS)
    dropped = (keys.select("id", "text_hash", F.posexplode("keys").alias("at", "key")).join(repeated, "key")
               .where(~F.col("id").eqNullSafe(F.col("stays_in")))
               .groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_set("at").alias("drop")))
    dropped = _written(dropped, folder, "dropped")
    positions = dropped.agg(F.sum(F.size("drop"))).first()[0] or 0

    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("text_hash", F.xxhash64(F.col("row")[text_col]))
    joined = rows.join(F.broadcast(dropped) if positions <= BROADCAST_POSITIONS else dropped,
                       (F.col("text_hash") == F.col("of_hash")) & F.col("row")[id_col].eqNullSafe(F.col("of_id")), "left")
    # ``lines`` is read twice below, so Spark splits each text once and not once for every line.
    split = joined.select("row", "drop", _lines(F.col("row")[text_col]).alias("lines"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    rebuilt = F.array_join(F.transform(staying, lambda at: F.get("lines", at)), "\n")
    return split.select("row", F.when(F.col("drop").isNull(), F.coalesce(F.col("row")[text_col], F.lit(""))).otherwise(rebuilt).alias("kept"),
                        F.size("lines").cast("bigint").alias("n_lines"), F.coalesce(F.size("drop"), F.lit(0)).cast("bigint").alias("n_dropped"))
