"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

Each stage works on what the one before it kept, written as Parquet to the
shared folder in between, so that a lost executor repeats one stage at most.
All stages but the last return documents with unchanged columns.

Defined results: NULL, empty and wordless texts fail the quality rules and go
in the first stage, so no later stage meets them; of rows that repeat a text
one stays, that with the smallest id, and rows with a NULL id only if no other
has one; extra columns pass through until packing; an empty table gives no
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm import jaccard_join, jobs, mixing, packing, quality_rules, secret_scan
from starload.session import new_run_dir


#: Words that packing remembers: few, because the Python processes of the other stages share the executors' memory.
CACHED_WORDS = 100_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return jaccard_join.keep_one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences, with their ids."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), cached_words=CACHED_WORDS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
