"""Small invented corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, row string, target string"


def words(count: int, seed: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "tu", "re", "so", "ne", "vi"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], sources: list[str | None] | None = None) -> DataFrame:
    """A documents table with extra columns whose names operators might use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", sources[n] if sources else "s", len(t or ""), 7, "x", "y") for n, (i, t) in enumerate(rows)], SCHEMA)


#: NULL, empty and blank texts, odd spaces, a repeated row, a NULL id and a very long text.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "a\x0bb\x0cc\u00a0d e"), (6, "same words here"), (6, "same words here"),
            (None, "no id at all"), (7, " ".join(words(30_000, 5))), (8, "É ß 漢字 🙂 naïve"), (9, "x " * 5000)]
