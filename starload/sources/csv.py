"""CSV files: read as text bound by header name, clean every cell, export exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import blank_to_null, clean_text, normalize_guid

GUID_COLUMN = "rowguid"
# Stands for NULL while a file is read, so that an empty string stays one; a control character that data does not hold.
NO_VALUE = "\u0001"
# A file whose fields hold line breaks is read by one task, so exported files are kept this short.
ROWS_PER_FILE = 250_000


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read header CSV files as all-text columns, bound by header name.

    No schema is given, so Spark binds values by the header of each file
    rather than by position; types are applied later by name.  Doubled
    quotes escape quotes.  ``multi_line`` accepts line breaks inside quoted
    fields but keeps each file in one task; turn it off for large files
    that have none.  An empty field is NULL and a quoted empty one is an empty
    string.  A malformed line fails the read.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multi_line)
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NO_VALUE).csv(path))


def clean_cells(df: DataFrame, guid_column: str | None = GUID_COLUMN, keep: Sequence[str] = ()) -> DataFrame:
    """Clean every text cell; validate the GUID column (header matched in any case).

    Each cell is stripped of white space, quotes, braces and parentheses at
    both ends, and a blank result becomes NULL.  The GUID column is then
    written as a lower-case 8-4-4-4-12 GUID or NULL, keeping the row.
    Columns in ``keep`` are passed through untouched; ``guid_column=None``
    skips the GUID validation.
    """
    # One step after another, so that each result is computed once however often the next step looks at it.
    for step in (clean_text, blank_to_null):
        df = df.select(*[F.col(name) if name in keep else step(F.col(name)).alias(name) for name in df.columns])
    guids = [name for name in df.columns if guid_column is not None and name not in keep and name.lower() == guid_column.lower()]
    return df.select(*[normalize_guid(F.col(name)).alias(name) if name in guids else F.col(name) for name in df.columns])


def export_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS") -> None:
    """Write ``df`` as CSV files with a header, values kept exactly.

    Fields holding a comma, quote or line break are quoted, quotes are
    doubled, white space is not trimmed and NULL is an empty field.
    """
    (df.write.option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
     .option("nullValue", "").option("emptyValue", '""').option("maxRecordsPerFile", ROWS_PER_FILE)
     .mode("errorifexists").csv(path))
