"""starload: batch ETL and star-schema warehousing on Apache Spark.

The library stages source tables and CSV exports into audited staging
tables, profiles and cleans them, routes invalid rows to a reject log and
maintains a star schema (customer, channel and brand dimensions plus a
sales fact) with stable surrogate keys, type-1 upserts and insert-only fact
loads that are safe to rerun.

Layout:

* ``functions``  -- Column expressions (cleaning, labels, conversions).
* ``operators``  -- generic DataFrame operators (joins, profiles, keys,
  merges, validation).
* ``sources``    -- reading and writing: Parquet/CSV/JSON/XML/JDBC and the
  versioned table store used for atomic publishing.
* ``plans``      -- the sales warehouse pipelines composed from the above.
* ``streaming``  -- Structured Streaming variants of the staging and fact
  loads.
* ``jobs``       -- runnable jobs over a folder of source tables.
"""

__version__ = "0.1.0"
