"""Versioned Parquet tables with atomic publishing.

Each table is a folder of numbered version folders.  A write always goes to
a new version folder, and Spark's job commit marks the folder with
``_SUCCESS`` only when every task has committed.  Readers look only at
committed versions, so a failed or interrupted write is never visible and
the table keeps its previous contents:

* ``replace`` writes a *base* version; the table reads as its latest
  committed base plus the appends committed after it.
* ``append`` writes an *append* version, optionally tagged (a batch id, a
  month) so that a rerun can see that the batch is already in.

A table is never read and overwritten in the same folder, which Spark does
not allow.  One writer per table is assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})-(base|append)(?:-(.+))?$")


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    tag: str | None
    path: str
    committed: bool


class TableStore:
    """Tables kept as version folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # A committed version never changes, so its marker is checked once; the
        # schema of a table this store wrote is remembered for later appends.
        self._committed: set[str] = set()
        self._schemas: dict[str, StructType] = {}

    # -- listing -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[Version]:
        folder = self._Path(self.table_path(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            match = _VERSION.match(status.getPath().getName())
            if not match or not status.isDirectory():
                continue
            path = f"{self.table_path(name)}/{status.getPath().getName()}"
            committed = path in self._committed or self._fs.exists(self._Path(path + "/_SUCCESS"))
            if committed:
                self._committed.add(path)
            found.append(Version(int(match.group(1)), match.group(2), match.group(3), path, committed))
        return sorted(found, key=lambda v: v.number)

    def live_versions(self, name: str) -> list[Version]:
        """The committed versions a reader sees: the latest base and later appends."""
        committed = [v for v in self.versions(name) if v.committed]
        bases = [i for i, v in enumerate(committed) if v.kind == "base"]
        return committed[bases[-1]:] if bases else committed

    def exists(self, name: str) -> bool:
        return bool(self.live_versions(name))

    def tags(self, name: str) -> set[str]:
        return {v.tag for v in self.live_versions(name) if v.tag}

    # -- reading -----------------------------------------------------------
    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The table as readers see it now."""
        paths = [v.path for v in self.live_versions(name)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_with_version(self, name: str, column: str = "_version") -> DataFrame:
        """The live versions in one scan, each row tagged with the version number that its file's folder names."""
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/v([0-9]+)-[^/]*/[^/]*$", 1).cast("int")
        return self.read(name).withColumn(column, number)

    def read_latest(self, name: str, key: str | list[str]) -> DataFrame:
        """Per key (one column or several), the row of the latest version that holds it."""
        latest = F.row_number().over(Window.partitionBy(key).orderBy(F.col("__version").desc()))
        return (self.read_with_version(name, "__version").withColumn("__rank", latest)
                .where(F.col("__rank") == 1).drop("__rank", "__version"))

    # -- writing -----------------------------------------------------------
    def _next_path(self, name: str, kind: str, tag: str | None) -> str:
        existing = self.versions(name)
        number = existing[-1].number + 1 if existing else 1
        suffix = f"-{tag}" if tag else ""
        return f"{self.table_path(name)}/v{number:08d}-{kind}{suffix}"

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None,
               track_max: str | None = None, at_least: int = 0) -> tuple[int, int | None]:
        observation = Observation(f"rows_{name}_{kind}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if track_max is not None:
            metrics.append(F.max(track_max).alias("max"))
        path = self._next_path(name, kind, tag)
        df.observe(observation, *metrics).write.mode("errorifexists").parquet(path)
        result = observation.get
        self._committed.add(path)
        self._schemas[name] = df.schema
        largest = None
        if track_max is not None:
            largest = None if result["max"] is None else int(result["max"])
            self._write_marker(path, f"_max_{track_max}", str(max(largest or 0, at_least)))
        return int(result["rows"]), largest

    def _write_marker(self, folder: str, name: str, text: str) -> None:
        """A small ASCII text file beside a version's data (Spark readers skip '_' files)."""
        stream = self._fs.create(self._Path(f"{folder}/{name}"), True)
        try:
            stream.writeBytes(text)
        finally:
            stream.close()

    def _read_marker(self, folder: str, name: str) -> str | None:
        path = self._Path(f"{folder}/{name}")
        if not self._fs.exists(path):
            return None
        io = self.spark.sparkContext._jvm.java.io
        reader = io.BufferedReader(io.InputStreamReader(self._fs.open(path), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def max_value(self, name: str, column: str) -> int:
        """The largest integer in ``column`` over the live versions, 0 if none.

        Versions written with ``track_max`` recorded their maximum while being
        written, so only versions without that record are scanned.
        """
        best = 0
        for version in self.live_versions(name):
            marker = self._read_marker(version.path, f"_max_{column}")
            if marker is None:
                value = self.spark.read.parquet(version.path).agg(F.max(column)).first()[0]
            else:
                value = int(marker) if marker else None
            if value is not None:
                best = max(best, int(value))
        return best

    def replace(self, name: str, df: DataFrame, track_max: str | None = None, at_least: int = 0) -> int:
        """Publish ``df`` as the table's whole contents; returns the rows written.

        ``track_max`` names an integer column whose maximum, or ``at_least`` if
        that is larger, is recorded with the version, for ``max_value``.
        """
        return self._write(name, df, "base", None, track_max, at_least)[0]

    def append(self, name: str, df: DataFrame, tag: str | None = None, track_max: str | None = None) -> int:
        """Publish ``df`` as rows added to the table; returns the rows written.

        Columns are matched by name to an existing table's columns (which
        fixes their order); a column the table lacks is an error and a
        table column missing from ``df`` is written as NULL.
        """
        return self._append(name, df, tag, track_max)[0]

    def append_tracked(self, name: str, df: DataFrame, column: str,
                       tag: str | None = None) -> tuple[int, int | None]:
        """``append`` that also returns the largest ``column`` value written (None if no rows)."""
        return self._append(name, df, tag, column)

    def _append(self, name: str, df: DataFrame, tag: str | None, track_max: str | None) -> tuple[int, int | None]:
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_.=-]+", tag):
            raise ValueError(f"tag {tag!r} may hold only letters, digits and _ . = -")
        live = self.live_versions(name)
        if live:
            schema = self._schemas.get(name) or self.spark.read.parquet(live[-1].path).schema
            unknown = [c for c in df.columns if c not in schema.fieldNames()]
            if unknown:
                raise ValueError(f"columns {unknown} are not in table {name!r}")
            df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self._write(name, df, "append", tag, track_max)

    def create(self, name: str, schema: StructType | str) -> None:
        """Publish an empty table with a declared schema."""
        self.replace(name, self.spark.createDataFrame([], schema))

    def record_key(self, name: str, key: str | list[str]) -> None:
        """Note that later versions of a table replace the rows of earlier ones with the same ``key``."""
        self._write_marker(self.table_path(name), "_key", key if isinstance(key, str) else ",".join(key))

    def compact(self, name: str) -> int:
        """Rewrite the live versions as one base version; a table with a recorded key keeps each key's latest row."""
        key = self._read_marker(self.table_path(name), "_key")
        return self.replace(name, self.read_latest(name, key.split(",")) if key else self.read(name))
