"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starload", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    On a cluster, submit with the cluster's own configuration instead; this
    helper exists for local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, checkpoints and streaming progress go there so that
    every executor can read them after a task or executor is lost.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="starload-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/starload/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock() -> _dt.datetime:
    """One wall-clock time for a whole run, without zone, to the microsecond."""
    return _dt.datetime.now().replace(tzinfo=None)
