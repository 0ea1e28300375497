"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, AQE for runtime re-planning and
# skew splitting, Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and benchmarks."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("churnwise")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder; a cluster session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-"))
        path = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """Path of a new folder, which Spark's writers create, for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/churnwise/{job}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, job: str = "intermediate", **options) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Used where a plan reads the same intermediate result several times
    (and where recomputing it would rerun Python code): later reads scan
    the written files, lineage is cut, and a lost executor does not force
    recomputation.  ``options`` go to the writer.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, **values) -> Iterator[None]:
    """Session settings for the jobs that run inside the block; underscores in the names stand for dots."""
    names = {name.replace("_", "."): str(value) for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def source_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Default location of a job's output for one source folder, under the shared folder.

    Outputs of different sources never share a table, so a rerun over one
    source replaces or extends only its own results.
    """
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([base, "churnwise", key, *parts])
