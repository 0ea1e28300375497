"""Parquet tables of the retention warehouse, read by name from a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "customer_base", "weekly_snapshots", "predict_requests", "inference_log",
    "request_log", "cancellations", "risk_flags", "training_log",
    "alert_playbook",
]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream the Parquet table at ``path``, be it one file or a folder of files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # A file stream takes a single file only where a pattern finds it; braces make one of any name.
    return spark.readStream.schema(spark.read.parquet(path).schema).options(**options).parquet(f"{folder}/{{{name}}}")
