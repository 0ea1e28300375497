"""Writers: CRM export files, the date-partitioned audit log and plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.tables import read_if_present


def write_export(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a CRM ingestion file set: CSV with a header or JSON lines; a rerun overwrites."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
    elif fmt == "json":
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'csv' or 'json'")
    return path


def write_partitions(df: DataFrame, path: str, partition_col: str) -> str:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of a day replace that day,
    so reruns never duplicate rows and other days are untouched.  Rows are
    rebalanced by day first, so the number of files follows the data's size:
    a small day is one file, and a heavy one is split over several tasks.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return path


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_processed(df: DataFrame, names: list[str], path: str, fmt: str = "parquet",
                    features: str = "features", keep: list[str] | None = None) -> str:
    """Write an encoded table for the next stage: one named column per feature, no row index."""
    keep = keep or []
    wide = df.select(*keep, *[F.col(features)[i].alias(n) for i, n in enumerate(names)])
    writer = wide.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'csv' or 'parquet'")
    return path


def read_current_version(spark, root: str, version: str, fallback: DataFrame, column: str = "version") -> DataFrame:
    """The newest version of a versioned table older than ``version``, or ``fallback``.

    A versioned table is one Parquet table partitioned by ``column``; writing
    a version replaces that partition only.  Reading the version just
    before the one being written makes a rerun of the same version give
    the same result, and a later version build on the earlier ones.
    """
    table = read_if_present(spark, root)
    if table is None:
        return fallback
    older = table.where(F.col(column) < F.lit(version))
    latest = older.agg(F.max(column)).first()[0]
    if latest is None:
        return fallback
    return older.where(F.col(column) == F.lit(latest)).drop(column)


def write_version(df: DataFrame, root: str, version: str, column: str = "version") -> DataFrame:
    """Write ``df`` as partition ``version`` of the versioned table at ``root`` and read it back."""
    write_partitions(df.withColumn(column, F.lit(version)), root, column)
    return df.sparkSession.read.parquet(root).where(F.col(column) == F.lit(version)).drop(column)
