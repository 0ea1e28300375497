"""Reading the first available copy of a table, through a cache that follows the source's files."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.tables import read_if_present

log = logging.getLogger(__name__)


def files_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of the files at ``path``: changes when one is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("h")).first()
    return f"{state.n}_{state.h}"


def read_first_available(spark: SparkSession, sources: list[str], cache: str) -> tuple[DataFrame, str]:
    """The first Parquet source that exists, read through a copy under ``cache``, and its path.

    There is one copy for each state of the source's files, so a changed
    source is read anew.  A copy that can't be written is only a warning; a
    source that exists but can't be read is an error.
    """
    for path in sources:
        table = read_if_present(spark, path)
        if table is None:
            continue
        copy = f"{cache}/{files_version(spark, path)}"
        cached = read_if_present(spark, copy)
        if cached is None:
            try:
                table.write.parquet(copy)
                cached = spark.read.parquet(copy)
            except PySparkException as error:
                log.warning("could not keep a copy of %s at %s: %s", path, copy, error)
        return (table if cached is None else cached), path
    raise FileNotFoundError(f"no copy of the table at any of {sources}")
