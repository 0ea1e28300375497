"""Token ids as Parquet files that can be read in part: by document range, and metadata without ids."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.units import UnitEncoder
from churnwise.llm.words import small_batches
from churnwise.session import run_dir
from churnwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Ids have few distinct values and take 16 bits from a dictionary; document
# ids and counts are delta-encoded.  Row groups of 32 MB and pages of 20,000
# rows at most, each with its range in the page index, let a reader skip the
# documents and columns it doesn't need.
FILE_OPTIONS = {
    "parquet.writer.version": "v2", "compression": "zstd",
    "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false", "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(1 << 20), "parquet.page.row.count.limit": "20000",
}


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> UnitEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def many(units: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    return UnitEncoder(many)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Write ``doc_id``, ``n_tokens`` and ``token_ids`` of every row of ``docs`` (doc_id, text) to ``path``.

    Files and the rows in them follow ascending doc_id; rows without an id
    come first.  Every document ends with ``end_id``, which is all that a null
    or empty text has.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return _encoder(shared.value)(texts, end)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.select("doc_id", encode("text").alias("token_ids"))
    tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids").write.options(
        **FILE_OPTIONS).parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one in ascending doc_id order.

    ``files`` must be read from token files.  Sums run inside each file; the
    files' totals, a row each, are read from the counts alone.
    """
    files = files.withColumn("file", F.col("_metadata.file_path"))
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        totals, "file").withColumn("start", F.col("start") + F.col("offset")).drop("file", "offset")


def ids_crc32(ids: Column | str) -> Column:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("long")
    def crc32(lists: pa.Array) -> pa.Array:
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        ends = (lists.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return crc32(ids)


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = run_dir(spark, "token_files") + "/tokens"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path)
    sums = spark.read.parquet(path).select("doc_id", "n_tokens", "_metadata", ids_crc32("token_ids").alias("ids_crc32"))
    return token_starts(sums).select("doc_id", "start", "n_tokens", "ids_crc32")
