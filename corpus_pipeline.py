"""Cleaning of a text corpus into token ids, in stages that each run on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.bpe import RANK_FILE, BytePairColumns
from churnwise.llm.decontamination import benchmark_matches
from churnwise.llm.language import predicted_language, sample_languages
from churnwise.llm.near_copies import near_copy_groups
from churnwise.llm.secrets import learn_formats, masked, secret_spans
from churnwise.session import run_dir
from churnwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and label the unlabelled ones that stay, as 'und' if no language can be learnt.

    Every row gets a key, ``row_id``, by which the later stages tell rows
    apart: ids may be missing or repeated.  It replaces a column of that name.
    """
    found = docs.drop("row_id").where(F.col("text").rlike(r"\p{L}")).select(
        F.struct("*").alias("row"), predicted_language(spark, sample_languages(docs), "text").alias("found"))
    columns = [F.coalesce("row.lang", "found.lang_pred").alias("lang") if c == "lang" else f"row.`{c}`"
               for c in docs.columns if c != "row_id"]
    return found.select(*columns, F.monotonically_increasing_id().alias("row_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near copies; rows may share an id or have none."""
    groups = near_copy_groups(docs, id_col="row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row_id"), "row_id", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item whole."""
    rows = docs.select(F.col("row_id").alias("doc_id"), "text")
    hit = benchmark_matches(rows, read_table(spark, data_dir, "benchmark")).where("items is not null")
    return docs.join(hit.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts that hold some."""
    found = docs.select(F.struct("*").alias("row"), secret_spans(spark, learn_formats(docs), "text").alias("secrets"))
    clean = found.withColumn("clean", masked(F.col("row.text"), F.col("secrets")))
    own = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, language, source and byte-level BPE token ids."""
    bpe = BytePairColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.select("doc_id", "lang", "source", bpe.encode("text").alias("token_ids"))


STAGES = [
    ("known_language", known_language),
    ("without_near_copies", without_near_copies),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents; each stage's result is written to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
