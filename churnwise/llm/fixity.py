"""Fixity audit of web archives: hash trees over record offsets show where two replicas differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.manifest import record_digest
from churnwise.session import materialise, source_dir
from churnwise.sources.tables import read_table

# Bytes of an archive file under one lowest node, and nodes under one node of the next level.
RANGE_BYTES, FANOUT = 1 << 20, 16
# Record numbers under one lowest node, where records are placed by number.
RANGE_RECORDS = 1 << 10


def warc_record(record_id: Column, url: Column, body: Column) -> Column:
    """One WARC 1.0 resource record as text; a null url or body is empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), record_id.cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def hash_tree(records: DataFrame, width: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """Hash tree of every archive file of ``records`` (file, offset, record), and its number of levels.

    Level 0 has each record's SHA-256 at its offset.  A node of level 1 hashes
    the records that start in one range of ``width`` offsets, in order; each further
    level hashes neighbouring nodes, up to one root for each file.  The tree
    is written to the shared folder, by level.
    """
    node = lambda level, place, digest: F.struct(
        F.lit(level).alias("level"), place.cast("long").alias("node"), digest.alias("digest"))
    tree = materialise(records.select("file", node(0, F.col("offset"), F.sha2(F.col("record").cast("binary"), 256)).alias(
        "n")).select("file", "n.*"), "fixity")
    top = tree.agg(F.max("node")).first()[0] or 0
    levels, span, part = 1, width, tree
    while True:
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws(
            ":", c.node, c.digest)), ",")
        part = materialise(part.groupBy("file", F.floor(F.col("node") / (width if levels == 1 else FANOUT)).alias(
            "up")).agg(F.sha2(joined, 256).alias("digest")).select(
            "file", F.lit(levels).alias("level"), F.col("up").cast("long").alias("node"), "digest"), "fixity")
        tree = tree.unionByName(part)
        levels += 1
        if top < span:
            return tree, levels
        span *= FANOUT


def damaged_records(first: DataFrame, second: DataFrame, width: int = RANGE_BYTES) -> DataFrame:
    """Records that differ between two replicas of archive files (file, offset, record).

    Returns ``file``, ``offset`` and ``damage``: 'changed', 'missing' in the
    second replica or 'extra' there.  Roots are compared first, then only the
    children of nodes that differ, down to the records.  Rows without a file
    or an offset can't be placed and are ignored; repeated records count as
    one more record at the same offset, so a repeat in one replica alone is a
    change.  Two empty replicas have no damage.
    """
    placed = lambda r: r.where("file is not null and offset is not null").select("file", "offset", F.coalesce(
        F.col("record").cast("binary"), F.lit(b"")).alias("record"))
    return tree_differences(hash_tree(placed(first), width), hash_tree(placed(second), width), width)


def tree_differences(first: tuple[DataFrame, int], second: tuple[DataFrame, int], width: int = RANGE_BYTES) -> DataFrame:
    """The records in which two hash trees differ: from the roots down, through nodes that differ only."""
    (one, levels), (two, others) = first, second
    suspects = None
    for level in range(min(levels, others) - 1, -1, -1):  # the highest that both have
        sides = []
        for tree, name in ((one, "a"), (two, "b")):
            nodes = tree.where(F.col("level") == level)
            if suspects is not None:
                nodes = nodes.withColumn("up", F.floor(F.col("node") / (width if level == 0 else FANOUT))).join(
                    suspects, ["file", "up"], "left_semi")
            sides.append(nodes.groupBy("file", "node").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias(name)))
        found = sides[0].join(sides[1], ["file", "node"], "full").where("not (a <=> b)")
        suspects = materialise(found, "fixity").withColumnRenamed("node", "up")
    return suspects.select("file", F.col("up").alias("offset"), F.when(F.col("b").isNull(), "missing").when(
        F.col("a").isNull(), "extra").otherwise("changed").alias("damage"))


def stored_tree(tree: tuple[DataFrame, int], path: str) -> tuple[DataFrame, int]:
    """Write a hash tree as one table, for later comparisons without the records, and read it back."""
    tree[0].write.mode("overwrite").partitionBy("level").parquet(path)
    return tree[0].sparkSession.read.parquet(path), tree[1]


def archive_fixity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged records of the web archive's replica: changed, missing, or found there only.

    Records are placed in the trees by record_id; each leaf hashes the whole
    record, where an absent value differs from an empty one.  Exact repeats
    count once.  Both trees stay in the shared folder.
    """
    columns = ["archive_file", "record_no", "url", "captured_at", "payload"]
    copies, trees = [], []
    for name in ("archive_records", "archive_replica"):
        copy = read_table(spark, data_dir, name)
        leaves = copy.select(F.lit("archive").alias("file"), F.col("record_id").alias("offset"),
                             record_digest(*map(F.col, columns)).alias("record")).distinct()
        copies.append(copy.groupBy("record_id").agg(F.min("archive_file").alias("archive_file")))
        trees.append(stored_tree(hash_tree(leaves, RANGE_RECORDS), source_dir(spark, data_dir, "fixity", name)))
    damaged = tree_differences(*trees, RANGE_RECORDS).select(F.col("offset").alias("record_id"), "damage")
    extra = F.col("damage") == "extra"
    return damaged.where(~extra).join(copies[0], "record_id").unionByName(damaged.where(extra).join(copies[1], "record_id")).select(
        "record_id", "archive_file", "damage")


ARCHIVE_FIXITY_SQL = """WITH b AS (SELECT DISTINCT * FROM archive_replica), a AS (SELECT DISTINCT * FROM archive_records)
SELECT coalesce(a.record_id, b.record_id) AS record_id, coalesce(a.archive_file, b.archive_file) AS archive_file,
  CASE WHEN b.record_id IS NULL THEN 'missing' WHEN a.record_id IS NULL THEN 'extra' ELSE 'changed' END AS damage
FROM a FULL JOIN b ON a.record_id = b.record_id
WHERE a.record_id IS NULL OR b.record_id IS NULL OR a.archive_file IS DISTINCT FROM b.archive_file
   OR a.record_no IS DISTINCT FROM b.record_no OR a.url IS DISTINCT FROM b.url
   OR a.captured_at IS DISTINCT FROM b.captured_at OR a.payload IS DISTINCT FROM b.payload"""
