"""The dataset manifest against a plain hash tree, for trees of one block and of several."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from churnwise.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the neighbours on its way up."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for own, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(d for k, (d, _) in enumerate(run) if k != own)
            above.append((digest("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], proofs


def plain_leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    n_chars = None if n_chars is None else n_chars + more
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test: several languages, one of a single row, nulls, and a very long text."""
    langs = ["en"] * 23 + ["de"] * 8 + [None] * 5 + ["é"]
    rows = [(3 * i, f"text {i} ñ", lang, None if i % 5 else "web", None if i % 4 == 0 else i) for i, lang in enumerate(langs)]
    return rows[::-1] + [(500, "x" * 100_000, "en", "", 1), (501, None, "en", None, None), (502, "", "de", "a", 0)]


def expected(rows):
    subroots, proofs = {}, {}
    for lang in {r[2] for r in rows}:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        subroots[lang], found = plain_tree([plain_leaf(r) for r in own])
        proofs.update({r[0]: p for r, p in zip(own, found)})
    order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, upper = plain_tree([subroots[lang] for lang in order])
    return root, subroots, {r[0]: proofs[r[0]] + upper[order.index(r[2])] for r in rows}


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_tree(spark, rows, levels):
    root, subroots, proofs = expected(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", manifest.record_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars", "text"])))
    # Columns of the caller may have any name.
    leaves = leaves.withColumns({"place": F.lit(1), "root": F.lit("x"), "digest": F.lit(None), "tree": F.lit(0)})
    got = manifest.manifest(leaves, levels=levels).withColumn("folded", manifest.root_of(F.col("row.leaf"), F.col("witness")))
    got = got.withColumn("proof", manifest.witness_digest(F.col("witness"))).collect()
    assert len(got) == len(rows)
    leaf = {r[0]: plain_leaf(r) for r in rows}
    for r in got:
        assert r.row.leaf == leaf[r.row.doc_id]
        assert (r.root, r.folded, r.subroot) == (root, root, subroots[r.row.lang])
        assert r.proof == digest(proofs[r.row.doc_id])


def test_audit_finds_altered_records(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    root, subroots, proofs = expected(rows)
    got = {r.doc_id: r for r in manifest.manifest_audit(spark, str(tmp_path)).collect()}
    for row in rows:
        altered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
        assert got[row[0]].verified == (not altered)
        assert (got[row[0]].root, got[row[0]].proof_sha256) == (root, digest(proofs[row[0]]))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "en", "b" * 64)] * 3 + [(None, "en", "a" * 64)], "doc_id long, lang string, leaf string")
    got = manifest.manifest(docs).collect()
    assert {r.root for r in got} == {plain_tree(["a" * 64] + ["b" * 64] * 3)[0]} and len(got) == 4
    assert manifest.manifest(docs.limit(0)).count() == 0
