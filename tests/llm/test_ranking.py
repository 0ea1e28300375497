"""Ranked search against a plain scorer that looks at every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from churnwise.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    counts = {i: Counter(terms_of(text)) for i, text in docs if i is not None}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(size > 0 for size in lengths.values()), sum(lengths.values())
    holding = Counter(t for c in counts.values() for t in c)
    rows = set()
    for item, text in items:
        scores = {}
        for term in terms_of(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    size = 100 - 75 + 75 * lengths[i] * n // total
                    scores[i] = scores.get(i, 0) + weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * size))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:top]
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


@pytest.fixture(scope="module")
def tables():
    """Texts made up for the test: words of very uneven frequency, copies (ties), and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([3, 20, 60, 400]))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "Éa! W7,w7 x-Y"), (None, "w1 w2")]
    items = [(i, text(25)) for i in range(20)] + [(50, docs[5][1]), (51, None), (52, "?"), (53, "unknown"), (54, "éa W7 w7 Y É"),
                                                    (55, "w0 w1"), (55, "w0 w1"), (56, "w390"), (None, "w3 w3 w3 w9")]
    return docs, items


@pytest.mark.parametrize("block", [ranking.BLOCK_WORDS, 500])
def test_equals_plain_ranking(spark, tables, block, monkeypatch):
    monkeypatch.setattr(ranking, "SEGMENT_DOCS", 100)
    docs, items = tables
    index = ranking.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    got = ranking.ranked_documents(index, spark.createDataFrame(items, "item_id int, text string"), block_words=block).collect()
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == plain_ranking(docs, items, 10)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id int, text string")
    assert ranking.ranked_documents(ranking.build_index(docs.limit(0)), items).count() == 0
    assert ranking.ranked_documents(ranking.build_index(docs), items.limit(0)).count() == 0


def test_segments_are_sent_one_at_a_time(spark, monkeypatch):
    """A segment may take megabytes, so no task gathers several, whatever the session's batch size; which stays as it was."""
    monkeypatch.setattr(ranking, "SEGMENT_DOCS", 10)
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i}") for i in range(200)], "doc_id long, text string").coalesce(1)
    index, size = ranking.build_index(docs), spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    postings = ranking._postings

    def watched(*args):
        select = postings(*args)

        def check(batches):
            for batch in batches:
                assert batch.num_rows == 1
                yield from select([batch])
        return check

    monkeypatch.setattr(ranking, "_postings", watched)
    found = ranking.ranked_documents(index, spark.createDataFrame([(1, "w3 w10")], "item_id int, text string"), top=1)
    assert [r.doc_id for r in found.collect()] == [10]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == size
