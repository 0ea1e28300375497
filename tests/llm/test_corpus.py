"""Corpus operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnwise.llm import (
    bpe, components, decontamination, fixity, language, near_copies, scoring, secrets, token_files, urls, vectors,
)

DOCS = "doc_id long, text string"
WORDS = "the of and river stone light under winter mountain paper slowly green window letter garden silver".split()


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for the test: null, empty, blank, short, repeated, very long and non-English ones."""
    rng = random.Random(5)
    long_one = sentence(rng, 30_000)
    return [None, "", " \n ", "one", "Two words", "tabs\tand  double   spaces \n\n end ", "don't we'll  Éa ñandú",
            "日本語 text, 123 4567.", "a" * 3000, long_one, long_one, *[sentence(rng, 60) for _ in range(12)]]


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (8, 7), (3, 1), (5, 5), (None, 1), (20, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 20: 1, 7: 7, 8: 7, 9: 7}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_bpe_equals_library_and_round_trips(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    codec = bpe.BytePairCodec(open(path, "rb").read())
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=codec.rank, special_tokens={})
    columns = bpe.BytePairColumns(spark, path)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), DOCS)
    rows = docs.select("doc_id", columns.encode("text").alias("ids")).withColumn(
        "back", columns.decode(F.coalesce("ids", F.array().cast("array<int>")))).collect()
    for row in rows:
        assert row.ids == plain.encode_ordinary(odd_texts[row.doc_id] or "")
        assert bytes(row.back).decode() == (odd_texts[row.doc_id] or "")


def test_token_files(spark, odd_texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), DOCS)
    token_files.write_token_files(docs, path, str(tmp_path / "t"))
    files = spark.read.parquet(str(tmp_path / "t"))
    sums = files.select("doc_id", "n_tokens", "_metadata", "token_ids", token_files.ids_crc32("token_ids").alias("crc"))
    got = {r.doc_id: r for r in token_files.token_starts(sums).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].token_ids, got[i].crc) == (start, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_near_copies_equal_brute_force(spark, odd_texts):
    rng = random.Random(2)
    texts = list(odd_texts)
    for _ in range(6):  # copies with a few words changed
        base = sentence(rng, 150).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs, percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_decontamination(spark):
    rng = random.Random(4)
    item = [f"w{i}" for i in range(14)]
    docs = [(0, " ".join(["x"] * 5 + item[2:13] + ["y"])), (1, " ".join(item[:9])), (2, "Short, ITEM!"), (3, None),
            (4, sentence(rng, 50)), (5, " ".join(item[:5] + ["z"] + item[5:10]))]
    items = [(7, " ".join(item)), (8, "short item"), (9, None), (10, "")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 5):  # in one block of items, and in several
        rows = {r.doc_id: r for r in decontamination.contamination_report(
            decontamination.benchmark_matches(docs, items, block_words=block)).collect()}
        assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in rows.items()} == {
            0: (17, 11, 1), 1: (9, 0, 0), 2: (2, 2, 1), 3: (0, 0, 0), 4: (50, 0, 0), 5: (11, 0, 0)}
        assert rows[0].items_sha256 == hashlib.sha256(b"7").hexdigest()
    near = decontamination.benchmark_matches(docs, items, slop=1).where("items is not null").select("doc_id")
    assert {r.doc_id for r in near.collect()} == {0, 2, 5}


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_repeated_documents_keep_their_rows(spark, block):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, item), (1, item), (None, item), (None, item), (1, "other " + item), (2, None)], DOCS)
    items = spark.createDataFrame([(1, item), (2, "w3 w4"), (3, "no match here")], "item_id long, text string")
    rows = decontamination.benchmark_matches(docs, items, block_words=block).collect()
    assert sorted((r.doc_id or 0, len(r.items or [])) for r in rows) == [(0, 2), (0, 2), (1, 2), (1, 2), (1, 2), (2, 0)]


@pytest.mark.parametrize("size", [2, 3, 5])
def test_short_vectors_lose_no_link(spark, size):
    rng = np.random.default_rng(size)
    unit = rng.standard_normal((400, size))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(docs).collect()}
    assert [got[i] for i in range(400)] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_vectors_are_sent_to_few_tasks(spark):
    """However many vectors a label has, each is copied a few times only; and links within and across tiles are all found."""
    many = spark.range(100_000).select(F.col("id").alias("vec_id"), F.lit(1).alias("label"), F.lit(2).alias("size"))
    assert vectors.tile_pairs(many).count() <= 4 * 100_000
    rng = np.random.default_rng(3)
    unit = np.repeat(rng.standard_normal((500, 8)), 6, axis=0) + 0.15 * rng.standard_normal((3000, 8))
    unit = unit.astype(np.float32).astype(float)
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(docs).collect()}
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    assert [got[i] for i in range(3000)] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_short_credentials_are_scored(spark):
    """Credentials made up for the test: ten characters, learnt from assignments and found without one."""
    rng = random.Random(14)
    make = lambda: "kx" + "".join(rng.choices("0123456789", k=8))
    docs = spark.createDataFrame([(i, f"token={make()}") for i in range(80)] + [
        (100, f"see {make()} here"), (101, "in 2019 the a4-size covid2019 page 12345678")], DOCS)
    found = docs.select("doc_id", secrets.secret_spans(spark, secrets.learn_formats(docs), "text").alias("s")).where("doc_id >= 100")
    assert {r.doc_id: [s.kind for s in r.s] for r in found.collect()} == {100: [3], 101: []}


def test_languages_are_learnt_from_whole_texts(spark):
    """The words that tell two languages apart stand at the end of long texts."""
    same = "la " * 300
    rows = [(i, same + ("xyx zyz " if i % 2 else "pqp qrq ") * 40, "a" if i % 2 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:1] * 500, DOCS + ", lang string")
    models = language.sample_languages(docs)
    assert all(len(text) < language.SAMPLE_CHARS + 2000 for _, text in models)
    got = docs.withColumn("p", language.predicted_language(spark, models, F.substring("text", 880, 2000))).collect()
    assert all(r.p.lang_pred == r.lang for r in got)


def test_language_held_out(spark):
    rng = random.Random(6)
    english, german = WORDS, "der die und winter berg unter stein licht fluss garten langsam fenster brief silbern".split()
    rows = [(i, " ".join(rng.choices(english if i % 2 else german, k=20)), "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 34", None), (92, "", "de")], DOCS + ", lang string")
    models = language.sample_languages(docs.where("doc_id < 40"))
    got = docs.where("doc_id >= 40").withColumn("p", language.predicted_language(spark, models, "text")).collect()
    assert all(r.p.lang_pred == r.lang and 0.5 < r.p.score <= 1 for r in got if r.doc_id < 90)
    assert all(r.p.lang_pred == "und" and r.p.score == 0 for r in got if r.doc_id >= 90)


def test_secrets(spark):
    rng = random.Random(8)
    make = lambda chars, n: "".join(rng.choices(chars, k=n))
    # Credentials made up for the test.
    keys = ["AKIA" + make("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16) for _ in range(60)]
    hexes = [make("0123456789abcdef", 40) for _ in range(60)]
    text = f"é password = 'abc12345' {keys[0]} {hexes[0]} token=short"
    docs = spark.createDataFrame([(i, f"a {k} b {h}") for i, (k, h) in enumerate(zip(keys, hexes))] + [
        (100, text), (101, None), (102, ""), (103, "unkeyed " + make("0123456789abcdef", 24) + "7a"),
        (104, "a plain internationalisation-of-2000-things text")], DOCS)
    spans = secrets.secret_spans(spark, secrets.learn_formats(docs), "text")
    found = docs.withColumn("s", spans).withColumn("clean", secrets.masked(F.col("text"), F.col("s"))).collect()
    got = {r.doc_id: r for r in found}
    assert [(text[s.start:s.stop], s.kind) for s in got[100].s] == [
        ("password = 'abc12345", 0), (keys[0], 1), (hexes[0], 2)]
    assert got[100].clean == "é [secret]' [secret] [secret] token=short"
    assert [len(got[i].s) for i in (101, 102, 103, 104)] == [0, 0, 1, 0]
    assert got[101].clean is None and got[104].clean == got[104].text


def test_language_model(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 40)) for i in range(60)]
    docs = spark.createDataFrame(rows + [(70, None), (71, "neverseen " * 3)], DOCS)
    got = {r.doc_id: r for r in scoring.score_texts(docs, docs.where("doc_id < 50"), bits=1 << 16, head_words=4).collect()}
    counts = {}
    for _, text in rows[:50]:
        for word in [*text.split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in [*rows, (70, ""), (71, "neverseen " * 3)]:
        tokens = [*text.split(), None]
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
    assert scoring.score_texts(docs, docs.limit(0)).where("n_known = 0").count() == len(rows) + 2


@pytest.mark.parametrize("copies", [1, 2])
def test_language_model_knows_every_ngram_of_any_corpus(spark, copies):
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(40)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts * copies)), DOCS)
    single, pairs = Counter(), Counter()
    for text in texts * copies:
        tokens = [None, *text.split(), None]
        single.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
    total = sum(single.values()) + 0.1 * (len(single) + 1)

    def count(c):
        return scoring._COUNT_AT[scoring.level_of(np.array([c]))[0]]

    # Far fewer bits a block, and in a worker at a time, than the n-grams need.
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, docs, bits=1 << 12, held_bits=1 << 14).collect()}
    whole = {r.doc_id: r.score for r in scoring.score_texts(docs, docs, bits=1 << 12).collect()}
    assert got == pytest.approx(whole)
    for i, text in enumerate(texts):
        tokens = [None, *text.split(), None]
        want = sum(np.log10(0.3 * min(count(pairs[a, b]), count(single[a])) / count(single[a])
                            + 0.7 * (count(single[b]) + 0.1) / total) for a, b in zip(tokens, tokens[1:]))
        # The filter takes about one n-gram in a hundred for a more frequent one.
        assert got[i] == pytest.approx(want, abs=1.5)


def test_pipeline_keeps_documents_without_id_or_language(spark, tmp_path):
    rng = random.Random(11)
    texts = [sentence(rng, 60) for _ in range(6)]
    leak = " ".join(f"item{i}" for i in range(12))
    rows = [(i if i % 2 else None, text, None, "web", len(text)) for i, text in enumerate([*texts, leak, "12 34", ""])]
    rows.append((None, None, None, "web", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert sorted((r.text, r.doc_id, r.lang) for r in docs.collect()) == sorted(
        (text, i if i % 2 else None, "und") for i, text in enumerate(texts))


def test_pipeline_masks_secrets_and_leaves_other_columns_alone(spark, tmp_path):
    """A credential made up for the test; the columns' names are those that the stages might use themselves."""
    text = sentence(random.Random(15), 40)
    rows = [(1, text + " password=abc12345", "en", 7, "f", "s", "r"), (2, sentence(random.Random(16), 40), None, 8, "f", "s", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_id int, _found string, secrets string, row string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    clean = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, kept, "").collect()}
    assert clean[1].text == text + " [secret]" and clean[2].text == rows[1][1] and clean[2].lang == "en"
    assert all((r["_found"], r.secrets, r.row) == ("f", "s", "r") for r in clean.values())
    assert len({r.row_id for r in clean.values()}) == 2


def test_pipeline_keeps_one_of_repeated_rows(spark):
    text, other = sentence(random.Random(12), 80), sentence(random.Random(13), 80)
    rows = [(0, None, text), (1, 7, text), (2, 5, text), (3, 5, text), (4, 5, text + " end"), (5, 5, other)]
    docs = spark.createDataFrame(rows, "row_id long, doc_id long, text string")
    assert {r.row_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {2, 5}


def test_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16))
    rows = [(i, (centres[i % 5] + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None),
           (204, rows[0][1], 0), (205, [], 1)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(docs).collect()}
    usable = rows + [odd[4]]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([c for _, _, c in usable])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    assert [got[i].n_links for i, _, _ in usable] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203, 205))


def test_urls(spark):
    rows = [(1, "https://www.Example.com/en/a?b", None), (2, "http://example.com/en/", ""), (3, "x.org", None), (4, None, None),
            (5, "http://a.net/es/1", None), (6, "http://friend.org/", "<a href='http://a.net/x'>")]
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block") and got[5][2:] == ("net/es/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")


def test_fixity(spark):
    rows = [("f", i * 400_000, f"record {i}") for i in range(40)] + [("g", 0, None)]
    schema = "file string, offset long, record string"
    changed = [r for r in rows if r[1] != 800_000]
    changed[20] = (*changed[20][:2], "other")
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(changed, schema)
    got = {(r.file, r.offset, r.damage) for r in fixity.damaged_records(first, second).collect()}
    assert got == {("f", 800_000, "missing"), ("f", changed[20][1], "changed")}
    assert fixity.damaged_records(first, first).count() == 0
