"""Whole corpus reports over the test tables, row by row against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from churnwise.llm import bpe, decontamination, language, near_copies, secrets, token_files, transducer, urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(sf001) -> dict[int, str]:
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"])
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def by_id(report, key="doc_id"):
    rows = report.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_bpe_roundtrip(spark, sf001, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = by_id(bpe.bpe_roundtrip(spark, sf001))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = plain.encode_ordinary(text)
        assert tuple(got[i])[1:4] == (len(ids), digest(",".join(map(str, ids))), digest(text))


def test_token_files_and_streamed_roundtrip(spark, sf001, texts):
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)), 0
    tokenizer.no_truncation()
    tokenizer.no_padding()
    files, streamed = by_id(token_files.token_file_report(spark, sf001)), by_id(transducer.streamed_roundtrip(spark, sf001))
    assert files.keys() == streamed.keys() == texts.keys()
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids
        assert tuple(streamed[i])[1:4] == (len(ids), digest(np.array(ids, "<u4").tobytes()),
                                           digest(tokenizer.decode(ids, skip_special_tokens=False)))
        ids.append(token_files.END_ID)
        assert tuple(files[i])[1:4] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_secret_report(spark, sf001, texts):
    patterns = {
        "assign": re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        "access": re.compile(r"(AKIA[A-Z0-9]+)"), "hex": re.compile(r"([0-9a-f]+)")}
    least = {"assign": 8, "access": 16, "hex": 32}
    got = by_id(secrets.secret_report(spark, sf001))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), order, m.end(), kind) for order, (kind, pattern) in enumerate(patterns.items())
                 for m in pattern.finditer(text) if len(m[1]) >= least[kind]]
        counts = Counter(kind for *_, kind in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert tuple(got[i])[1:5] == (*(counts[kind] for kind in patterns), digest(",".join(listed)))
        assert set(listed) <= set(got[i].spans.split(","))


def test_decontamination(spark, sf001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for row in pq.read_table(os.path.join(sf001, "benchmark.parquet")).to_pylist():
        item = words(row["text"])
        for start in range(max(len(item) - 9, 1) if item else 0):
            windows[tuple(item[start:start + 10])].add(str(row["item_id"]))
    sizes = {len(window) for window in windows}
    got = by_id(decontamination.decontamination(spark, sf001))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for start in range(len(own) - size + 1):
                found = windows.get(tuple(own[start:start + size]))
                if found:
                    hit.update(range(start, start + size))
                    items |= found
        assert tuple(got[i])[1:6] == (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_near_copies(spark, sf001, texts):
    sets, holders, common = {}, defaultdict(list), Counter()
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i].translate(LOWER))
        size = min(5, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
        for shingle in sets[i]:
            common.update((j, i) for j in holders[shingle])
            holders[shingle].append(i)
    group = {i: i for i in texts}
    for (a, b), both in common.items():
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(near_copies.near_copies(spark, sf001))
    assert {i: tuple(r)[1:4] for i, r in got.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_languages_of_held_out_documents(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "lang"])
    got = by_id(language.language_report(spark, sf001))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    held_out = [(got[r["doc_id"]].lang_pred, r["lang"]) for r in table.to_pylist() if got[r["doc_id"]].held_out and r["lang"]]
    assert np.mean([found == true for found, true in held_out]) > 0.97


def test_url_verdicts(spark, sf001):
    """Where a rule fits, the longest one decides; elsewhere the method does."""
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    got = by_id(urls.url_verdicts(spark, sf001), "page_id")
    for page in pq.read_table(os.path.join(sf001, "pages.parquet"), columns=["page_id", "url"]).to_pylist():
        after = (page["url"] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path, host = re.match(r"[^?#]*", after[len(host):])[0], host.translate(LOWER)
        fits = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        row, rule = got[page["page_id"]], max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block")
        if rule:
            assert row.verdict == next(v for (h, p), v in rules.items() if h + p == rule)
