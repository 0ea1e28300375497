"""The streaming BPE encoder and decoder against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import transducer

# Letters, digits, signs, contractions, white space of all kinds, characters of several bytes, and an added token.
ALPHABETS = ["abcde", "etaoinshr ", " \n\t  ", "'srevmltd ", "-=_*.", "0123 ", "éèñ日本 \x1c\x85　", "aA ÃÂ", ["<|endoftext|>", " ", "a"]]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], transducer.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def codec(path):
    with open(path, encoding="utf-8") as file:
        return transducer.Transducer(file.read())


@pytest.mark.parametrize("chunk,long_word", [(1, 4), (7, 20), (64, 64), (1 << 14, 1 << 10)])
def test_equals_library_however_the_text_is_cut(codec, path, monkeypatch, chunk, long_word):
    monkeypatch.setattr(transducer, "CHUNK", chunk)
    monkeypatch.setattr(transducer, "LONG_WORD", long_word)
    library, rng = Tokenizer.from_file(path), random.Random(chunk)
    for _ in range(300):
        text = "".join(rng.choices([*rng.choice(ALPHABETS), *rng.choice(ALPHABETS)], k=rng.choice([0, 1, 3, 8, 40, 300])))
        ids = np.frombuffer(codec.encode(text), "<i4")
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_long_words_need_only_the_lookahead(codec, path):
    """Words of thousands of tokens are encoded right, though the stream holds few bytes at any time."""
    library, rng = Tokenizer.from_file(path), random.Random(3)
    pieces = [t.decode() for t in codec._tokens.values() if t.isalpha() and t.isascii()]
    merges = codec._stream._merges
    for word in ["".join(rng.choices(pieces, k=3000)), "a" * 20_000, "ab" * 9000, "-" * 20_000]:
        stream, ids = transducer.WordStream(merges), []
        for start in range(0, len(word), 500):
            ids += stream.feed(word[start:start + 500].encode())
            assert len(stream._open) < 2 * stream._window
        assert ids + stream.close() == library.encode(word, add_special_tokens=False).ids


def test_lookahead_of_small_merge_lists():
    letters = {c: i for i, c in enumerate(transducer.byte_characters())}
    made = lambda *merges: transducer.MergeList(
        letters | {a + b: 256 + i for i, (a, b) in enumerate(merges)}, list(merges))
    assert made().lookahead == 0
    assert made(("a", "b")).lookahead == 1
    # Whether a joins b depends on c, which depends on d.
    assert made(("c", "d"), ("b", "c"), ("a", "b")).lookahead == 3
    # Later merges can't take the next token away.
    assert made(("a", "b"), ("b", "c"), ("c", "d")).lookahead == 1
    with pytest.raises(ValueError):
        made(("ab", "c"), ("a", "b"))


def test_decoder_replaces_broken_characters(codec, path):
    ids = Tokenizer.from_file(path).encode("a日b", add_special_tokens=False).ids
    broken = np.array([ids[0], ids[1], ids[-1]], "<i4")
    assert codec.decode(broken) == Tokenizer.from_file(path).decode(broken.tolist(), skip_special_tokens=False)


def test_roundtrip_of_odd_documents(spark, path, tmp_path):
    """Null, empty, repeated and long texts made up for the test."""
    texts = [None, "", " ", "one", "one", "don't  stop\n\n", "日本語 ñ " * 500, "x" * 50_000, " " * 5000 + "end"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(path)
    rows = transducer.streamed_roundtrip(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()
