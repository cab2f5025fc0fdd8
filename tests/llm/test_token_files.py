"""Token files: the ids of the public tokenizer come back whole, and lookups equal scans of all ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import queries, token_files
from tests.llm.conftest import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def packed(tokens: np.ndarray) -> token_files.TokenFile:
    sink = pa.BufferOutputStream()
    documents = pa.RecordBatch.from_pydict({"key": [1], "length": [len(tokens)]})
    size = token_files.write_tokens(sink, tokens, documents)
    written = sink.getvalue()
    assert written.size == size
    return token_files.TokenFile(pa.BufferReader(written))


def test_words_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(5)
    letters = ["a", "B", "s", "t", "'", "'S", ",", "-", "9", " ", "\n", " ", " ", "\x1c", "\x85", "é", "É", "ß", "÷", "é", "́", "Σ", "ς", "İ", "漢", "字", "🙂", "‍", "—", "`", "ll", "don't", "<|endoftext|>", "K", "ﬁ", "\x00"]
    texts = [*ODD_TEXTS, "ab" * 50_000, " " * 1_000_000, *("".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(4000))]
    words = token_files.Words(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb").read())
    for text in texts:
        assert words.ids(text).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END], text


@pytest.mark.parametrize("most, n", [(1, 5), (49_407, 4000), (7, 4096), (0, 10), (3, 1), ((1 << 32) - 1, 300)])
def test_lookups_equal_scans(monkeypatch, most, n):
    monkeypatch.setattr(token_files, "CHUNK", 1024)
    rng = np.random.default_rng(n)
    tokens = (rng.random(n) ** 6 * (most + 1)).astype(np.uint32)
    file = packed(tokens)
    places = rng.integers(0, n, 50)
    np.testing.assert_array_equal(file.all(), tokens)
    np.testing.assert_array_equal(file.at(places), tokens[places])
    for token in {*tokens[:20].tolist(), 5, most, most + 1, 2 * most + 2}:
        np.testing.assert_array_equal(file.places(token), np.flatnonzero(tokens == token))
        for start, end in (rng.integers(0, n // 2 + 1), rng.integers(n // 2, n + 1)), (0, 0), (n, n):
            assert file.count(token, int(start), int(end)) == (tokens[start:end] == token).sum()
            np.testing.assert_array_equal(file.places(token, int(start), int(end)), start + np.flatnonzero(tokens[start:end] == token))


def test_documents_come_back_whole(spark, rng, tokenizer, tmp_path):
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randrange(1, 300)) for _ in range(150))]
    docs = documents(spark, texts).repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.stored_tokens(spark, str(tmp_path)).collect()) == want


def test_repeated_and_missing_keys(spark, tmp_path):
    rows = [(None, "b"), (1, "a"), (1, "a"), (None, None), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS key", "'old' AS start")
    assert token_files.write_token_files(docs, str(tmp_path)).agg({"tokens": "sum"}).first()[0] == 8
    read = sorted((r.start, r.key, len(r.ids) // 4) for r in token_files.read_token_files(spark, str(tmp_path)).collect())
    assert [r[1] for r in read] == [None, None, 1, 1, 1]
    assert [r[0] for r in read] == np.cumsum([0, *(r[2] for r in read[:-1])]).tolist()
    folder = str(tmp_path / "none")
    token_files.write_token_files(docs.limit(0), folder)
    assert token_files.read_token_files(spark, folder).collect() == []
