import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadbay.llm import token_files
from loadbay.llm.tokens import WordEncoder, default_tokenizer

# made-up texts: odd white space, special strings, contractions
TEXTS = ["", None, "  a  b ", " x", "a\n b", "a \n\nb c", "<|endoftext|>", "a <|endoftext|> b", "don't 's  I'll\n's", "é x y　 z", "a b\nc d\n", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_word_encoder_equals_library(tokenizer):
    rng = random.Random(5)
    pieces = [" ", "\n", "\t", "'s", "ab", "Ab", "ª", "!?", "<|endoftext|>", "é", "12", ".", ",", "ing"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    encoder = WordEncoder(default_tokenizer(), max_bytes=100_000)
    for start in range(0, len(texts), 100):
        some = texts[start : start + 100]
        ids, counts = encoder.encode(some)
        found = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tolist() for x in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]


def test_kept_words_are_bounded_by_bytes(tokenizer):
    rng = random.Random(6)
    encoder = WordEncoder(default_tokenizer(), max_bytes=200_000)
    for _ in range(20):
        # made-up text without blanks: each document is one long word
        texts = ["".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(3000)) for _ in range(5)] + ["often seen, words."]
        ids, counts = encoder.encode(texts)
        assert np.split(ids, np.cumsum(counts)[:-1])[-1].tolist() == tokenizer.encode(texts[-1], add_special_tokens=False).ids
        assert encoder.held <= 200_000


@pytest.mark.parametrize("top", [1, 200, 50_000, 2**32])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        ids = np.minimum(rng.integers(0, top, n), rng.integers(0, top, n)).astype(np.uint32)
        ids[rng.random(n) < 0.01] = top - 1
        data = token_files.pack(ids)
        assert (token_files.unpack(data) == ids).all()
        assert (token_files.unpack(data, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_files_hold_every_document_in_order(spark, tokenizer, workdir):
    rows = [(i * 7 % 31, TEXTS[i % len(TEXTS)], "x") for i in range(31)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = os.path.join(workdir, "files")
    token_files.write_token_files(docs, path, default_tokenizer(), end_id=2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    start = 0
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(doc_id, []).append(zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4
        texts[r.doc_id].remove(zlib.crc32(r.ids))


def test_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(workdir, "files")
    token_files.write_token_files(docs, path, default_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
