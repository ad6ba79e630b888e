import random

import pytest
from tokenizers import Tokenizer

from loadbay.llm.token_counts import Transducer, count_tokens
from loadbay.llm.tokens import default_tokenizer

# made-up texts: odd white space, special strings, contractions, long words
ODD = ["", None, "  a  b ", "a\n b", "a \n\nb c ", "<|endoftext|>", "a <|endoftext|>'s b", "don't ''s I'll\n's 's't 'real", "é x y　 z\x85\x1c", "a" * 50_000, "ab1" * 9000, "中文字" * 3000, "😀👩‍🔬", "١٢٣½ⅷ"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_counts_equal_library(tokenizer):
    rng = random.Random(5)
    pieces = [" ", "\n", "\t", "'", "'s", "'re", "ll", "ab", "Ab", "<|endoftext|>", "é", "12", ".", ",", "ing", "the", "ة", "中"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(32, 126)])) for _ in range(rng.randint(1, 60))) for _ in range(1000)]
    counter = Transducer(default_tokenizer(), most_states=3000)
    for start in range(0, len(texts), 300):
        some = texts[start : start + 300]
        assert counter.count(some).tolist() == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in some]


def test_counts_of_a_table(spark, tokenizer):
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, default_tokenizer()).collect()}
    assert found == {i if i else None: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert count_tokens(docs.limit(0), default_tokenizer()).count() == 0
