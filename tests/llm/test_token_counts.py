"""Token counts against the vocabulary's library on whole texts, huge and unbroken ones among them."""

import os

import numpy as np
from tokenizers import Tokenizer

from postlens.llm.token_counts import count_tokens

PARTS = ["river", " stone", "  ", "\n\n", " it's", "'", "re", "ll", " 2024", "!!", "...", " é", "ß", "\t", "　", "<|endoftext|>", "<|endof", "text|>", " 日本語", "🙂", " a"]


def check(spark, texts, **options):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as n_tokens", "text as part")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, **options).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {}
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected[i] = (len((text or "").encode()), n, n > 512)
    assert found == expected


def test_counts_equal_those_of_whole_texts(spark):
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(PARTS, int(rng.integers(1, 4000)))) for _ in range(60)]
    check(spark, [*texts, None, "", " ", texts[0], "word " * 40_000])


def test_small_chunks_meet_anywhere(spark):
    rng = np.random.default_rng(3)
    check(spark, ["".join(rng.choice(PARTS, 900)) for _ in range(40)], chunk=300, overlap=40)


def test_unbroken_strings_widen_the_overlap(spark):
    rng = np.random.default_rng(4)
    letters = "".join(rng.choice(list("abcdefgh"), 9000))
    check(spark, [letters, f"some words {letters} and more", " " * 5000, "plain words " * 300], chunk=1000, overlap=16)


def test_rows_without_or_with_shared_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a b c"), (1, "a")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs).collect()) == [(0, 2), (1, 1), (1, 1), (1, 3)]
    assert count_tokens(docs.limit(0)).collect() == []
