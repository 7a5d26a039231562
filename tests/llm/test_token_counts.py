"""Token counts against the tokenizers library; needs TOKENIZER_DIR."""

from __future__ import annotations

import os

import pytest

from tillroll.llm.token_counts import token_counts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "It's  here.\n\n", "a<|endoftext|>b <|endoftext|>", "é 😀 ꟎ ١٢", "\x1c\x85 x", "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts(spark, docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 1024)
