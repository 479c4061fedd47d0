"""Texts that spell out a tokenizer's added token get the library's ids; the texts are made up for the test."""

from __future__ import annotations

import os

import pyarrow as pa

from ledgerline.llm.texts import slices
from ledgerline.llm.token_records import Encoder


def test_texts_with_an_added_token_match_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["before", "end <|endoftext|> next", "", "a<|endoftext|>", "<|endo", "ftext|> after"]
    with open(path, encoding="utf-8") as file:
        ids, counts = Encoder(file.read())(next(slices(pa.array(texts))))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
