"""Token records read one by one through their offset index."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import token_records

SCHEMA = "doc_id bigint, text string"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_records_in_any_order(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer())
    texts = {i: f"record {i} " + "word " * (i % 7) for i in range(300)} | {300: "", 301: None, 302: "世界 " * 5000}
    rows = [*texts.items(), (None, "no id"), (7, texts[7])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("start", F.lit("clashing"))
    files = token_records.write_token_records(docs, str(tmp_path), _tokenizer())
    reader = token_records.RecordReader(str(tmp_path), files)
    assert len(reader) == len(rows)
    order = list(range(len(reader)))
    random.Random(1).shuffle(order)
    found = {i: reader[i] for i in order}
    reader.close()
    start, stored = 0, sorted(token_records.read_token_records(spark, str(tmp_path), files).collect(), key=lambda r: r.start)
    for i, row in enumerate(stored):
        doc_id, ids = found[i]
        text = "no id" if doc_id is None else texts[doc_id] or ""
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)
    assert [found[i][0] for i in range(len(found))] == [None, *sorted([*texts, 7])]
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_no_records(spark, tmp_path):
    files = token_records.write_token_records(spark.createDataFrame([], SCHEMA), str(tmp_path), _tokenizer())
    assert len(token_records.RecordReader(str(tmp_path), files)) == 0


def test_a_path_without_scheme_lies_where_spark_looks(spark):
    assert token_records.located(spark, "/a/b") == "file:/a/b" == token_records.located(spark, "file:/a/b")
