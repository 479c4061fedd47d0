"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

They take a session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    lexical_search,
    line_dedup,
    page_wrappers,
    personal_data,
    piece_transducer,
    quality_classifier,
    quality_rules,
    repeated_passages,
    shards,
    simhash,
    token_records,
)
from ledgerline.settings import work_root
from ledgerline.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics, and whether it passes the fixed limits and the learned rules."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit_rules(docs, _table(spark, folder, "labels")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data per document."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_spans(docs, personal_data.fit(docs))

    def count(kind: str):
        return F.size(F.filter("exact", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    exact, spans = personal_data.joined("exact"), personal_data.joined(F.concat("exact", "added"))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(exact, 256).alias("base_sha256"), spans.alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text and its length."""
    out = page_wrappers.extract_main_text(_table(spark, folder, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("bigint"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes, each with a place in its shard."""
    out = shards.shard_by_size(_table(spark, folder, "documents"))
    text_crc32 = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return out.select("doc_id", shards.row_size().alias("size"), text_crc32, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that an earlier one holds already, and how many it lost."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    out = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return out.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being labelled good, by a classifier that never saw the held-out ids."""
    docs = _table(spark, folder, "documents")
    return quality_classifier.score(docs, quality_classifier.fit(docs, _table(spark, folder, "labels")))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back, and list each one's place, length and checksum."""
    out = f"{work_root(spark)}/token-records/{uuid.uuid4().hex}"
    files = token_records.write_token_records(_table(spark, folder, "documents"), out, tokenizer_path("byte_bpe_50k.json"))
    rows = token_records.read_token_records(spark, out, files)
    return rows.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    return piece_transducer.encode_pieces(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all strings of 400 bytes that stand elsewhere too are removed, and the rest's checksum."""
    out = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, with their scores."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
