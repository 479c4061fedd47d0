"""Token ids of a corpus in binary record files, for training jobs that read records in any order.

Documents are sorted by id over the whole corpus and each task encodes and
writes one run of them.  A record is framed so that a reader can check it:

    length of the ids in bytes   unsigned 64-bit
    masked checksum of that      unsigned 32-bit
    the ids                      unsigned, 16-bit each if the vocabulary fits, else 32-bit
    masked checksum of the ids   unsigned 32-bit

all little-endian.  A checksum is CRC-32, turned right by 15 bits and moved by
a constant, so that records holding records don't check out by chance.  Beside
each record file lies an index with one fixed-size entry per record: the id,
whether it is known, the record's place and its number of ids.

A task's file carries a name of its own, and the list of files that count
comes from the tasks that ended well.  A task run twice leaves a spare file but
no double record.

A null text is an empty one and gives just the end id; null ids come first.
Equal ids keep all their rows, ordered by text.  An empty table gives no file
with records.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import LETTER, MARKS, Texts, process_cache, slices
from ledgerline.llm.word_ids import WordIds

ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("at", "<u8"), ("n_tokens", "<u8")])
_LETTERS = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def masked(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(ids: bytes) -> bytes:
    """One record of the given little-endian ids."""
    length = len(ids).to_bytes(8, "little")
    return b"".join((length, masked(length), ids, masked(ids)))


def unframe(data: bytes, at: int = 0) -> bytes:
    """The ids of the record at ``at``; a damaged record raises ValueError."""
    length = data[at : at + 8]
    ids = data[at + 12 : at + 12 + int.from_bytes(length, "little")]
    end = at + 12 + len(ids)
    if data[at + 8 : at + 12] != masked(length) or data[end : end + 4] != masked(ids):
        raise ValueError(f"the record at byte {at} is damaged")
    return ids


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    folder = re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", folder))
    return fs.FileSystem.from_uri(folder if ":" in folder else os.path.abspath(folder))


def located(spark: SparkSession, folder: str) -> str:
    """``folder`` as a full URI: one without a scheme lies where Spark's own readers and writers would look."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


#: Bytes that are, or end or begin, a character that surely isn't white space.
_ENDS_INK = np.zeros(256, bool)
_ENDS_INK[33:127] = True
_BEGINS_INK = _ENDS_INK.copy()
_BEGINS_INK[0xC3:0xE1] = _BEGINS_INK[0xE4:] = True


class Encoder:
    """Encodes texts with a byte-level tokenizer of the ``tokenizers`` library, given as its JSON text.

    Such a tokenizer puts a lone space with the word after it and a lone line
    end by itself, and parts letters from marks, so texts can be cut there.
    All else stays inside a piece, which the library splits by its own rules.
    A text that holds one of the added tokens (such as an end mark) goes to the
    library whole.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words = WordIds(self._encode)
        # The library's letters for bytes: printable characters stand for themselves, the others for those from U+0100 on.
        itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in itself]
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        self.space = chr(self.letters[32])

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A run of letters is one unit of the tokenizer and goes straight to its model, which is faster."""
        model, found, rest = self.tokenizer.model, {}, []
        for i, piece in enumerate(pieces):
            if _LETTERS.fullmatch(piece):
                plain = piece.replace(" ", self.space) if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                found[i] = [t.id for t in model.tokenize(plain)]
            else:
                rest.append(i)
        for i, one in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = one.ids
        ids = [found[i] for i in range(len(pieces))]
        return np.array(list(chain.from_iterable(ids)), np.int32), np.array([len(f) for f in ids])

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row and each text's count."""
        ids, counts = self._by_pieces(texts)
        data, bounds = texts.data.tobytes(), texts.bounds
        whole = [i for i in range(len(texts)) if any(data.find(t, bounds[i], bounds[i + 1]) >= 0 for t in self.added)] if any(t in data for t in self.added) else []
        if whole:
            own = np.split(ids, np.cumsum(counts)[:-1])
            for i in whole:
                text = data[bounds[i] : bounds[i + 1]].decode("utf-8", "replace")
                own[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(own), np.array([len(o) for o in own])
        return ids, counts

    def _by_pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        if not len(data):
            return self.words(texts, np.zeros(0, bool))
        before, after = _ENDS_INK[np.roll(data, 1)], _BEGINS_INK[np.roll(data, -1)]
        before[texts.bounds[:-1] % len(data)] = after[texts.bounds[1:] - 1] = False
        line_end = (data == 10) & before & after
        cuts = (data == 32) & (before | after) | line_end
        cuts[1:] |= line_end[:-1] | LETTER[data[:-1]] & MARKS[data[1:]]
        return self.words(texts, cuts)


@dataclass(frozen=True)
class RecordFile:
    """A written file: its path without suffix, its records and ids, the ids before it, and bytes per id."""

    path: str
    records: int
    tokens: int
    start: int
    width: int


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> list[RecordFile]:
    """Encode ``docs`` (doc_id, text) with the tokenizer file at path ``tokenizer`` into record files in ``folder``.

    ``end_id`` is appended to each document.  Returns the files in the order of
    their documents.  ``folder`` must be one that all executors share.
    """
    folder = located(docs.sparkSession, folder)
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = process_cache(f"tokenizer-{tokenizer}", lambda: Encoder(model.value))
        width, end = encode.width, end_id.to_bytes(encode.width, "little")
        context = TaskContext.get()
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{run}-{context.partitionId():06d}-{context.taskAttemptId()}"
        records = tokens = at = 0
        with store.open_output_stream(path + ".records") as out, store.open_output_stream(path + ".index") as index:
            for batch in batches:
                doc_ids = batch.column(0)
                for part in slices(batch.column(1)):
                    ids, counts = encode(part)
                    own = doc_ids.slice(part.first, len(part))
                    entries = np.zeros(len(part), ENTRY)
                    entries["doc_id"], entries["known"] = own.fill_null(0), own.is_valid()
                    entries["n_tokens"] = counts + 1
                    sizes = 16 + width * (counts + 1)
                    entries["at"] = at + np.cumsum(sizes) - sizes
                    data, place = ids.astype(f"<u{width}").tobytes(), 0
                    for size in (width * counts).tolist():
                        out.write(frame(data[place : place + size] + end))
                        place += size
                    index.write(entries.tobytes())
                    at += int(sizes.sum())
                    records, tokens = records + len(part), tokens + int(counts.sum()) + len(part)
        yield pa.RecordBatch.from_pylist([{"part": context.partitionId(), "path": path, "records": records, "tokens": tokens, "width": width}])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
    rows = rows.sortWithinPartitions("doc_id", "text")
    files, start = [], 0
    for part in sorted(rows.mapInArrow(write, "part bigint, path string, records bigint, tokens bigint, width bigint").collect()):
        files.append(RecordFile(part.path, part.records, part.tokens, start, part.width))
        start += part.tokens
    return files


def read_token_records(spark: SparkSession, folder: str, files: list[RecordFile]) -> DataFrame:
    """(doc_id, start, ids) of each record; start counts the ids of all records before it, ids are binary, 32 bits each."""
    schema = "doc_id bigint, start bigint, ids binary"
    folder = located(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path, start, width in (tuple(f.values()) for batch in batches for f in batch.to_pylist()):
            with store.open_input_stream(path + ".index") as index:
                entries = np.frombuffer(index.read(), ENTRY)
            starts = start + np.cumsum(entries["n_tokens"]) - entries["n_tokens"]
            with store.open_input_stream(path + ".records") as records:
                for i in range(0, len(entries), 500):
                    some = entries[i : i + 500]
                    ids = [unframe(records.read(16 + width * int(n))) for n in some["n_tokens"]]
                    ids = [np.frombuffer(i, f"<u{width}").astype("<u4").tobytes() for i in ids]
                    known = pa.array(some["doc_id"], pa.int64(), mask=some["known"] == 0)
                    yield pa.RecordBatch.from_arrays([known, pa.array(starts[i : i + 500].astype(np.int64)), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    if not files:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame([(f.path, f.start, f.width) for f in files], "path string, start bigint, width bigint")
    return listed.repartition(len(files)).mapInArrow(read, schema)


class RecordReader:
    """Single records of written files in any order, for a training process that shuffles.

    Only the offset index is held, 25 bytes a record; each record is read from
    its own place.  Records count from 0 over all ``files``, in their order.
    """

    def __init__(self, folder: str, files: list[RecordFile]):
        self.store, _ = open_folder(folder)
        self.files = [f for f in files if f.records]
        self.firsts = np.cumsum([0] + [f.records for f in self.files])
        self.entries = []
        for file in self.files:
            with self.store.open_input_stream(file.path + ".index") as index:
                self.entries.append(np.frombuffer(index.read(), ENTRY))
        self.opened: dict[int, pa.NativeFile] = {}

    def __len__(self) -> int:
        return int(self.firsts[-1])

    def __getitem__(self, record: int) -> tuple[int | None, np.ndarray]:
        """The document's id and its token ids."""
        if not 0 <= record < len(self):
            raise IndexError(record)
        i = int(np.searchsorted(self.firsts, record, "right")) - 1
        entry, width = self.entries[i][record - self.firsts[i]], self.files[i].width
        if i not in self.opened:
            self.opened[i] = self.store.open_input_file(self.files[i].path + ".records")
        data = self.opened[i].read_at(16 + width * int(entry["n_tokens"]), int(entry["at"]))
        return int(entry["doc_id"]) if entry["known"] else None, np.frombuffer(unframe(data), f"<u{width}")

    def close(self) -> None:
        for file in self.opened.values():
            file.close()
        self.opened.clear()
