"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The model file is compiled into one transducer.  Its normaliser arcs put a
space before the text and turn spaces into the model's space mark.  Its piece
arcs read a piece's characters along a trie and write the piece's id.  A
character without a piece is read by an arc that writes its UTF-8 bytes' ids.
Composing it with a text gives a lattice whose shortest path in the tropical
semiring (least sum, paths in order of position) spells the ids.

In a unigram model an arc weighs minus its piece's score.  In a byte-pair
model scores are merge ranks, not costs, so the weights sit between arcs: a
piece may follow another for free if merging the two pieces' joined text
leaves exactly these two, else not at all.  That leaves one path, the one that
merging gives.

Texts are cut before spaces, where no piece crosses, and each distinct word is
composed once per worker.

A null or empty text has no ids.  Repeated rows get equal ids.  Characters
outside the model survive as bytes.  A space mark written in the text itself
comes back as a space, as with the original library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import LETTER, MARKS, Texts, process_cache, slices
from ledgerline.llm.word_ids import WordIds

MARK = "▁"
#: Kinds of pieces in a model file, and of models.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


class PieceTransducer:
    """Encodes and decodes with a SentencePiece model given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        self.kind, add_space, squeeze = UNIGRAM, 1, 1
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                score = float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0])
                self.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                rules = dict(_fields(value))
                add_space, squeeze = rules.get(3, 1), rules.get(4, 1)
                if rules.get(2) or not rules.get(5, 1):
                    raise ValueError("only models whose normaliser changes nothing but spaces are supported")
        if not add_space or squeeze or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models that keep every space and add one in front are supported")
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.bytes = {int(p[0][3:5], 16): i for i, p in enumerate(self.pieces) if p[2] == BYTE}
        self.ids = {p[0]: i for i, p in enumerate(self.pieces) if p[2] in (NORMAL, USER_DEFINED)}
        self.weight = {i: -p[1] for i, p in enumerate(self.pieces)}
        self.fallback = 10 - min([p[1] for p in self.pieces if p[2] == NORMAL], default=0)
        self.trie: dict = {}
        for piece, i in self.ids.items():
            state = self.trie
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = i
        # A text can also be cut where no piece crosses: around line ends, and between letters and marks.
        self.cut_lines = not any("\n" in piece for piece in self.ids)
        self.cut_marks = not any(re.search("[A-Za-z][!#$%&*,.:;?|]", piece) for piece in self.ids)
        self.follows: dict[tuple[str, str], bool] = {}
        self.words = WordIds(self._encode, head=" ")
        written = [b"" if p[2] in (CONTROL, UNKNOWN) else p[0].replace(MARK, " ").encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            written[i] = bytes([byte])
        self.written = written

    def _merge(self, text: str) -> list[str]:
        """The text's parts after joining neighbours that form a piece, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best = None
            for i in range(len(parts) - 1):
                found = self.ids.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or self.weight[found] < best[0]):
                    best = (self.weight[found], i)
            if best is None:
                break
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) > 1_000_000:
                self.follows.clear()
            known = self.follows[pair] = self._merge(left + right) == [left, right]
        return known

    def shortest_path(self, word: str) -> list[int]:
        """Ids on the best path for normalised text."""
        n, ranked = len(word), self.kind == BPE
        # Per position: cost, the last piece, its id (None: bytes) and where it starts.
        best: list[tuple | None] = [None] * (n + 1)
        best[0] = (0.0, "", None, 0)
        trie, weight, follows = self.trie, self.weight, self.follows
        for start in range(n):
            here = best[start]
            if here is None:
                continue
            cost, last = here[0], here[1]
            state, end, found = trie, start, None
            while end < n:
                state = state.get(word[end])
                if state is None:
                    break
                end += 1
                found = state.get("")
                if found is None:
                    continue
                piece = word[start:end]
                if ranked:
                    if best[end] is None:
                        known = follows.get((last, piece)) if last else True
                        if known or known is None and self._may_follow(last, piece):
                            best[end] = (0.0, piece, found, start)
                elif best[end] is None or cost + weight[found] < best[end][0]:
                    best[end] = (cost + weight[found], piece, found, start)
            if word[start] not in self.ids and (best[start + 1] is None or cost + self.fallback < best[start + 1][0]):
                best[start + 1] = (0.0 if ranked else cost + self.fallback, word[start], None, start)
        out, at = [], n
        while at:
            _, piece, found, at = best[at]
            if found is not None:
                out.append(found)
            else:
                out += [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())] if self.bytes else [self.unknown]
        return out[::-1]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        paths = [self.shortest_path(word.replace(" ", MARK)) for word in words]
        return np.array([i for path in paths for i in path], np.int32), np.array([len(path) for path in paths])

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row and each text's count."""
        data = texts.data
        # 0x81 may end a space mark written in the text.
        before = np.concatenate([[32], data[:-1]]) if len(data) else data
        cuts = (data == 32) & (before != 32) & (before != 0x81)
        if self.cut_lines:
            cuts |= (data == 10) | (before == 10)
        if self.cut_marks:
            cuts |= LETTER[before] & MARKS[data]
        return self.words(texts, cuts)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.written[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _load(path: str, spark) -> object:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``ids`` and ``restored``, whether decoding the ids gives the text.

    ``model`` is the path of a SentencePiece model file.
    """
    content = _load(model, docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = process_cache(f"pieces-{model}", lambda: PieceTransducer(content.value))
        for batch in batches:
            for part in slices(batch.column(1)):
                ids, counts = transducer(part)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                flat, edges = ids.tolist(), bounds.tolist()
                texts = batch.column(1).slice(part.first, len(part)).to_pylist()
                same = [transducer.decode(flat[a:b]) == (text or "") for a, b, text in zip(edges, edges[1:], texts)]
                arrays = [batch.column(0).slice(part.first, len(part)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(same)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "ids", "restored"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id and the ``text`` that the ids stand for."""
    content = _load(model, encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = process_cache(f"pieces-{model}", lambda: PieceTransducer(content.value))
        for batch in batches:
            texts = [transducer.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    rows = encoded.select("doc_id", F.col("ids").cast("array<int>"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, text string")
