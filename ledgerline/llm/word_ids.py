"""Token ids of texts by way of their words, each encoded once per worker process.

Tokenizers never join a word with the next one, so a text's ids are those of
its words in a row.  Texts are cut before spaces and around line ends, all in
array operations, and the cut pieces are looked up by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerline.llm.texts import Texts, mix, span_hashes


class WordIds:
    """``encode`` turns a list of distinct pieces of text into all their ids in a row and each one's count.

    ``head`` goes before the first piece of a text.  The table is started
    afresh beyond ``limit`` pieces (about 40 bytes each), which changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], head: str = "", limit: int = 3_000_000):
        self.encode, self.head, self.limit = encode, head, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, sizes = self.encode(pieces)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, self.used + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, where, sizes)
        self.used += len(ids)

    def __call__(self, texts: Texts, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row and each text's count; ``cuts`` marks the bytes before which to cut."""
        data, bounds = texts.data, texts.bounds
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        heads = bounds[:-1][np.diff(bounds) > 0]
        cuts = cuts.copy()
        cuts[heads] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        keys = span_hashes(data, starts, ends)
        first = np.searchsorted(starts, heads)
        if self.head:
            keys[first] = mix(keys[first] + np.uint64(1))
        order = np.argsort(keys)
        ordered = keys[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        unique, example = ordered[fresh], order[fresh]
        place = np.empty(len(keys), np.int64)
        place[order] = np.cumsum(fresh) - 1
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, unique)
        known = np.append(self.keys, np.uint64(0))[at] == unique
        new = np.flatnonzero(~known | (at == len(self.keys)))
        if len(new):
            text, is_head = data.tobytes(), np.zeros(len(starts), bool)
            is_head[first] = True
            pick = example[new]
            pieces = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[pick].tolist(), ends[pick].tolist())]
            if self.head:
                pieces = [self.head + piece if head else piece for piece, head in zip(pieces, is_head[pick].tolist())]
            self._learn(unique[new], pieces)
            at = np.searchsorted(self.keys, unique)
        at = at[place]
        sizes = self.size[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[at] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, bounds)])
