"""Personal data in texts: exact patterns, and a span classifier taught by weak labelers.

Emails, network addresses, card and phone numbers in their usual form are found
by pattern and check.  Other strings with digits or an @ (account numbers,
access tokens, odd addresses) are candidates; numbers written in groups are one.  Four labelers vote on each: a
pattern, a gazetteer of provider and domain names, the words before it, and its
length.  How often each combination of votes and traits occurs is counted over
all texts.  Expectation-maximisation on these counts estimates how reliable each
labeler is and how likely each combination is personal data; with that as soft
labels a logistic classifier of the traits is trained, which decides on the
candidates that no exact pattern covers.

A null or empty text has no spans.  Repeated rows get equal spans.  Without
candidates the classifier adds nothing.  Positions count code points, ends are
exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are possessive: giving digits back can't help, and would take long on very long runs.
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[\s\"']")
KINDS = ("email", "ip", "card", "phone")

#: Names of mail providers and common last parts of domains.
GAZETTEER = re.compile(r"(?i)(gmail|outlook|yahoo|proton|mail|\.com|\.org|\.net|\.de|\.fr|\.es)\b")
#: Words before a string that speak for and against personal data.
SPEAKS_FOR = re.compile(r"(?i)\b(token|key|password|secret|account|iban|card|phone|tel|mobile|mail|ip|ssn|passport)\b[^\w]*\Z")
SPEAKS_AGAINST = re.compile(r"(?i)\b(version|licensed under [\w -]*|chapter|page|year|section|no)\b[^\w]*\Z")
_STRONG = re.compile(r"[^@\s]+@[^@\s]+|[0-9a-f]{16,}|\(?[0-9][0-9 ()./-]{7,}[0-9]|[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,}")
#: Numbers written in groups: an international account number, or the first group of another and one that follows.
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_GROUP = re.compile(r"\(?[0-9]++(?:[./-][0-9]++)*+\)?")
_NEXT_GROUP = re.compile(r" [0-9]++(?:[./-][0-9]++)*+(?![^\s\"'.,;:!?)*#%&$|])")


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all data in usual form, by kind and place."""
    out, end = [], 0
    if "@" in text:
        for found in _DOMAIN.finditer(text):
            # What stands before the @: the longest run of allowed characters since the last email.
            start = found.start()
            while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
                start -= 1
            if start < found.start():
                end = found.end()
                out.append(("email", start, end))
    if _HINT.search(text):
        for found in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found[0].split(".")):
                out.append(("ip", *found.span()))
        for found in _CARD.finditer(text):
            digits = re.sub("[ -]", "", found[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *found.span()))
        for found in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in found[0]) <= 15:
                out.append(("phone", *found.span()))
    return out


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings between white space or quotes that hold a digit or an @; groups of digits parted by single spaces are one."""
    at = 0
    while hint := _HINT.search(text, at):
        start = hint.start()
        while start > at and not _SPACE.match(text, start - 1):
            start -= 1
        stop = _SPACE.search(text, hint.end())
        at = stop.start() if stop else len(text)
        if account := _ACCOUNT.match(text, start):
            at = account.end()
        elif _GROUP.fullmatch(text, start, at):
            while group := _NEXT_GROUP.match(text, at):
                at = group.end()
        end = at
        while end > start + 1 and text[end - 1] in ".,;:!?)*#%&$|":
            end -= 1
        yield start, end


def uncovered(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Candidates apart from the spans ``taken``; of groups that touch one, those that don't."""
    # The spans merged to ones that are apart, so that only the last one before a candidate's end can touch it.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(taken, key=lambda span: span[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def apart(a: int, b: int) -> bool:
        last = bisect_left(starts, b) - 1
        return last < 0 or ends[last] <= a

    for start, end in candidates(text):
        if apart(start, end):
            yield start, end
        else:
            parts = [(start + m.start(), start + m.end()) for m in re.finditer(r"\S+", text[start:end])]
            yield from (p for p in parts if apart(*p) and _HINT.search(text, *p))


def votes(text: str, start: int, end: int) -> list[int]:
    """What each labeler says: 1 personal, -1 not, 0 nothing."""
    own, before = text[start:end], text[max(0, start - 40) : start]
    digits = sum(c.isdigit() for c in own)
    return [
        1 if _STRONG.fullmatch(own) else 0,
        1 if "@" in own and GAZETTEER.search(own) else 0,
        1 if SPEAKS_FOR.search(before) else -1 if SPEAKS_AGAINST.search(before) else 0,
        1 if digits >= 7 else -1 if digits <= 4 and "@" not in own else 0,
    ]


def traits(text: str, start: int, end: int) -> list[int]:
    """What the final classifier sees of a string, as small whole numbers."""
    own = text[start:end]
    digits = sum(c.isdigit() for c in own)
    return [min(digits, 12), min(len(own) - digits, 12), int("@" in own), min(own.count("."), 4), int(bool(SPEAKS_FOR.search(text[max(0, start - 40) : start])))]


def estimate(said: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance of personal data for each row of votes, by expectation-maximisation over independent labelers."""
    chance = 1 / (1 + np.exp(-said.sum(1).astype(float)))
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        odds = np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)) * np.ones(len(said))
        for labeler in said.T:
            for vote in (-1, 0, 1):
                hit = labeler == vote
                rate = (weight[:, hit].sum(1) + 1) / (weight.sum(1) + 3)
                odds[hit] += np.log(rate[1] / rate[0])
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _spread(seen: np.ndarray) -> np.ndarray:
    """Traits as columns of zeros and ones, with a constant."""
    columns = [np.ones(len(seen))] + [seen[:, i] >= level for i, most in enumerate((12, 12, 1, 4, 1)) for level in range(1, most + 1)]
    return np.stack(columns, 1).astype(float)


def train(said: np.ndarray, seen: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of the span classifier, by gradient descent on the estimated chances."""
    x = _spread(seen)
    weights = np.zeros(x.shape[1])
    if not len(counts):
        weights[0] = -30
        return weights
    target, share = estimate(said, counts), counts / counts.sum()
    for _ in range(steps):
        weights -= x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - target)) + 1e-4 * weights
    return weights


def fit(docs: DataFrame) -> np.ndarray:
    """The classifier's weights from all texts of ``docs``; what reaches the driver is a count per combination of votes and traits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            found = [votes(t, a, b) + traits(t, a, b) for t in texts for a, b in candidates(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["seen"])

    rows = docs.select("text").mapInArrow(count, "seen array<int>").groupBy("seen").count().collect()
    table = np.array(sorted([*r["seen"], r["count"]] for r in rows), float).reshape(-1, 10)
    return train(table[:, :4], table[:, 4:9], table[:, 9])


def find_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, exact, added) per row of ``docs``: lists of (kind, start, end); added ones have kind ``other``."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, added = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                exact.append(exact_spans(text))
                free = list(uncovered(text, exact[-1]))
                keep = _spread(np.array([traits(text, a, b) for a, b in free])) @ weights > 0 if free else []
                added.append([("other", a, b) for (a, b), yes in zip(free, keep) if yes])
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], span) for rows in (exact, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["doc_id", "exact", "added"])

    rows = docs.select("doc_id", "text")
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(find, f"doc_id {rows.schema[0].dataType.simpleString()}, exact {kind}, added {kind}")


def joined(spans: str):
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
