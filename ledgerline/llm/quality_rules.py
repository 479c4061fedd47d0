"""Quality rules: a decision list learned from labelled text statistics.

Every text is reduced to counts (words, symbols, repeated lines, repeated
passages, letter case ...).  From labelled texts, sequential covering learns an
ordered list of rules, each a conjunction of thresholds on ratios of those
counts: a rule is grown on two thirds of the labelled texts, pruned on the
rest, and the texts it covers are set aside before the next is grown.  The
list becomes one ordered Spark conditional expression, so judging a corpus is
a plain projection and every rejection names its rule.

Nulls: a null text counts as an empty one.  Labels whose id or quality is null
are not used; an id labelled more than once counts as low quality if any of
its labels says so.  Without labels of both kinds no rule is learned and only
the fixed limits apply.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import SPACE, mix, per_row, slices, span_hashes, windows

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_lower", "n_digits", "n_marks", "n_distinct_words",
)
#: Ratios that rules put thresholds on, each a count by another.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_per_char": ("n_upper", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "words": ("n_words", None),
}
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_MARKS = _table(".,;:!?")
_UPPER, _LOWER, _DIGITS = (_table("".join(map(chr, range(ord(a), ord(b) + 1)))) for a, b in ("AZ", "az", "09"))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys in each of ``n`` rows; a key's row is part of it."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return np.bincount(rows[order[new]], minlength=n)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text of a string column."""
    parts: dict[str, list[np.ndarray]] = {c: [] for c in COUNTS}
    for part in slices(column):
        data, n = part.data, len(part)
        starts, ends, first = part.words()
        rows = np.repeat(np.arange(n), np.diff(first))
        salt = mix(np.arange(1, n + 1, dtype=np.uint64))
        hashes = span_hashes(data, starts, ends)
        grams = windows(hashes, REPEAT_WINDOW)
        inside = rows[: len(grams)] == rows[REPEAT_WINDOW - 1 :]
        at = np.flatnonzero(inside)
        at = at[_repeats(grams[at] ^ salt[rows[at]])]
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + REPEAT_WINDOW, -1)

        line_starts, line_ends, first_line = part.spans(data != 10)
        word_at = np.searchsorted(starts, line_starts)
        full = (word_at < len(starts)) & (np.append(starts, len(data))[word_at] < line_ends)
        line_rows = np.repeat(np.arange(n), np.diff(first_line))[full]
        lines = span_hashes(data, line_starts, line_ends)[full] ^ salt[line_rows]
        n_lines = np.bincount(line_rows, minlength=n)

        found = {
            "n_words": np.diff(first),
            "word_chars": per_row(~SPACE[data] & ((data & 0xC0) != 0x80), part.bounds),
            "n_symbols": per_row(_SYMBOLS[data], part.bounds),
            "n_dup_lines": n_lines - _distinct(lines, line_rows, n),
            "n_repeat_words": per_row(np.cumsum(cover[:-1]) > 0, first),
            "n_lines": n_lines,
            "n_upper": per_row(_UPPER[data], part.bounds),
            "n_lower": per_row(_LOWER[data], part.bounds),
            "n_digits": per_row(_DIGITS[data], part.bounds),
            "n_marks": per_row(_MARKS[data], part.bounds),
            "n_distinct_words": _distinct(hashes ^ salt[rows], rows, n),
        }
        for name, values in found.items():
            parts[name].append(values)
    return {c: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for c, v in parts.items()}


def _append_counts(prefix: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts(batch.column(batch.num_columns - 1))
            columns = batch.columns[:-1] + [pa.array(counts[c]) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1] + [prefix + c for c in COUNTS])

    return run


def with_counts(docs: DataFrame, text: str = "text", keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """The ``keep`` columns (all by default) of each row, with the counts of its text.

    ``prefix`` goes before the counts' names, for tables with columns of the same names.
    """
    keep = docs.columns if keep is None else keep
    frame = docs.select(*[docs[c] for c in keep], docs[text].alias("_text_to_count"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1]]
    schema = ", ".join(fields + [f"`{prefix}{c}` bigint" for c in COUNTS])
    return frame.mapInArrow(_append_counts(prefix), schema)


@dataclass(frozen=True)
class Rule:
    """Texts for which every condition (ratio, ``>`` or ``<=``, threshold) holds are of low quality."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {value:.6g}" for name, sign, value in self.conditions)

    def column(self, prefix: str = "") -> Column:
        out = F.lit(True)
        for name, sign, value in self.conditions:
            out = out & (ratio(name, prefix) > value if sign == ">" else ratio(name, prefix) <= value)
        return out


def ratio(name: str, prefix: str = "") -> Column:
    above, below = RATIOS[name]
    value = F.col(prefix + above).cast("double")
    return value if below is None else value / F.greatest(F.col(prefix + below), F.lit(1))


def _covers(rule: list, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for name, sign, value in rule:
        out &= x[name] > value if sign == ">" else x[name] <= value
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list:
    """Add the condition of highest information gain until only bad texts are covered."""
    rule: list = []
    inside = np.ones(len(bad), bool)
    while len(rule) < 4 and (~bad[inside]).any():
        base = np.log2(bad[inside].mean())
        best = (0.0, None)
        for name, values in x.items():
            own = values[inside]
            for value in np.unique(np.quantile(own, np.linspace(0, 1, 65)[:-1], method="lower")):
                above = own > value
                for sign, hit in ((">", above), ("<=", ~above)):
                    good_hits = (hit & bad[inside]).sum()
                    if good_hits:
                        gain = good_hits * (np.log2(good_hits / hit.sum()) - base)
                        best = max(best, (gain, (name, sign, float(value))), key=lambda g: g[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covers(rule[-1:], x)
    return rule


def _worth(rule: list, x: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covers(rule, x)
    return (bad[hit].sum() + 1) / (hit.sum() + 2)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 12, seed: int = 7) -> list[Rule]:
    """Ordered rules for the bad texts by sequential covering.

    A rule enters the list only if at least ``precision`` of what it covers
    among the texts held back from growing is bad, so good texts are kept.
    """
    rules: list[Rule] = []
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    for _ in range(most):
        grow, prune = left & ~held, left & held
        if not bad[grow].any() or not bad[prune].any():
            break
        held_x = {k: v[prune] for k, v in x.items()}
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow])
        while len(rule) > 1 and _worth(rule[:-1], held_x, bad[prune]) >= _worth(rule, held_x, bad[prune]):
            rule.pop()
        hit = _covers(rule, held_x) if rule else np.zeros(0, bool)
        if not rule or hit.sum() < 3 or bad[prune][hit].mean() < precision:
            break
        rules.append(Rule(tuple(rule)))
        left &= ~_covers(rule, x)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Rules from ``labels`` (doc_id, quality 0 or 1) and the labelled texts of ``docs`` (doc_id, text).

    At most ``max_labelled`` labels, chosen by a hash of the id, bound what
    reaches the driver: a row of eleven numbers for each.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = with_counts(texts, keep=["quality"]).select("quality", *[ratio(r).alias(r) for r in RATIOS]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules({r: rows[r].to_numpy(float) for r in RATIOS}, rows["quality"].to_numpy() == 0, **options)


def base_failed(prefix: str = "") -> Column:
    """Fixed limits: fewer than ten words, or over a fifth of the words in repeated passages."""
    words, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def failed_rule(rules: list[Rule], prefix: str = "") -> Column:
    """The number of the first rule that rejects a text, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.column(prefix), F.lit(number)).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``docs``: doc_id, its counts, ``base_failed``, ``failed_rule`` and ``kept``."""
    out = with_counts(docs, keep=["doc_id"])
    out = out.withColumn("base_failed", base_failed()).withColumn("failed_rule", failed_rule(rules))
    return out.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and every rule, with their columns unchanged."""
    prefix = "_quality_"
    counted = with_counts(docs, prefix=prefix)
    return counted.where(~base_failed(prefix) & failed_rule(rules, prefix).isNull()).select(*[f"`{c}`" for c in docs.columns])
