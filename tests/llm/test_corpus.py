"""Each corpus operator against a brute-force version, an exact round trip or the original library, on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import (
    decontamination,
    line_dedup,
    page_wrappers,
    personal_data,
    piece_transducer,
    quality_classifier,
    quality_rules,
    shards,
    simhash,
    token_records,
)
from ledgerline.operators import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, _document string, shard string, n_words int"


def _texts() -> list[str | None]:
    make = random.Random(5)
    word = lambda: "".join(make.choice("abdeginorstéß") for _ in range(make.randint(1, 7)))
    page = lambda n: " ".join(word() for _ in range(n))
    long = page(400)
    copies = [long, long, long.replace(" ", "  ", 3), long + " end", long.upper(), "\n".join([page(30)] * 4)]
    return [None, "", " \n\t", "one", "two words", "Üb #*$ a\x0bb", "x" * 5000, "\n\n", *copies, *[page(60) + "\n" + page(9) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a null id, and extra columns whose names clash with the operators' own."""
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here at all", "x", "y", 1)], SCHEMA)


def test_counts_match_plain_python(docs):
    for row in quality_rules.judge(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), []).collect():
        text = _texts()[row.doc_id] or ""
        words = WORDS.findall(text)
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rules_find_the_bad_texts():
    draw = np.random.default_rng(1)
    x = {"a": draw.random(3000), "b": draw.random(3000)}
    bad = (x["a"] > 0.8) | (x["b"] <= 0.1)
    rules = quality_rules.learn_rules(x, bad)
    hit = np.any([quality_rules._covers(list(r.conditions), x) for r in rules], axis=0)
    assert (hit == bad).mean() > 0.97


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


@pytest.mark.parametrize("crowd", [0, 50])
def test_all_near_fingerprints_are_linked(spark, crowd):
    make = random.Random(2)
    values = [make.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << make.randrange(64)) ^ (1 << make.randrange(64)) for v in values for _ in range(4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    group = {v: v for v in values}
    for _ in values:
        least = {v: min(group[w] for w in values if near(v, w)) for v in values}
        if least == group:
            break
        group = least
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.link_fingerprints(prints, crowd=crowd)
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert {v: found.get(v, v) for v in values} == group


def test_one_document_of_each_group_stays(docs):
    groups = {r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(g for g in groups if g is not None)


def test_leaks_are_found_and_clean_documents_stay(spark, docs):
    items = [(1, _texts()[-1]), (2, "short one"), (3, None), (4, "a b c d e f g never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(len(_texts()) - 1, 1, 1.0)]
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 1
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_exact_spans_match_the_plain_patterns():
    make = random.Random(3)
    bits = ["1", "4539", "578763621486", ".", "-", " ", "@", "a", "b.c", "+", "(", "12.34.56.78", "555", "é", "0"]
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(3000):
        text = "".join(make.choice(bits) for _ in range(make.randint(0, 14)))
        spans = personal_data.exact_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in re.finditer(email, text)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [m.span() for m in re.finditer(ip, text) if max(map(int, m[0].split("."))) < 256]


def test_main_text_of_unlike_pages(spark):
    pages = [
        (1, "http://a/1", "<nav>menu</nav><article><h1>T &amp; U</h1><p>a <b>b</b>c\n d<div class='ad'>buy</div></article><footer>f</footer>"),
        (2, "http://b/1", "<div class=sidebar>s</div><div><p>only<br>text</p></div><div id='comments'>no</div><script>x<p>"),
        (3, None, None),
        (4, "", ""),
    ]
    got = page_wrappers.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "T & U a bc d", 2: "only text", 3: "", 4: ""}


def test_shards_are_even_and_gapless(docs):
    rows = shards.shard_by_size(docs, shards=3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shards.shard_by_size(docs.limit(0)).count() == 0


def test_lines_stay_once(docs):
    out = line_dedup.dedup_lines(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    lines = lambda rows: [x for r in rows if r.text for x in r.text.split("\n") if len(x) >= 20]
    left = lines(out.collect())
    assert len(left) == len(set(left)) and set(x[:40].lower() for x in left) >= {x[:40].lower() for x in lines(docs.collect()) if "  " not in x}
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def _linked(spark, lines: list[str]) -> dict[str, int]:
    """The group of each line that near copies join to another."""
    rows = spark.createDataFrame(list(enumerate(lines)), "hash bigint, line string")
    return {lines[r.node]: r.component for r in components.connected_components(line_dedup.link_lines(rows, 0.8)).collect()}


def test_near_copies_around_a_shared_passage_are_found(spark):
    make = random.Random(6)
    word = lambda: "".join(make.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    passage = " ".join(word() for _ in range(12))
    lines = [f"{passage} {' '.join(word() for _ in range(6))}" for _ in range(400)]
    copies = [line[:-1] + "#" for line in lines]
    groups = _linked(spark, lines + copies)
    found = sum(line in groups and groups[line] == groups.get(copy) for line, copy in zip(lines, copies))
    assert found >= 396 and len(set(groups.values())) >= 396


def test_near_lines_without_spaces_or_of_unlike_length_are_found(spark):
    make = random.Random(7)
    unspaced = ["".join(chr(make.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(20)]
    pairs = [(line, line[:-2] + "xy") for line in unspaced] + [("abcdefghij" * 3, "abcdefghij" * 12)]
    groups = _linked(spark, [line for pair in pairs for line in pair])
    assert all(a in groups and groups[a] == groups.get(b) for a, b in pairs)


def test_classifier_on_held_out_texts():
    make = random.Random(4)
    texts = [" ".join(make.choice(["###$$", "%%%&", "ab"] if i % 2 else ["the", "ab", "river"]) for _ in range(30)) for i in range(300)]
    model = quality_classifier.train(texts[:200], np.array([1 - i % 2 for i in range(200)]))
    import pyarrow as pa

    scores = model.scores(pa.array([*texts[200:], None, ""]))
    assert all((s > 0.5) == (i % 2 == 0) for i, s in enumerate(scores[:100])) and 0 < scores[-1] < 1


def test_token_records_match_the_library(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_records.write_token_records(docs, str(tmp_path), path)
    rows = sorted(token_records.read_token_records(spark, str(tmp_path), files).collect(), key=lambda r: r.start)
    known = [r for r in rows if r.doc_id is not None]
    assert [r.doc_id for r in known] == sorted(r.doc_id for r in known) and len(rows) == docs.count()
    for row in known:
        ids = [*library.encode(_texts()[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
    with pytest.raises(ValueError):
        token_records.unframe(token_records.frame(b"abcd")[:-1] + b"\0")


def test_pieces_match_the_library_and_come_back(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_transducer.encode_pieces(docs, path)
    for row in encoded.where("doc_id is not null").collect():
        assert row.ids == library.encode(_texts()[row.doc_id] or "") and row.restored
    back = {r.doc_id: r.text for r in piece_transducer.decode_pieces(encoded, path).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(_texts()))
