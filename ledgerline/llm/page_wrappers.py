"""Main text of web pages by wrappers inferred for each host.

Pages of a host come from one template.  A wrapper tells what that template holds:
the boxes (divisions, sections, lists and tables) that come with every page, and
the ids that the pages share.  It is inferred by aligning the trees of all pages:
boxes within the same elements and after the same kind of element share a place,
and elements nested in their like count as one.  Where nearly all unlike pages hold
the same in a place, such as an invitation to sign up, the box is part of the template.

Main text is what stands in the article, if the page marks one, else on the whole
page, without menus, headers, footers, sidebars, notices, adverts, forms, comments
and the host's template boxes.  These are told by their element or class.  An id
counts only if many of the host's pages have it or if it can't be meant otherwise,
and a heading's names never do.
A text on its own is never dropped for being on other pages too.  A page of nothing
but template boxes keeps them.

Every page counts, copies of one page once: pages are told apart by the longest
texts before and after a box.  Spark counts, so a host may have any number of pages.
A null or empty page gives an empty text.  A null address counts as a host of its
own.  Repeated rows give equal texts.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import ensure_checkpoint_dir

#: A box is part of the template if so many unlike pages hold the same in its place, and that share of those with one.
REPEATS, SHARE = 3, 0.75
_KEYS = 1 << 63
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|[^<]+|<",
    re.S | re.I,
)
_NAME = re.compile(r"""(?i)\b(class|role|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
#: Elements without an end tag, and elements that don't part words.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that group others.
BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "details", "fieldset", "center"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, and words in their names, that hold no main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog", "iframe", "object"}
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsored promo banner cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside footer comment comments disqus replies related share social widget".split()
)
#: Ids that can't be meant otherwise.
PLAIN_IDS = {"comments", "disqus_thread", "sidebar", "navigation"}
#: Names of the page's own header; an article's header holds its title.
PAGE_HEADER = {"header", "masthead", "site-header", "page-header", "top-header"}


@dataclass
class Page:
    """A page's structure: its texts, its boxes, and its elements' ids.

    A text has its kind (``#main``, ``#aside`` or ``#text``), its pieces and the
    box around it, -1 for none.  A box has its place in the tree and the box around it.
    """

    texts: list[tuple[str, list[str], int]] = field(default_factory=list)
    boxes: list[tuple[int, int]] = field(default_factory=list)
    ids: set[str] = field(default_factory=set)

    @cached_property
    def keys(self) -> list[int]:
        """A hash of each text without regard to white space, 0 for what is aside."""
        return [0 if kind == "#aside" else text_key("".join(pieces)) for kind, pieces, _ in self.texts]


def _names(attributes: str, common_ids: frozenset[str], ids: set[str]) -> tuple[set[str], set[str]]:
    """An element's names that count, and the words in them; its ids go to ``ids``."""
    whole: set[str] = set()
    for kind, *value in _NAME.findall(attributes):
        names = "".join(value).lower().split()
        if kind.lower() == "id":
            ids.update(names)
            names = [name for name in names if name in common_ids or name in PLAIN_IDS]
        whole.update(names)
    return whole, {word for name in whole for word in re.split("[_-]", name)}


def read_page(source: str, common_ids: frozenset[str] = frozenset()) -> Page:
    """The page's structure; ``common_ids`` are ids that the host's pages share."""
    page = Page()
    # Element, within the article, within something aside, box, hash of the elements down to it.
    stack: list[tuple[str, bool, bool, int, int]] = []
    before = [""]  # the latest part of each open element
    opened: Counter = Counter()
    new = True
    for token in _TOKEN.finditer(source):
        name = token[3]
        if name is None:
            own = token[0]
            if token[1] or own[0] == "<" and len(own) > 1:
                continue
            _, main, aside, box, _ = stack[-1] if stack else ("", False, False, -1, 0)
            kind = "#aside" if aside else "#main" if main else "#text"
            if not new and page.texts[-1][0] == kind:
                page.texts[-1][1].append(own)
            elif own.strip():
                page.texts.append((kind, [own], box))
                new = False
            continue
        name = name.lower()
        if name not in INLINE:
            new = True
        if token[2]:
            while opened[name]:
                last = stack.pop()[0]
                before.pop()
                opened[last] -= 1
                if last == name:
                    break
            continue
        if name in VOID or token[4].endswith("/"):
            continue
        around, main, aside, box, path = stack[-1] if stack else ("", False, False, -1, 0)
        whole, words = _names(token[4], common_ids, page.ids) if token[4] else (set(), set())
        if name not in ("html", "body", "article", "main", *HEADINGS):
            aside = aside or bool(words & ASIDE_NAMES) or not main and bool(whole & PAGE_HEADER) or name in ASIDE and not (main and name == "header")
        if name in BOXES:
            page.boxes.append((crc32(f"{before[-1]} {name}".encode("utf-8", "replace"), path), box))
            box = len(page.boxes) - 1
        if name not in INLINE:
            before[-1] = name
            path = path if name == around else crc32(name.encode("utf-8", "replace"), path)
        stack.append((name, main or name in ("article", "main") or "main" in words, aside, box, path))
        before.append("")
        opened[name] += 1
    return page


def text_key(text: str) -> int:
    """A 63-bit hash of the text without regard to white space."""
    return int.from_bytes(blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=8).digest(), "little") >> 1


def box_keys(page: Page) -> list[int]:
    """A hash of all texts in each box, 0 if it has none."""
    keys = [0] * len(page.boxes)
    for key, (kind, _, box) in zip(page.keys, page.texts):
        if box >= 0 and kind != "#aside":
            keys[box] = (keys[box] * 31 + key) % _KEYS
    for box in reversed(range(len(keys))):
        around = page.boxes[box][1]
        if around >= 0 and keys[box]:
            keys[around] = (keys[around] + keys[box] * 37) % _KEYS
    return keys


def _longest(page: Page, order: range) -> list[int]:
    """For each number of texts taken in that order, the key of the longest one so far."""
    keys, most = [0], -1
    for i in order:
        size = sum(map(len, page.texts[i][1])) if page.keys[i] else -1
        keys.append(page.keys[i] if size > most else keys[-1])
        most = max(most, size)
    return keys


def outline(source: str) -> Iterator[tuple[int | None, int | None, str | None, int]]:
    """(place, key, name, rest) of what a page may share with others: its boxes by place and key, its ids by name.

    The page itself comes as an empty name.  ``rest`` tells unlike pages apart.
    """
    page = read_page(source)
    n = len(page.texts)
    first, last = [n] * len(page.boxes), [0] * len(page.boxes)  # the texts in each box
    for i, (_, _, box) in enumerate(page.texts):
        if box >= 0:
            first[box], last[box] = min(first[box], i), i + 1
    for box in reversed(range(len(page.boxes))):
        around = page.boxes[box][1]
        if around >= 0:
            first[around], last[around] = min(first[around], first[box]), max(last[around], last[box])
    before, after = _longest(page, range(n)), _longest(page, range(n - 1, -1, -1))
    for box, key in enumerate(box_keys(page)):
        if key:
            yield page.boxes[box][0], key, None, (before[first[box]] * 31 + after[n - last[box]]) % _KEYS
    whole = 0
    for key in page.keys:
        whole = (whole * 31 + key) % _KEYS
    for name in ["", *page.ids]:
        yield None, None, name, whole


def extract(source: str, template: dict | None = None) -> str:
    """The page's main text: references decoded, white space made single spaces.

    ``template`` holds the host's common ``ids`` and the keys of its template ``boxes``.
    """
    page = read_page(source, template["ids"] if template else frozenset())
    wanted = "#main" if any(kind == "#main" for kind, _, _ in page.texts) else "#text"
    found = [text for text in page.texts if text[0] == wanted]
    kept = found
    if template and template["boxes"]:
        gone: list[bool] = []
        for key, (_, around) in zip(box_keys(page), page.boxes):
            gone.append(key in template["boxes"] or around >= 0 and gone[around])
        kept = [text for text in found if text[2] < 0 or not gone[text[2]]]
    return " ".join(" ".join(html.unescape("".join(pieces)) for _, pieces, _ in kept or found).split())


def host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)), F.lit(""))


def infer_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for each host of ``pages`` (url, html); template is JSON."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64())
        for batch in batches:
            found = [(name.as_py(), *part) for name, page in zip(*batch.columns) for part in outline(page.as_py())]
            columns = list(zip(*found)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "place", "key", "name", "rest"])

    rows = pages.where("html is not null").select(host("url").alias("host"), "html")
    parts = rows.mapInArrow(outlines, "host string, place bigint, key bigint, name string, rest bigint").distinct()
    counts = parts.groupBy("host", "place", "name", "key").agg(F.count("*").alias("n"))
    most = counts.groupBy("host", "place", "name").agg(F.max("n").alias("n"), F.sum("n").alias("all"), F.max_by("key", "n").alias("key"))
    is_template = (F.col("n") >= REPEATS) & (F.col("n") >= SHARE * F.col("all"))
    shared = most.where(F.when(F.col("name").isNull(), is_template).otherwise((F.col("n") > 1) | (F.col("name") == ""))).checkpoint()

    total = shared.where("name = ''").select("host", F.col("n").alias("pages"))
    ids = shared.where("name <> ''").join(total, "host").where("2 * n >= pages").select("host", "key", "name")
    hosts = total.select("host", F.lit(None).alias("key"), F.lit(None).alias("name"))
    found = shared.where("name is null").select("host", "key", "name").union(ids).union(hosts)
    template = F.struct(F.sort_array(F.collect_set("key")).alias("boxes"), F.sort_array(F.collect_set("name")).alias("ids"))
    return found.groupBy("host").agg(F.to_json(template).alias("template"))


class _Parsed(dict):
    """Templates by their JSON; started afresh when large."""

    def __missing__(self, key: str | None):
        if len(self) > 1000:
            self.clear()
        self[key] = {name: frozenset(values) for name, values in json.loads(key).items()} if key else None
        return self[key]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html)."""
    ensure_checkpoint_dir(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Parsed()
        for batch in batches:
            texts = [extract(page or "", templates[template]) for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", host("url").alias("host")).join(infer_templates(pages).checkpoint(), "host", "left")
    rows = rows.select("page_id", "url", "html", "template")
    return rows.mapInArrow(run, f"page_id {rows.schema[0].dataType.simpleString()}, url string, text string")
