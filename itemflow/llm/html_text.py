"""The main text of web pages.

A page is read into the tree of its elements. Boosted trees tell for each
element how likely it holds text of the article, from its tag and attributes, those around it,
and the amount and density of text in it and beside it. The elements to keep are then
chosen together: one is kept only within kept ones, so the choice with the highest
sum of log-odds never contradicts itself. The trees are fitted on composed pages
of known layout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.boosted_trees import BoostedTrees
from itemflow.llm.common import text_of
from itemflow.llm.page_layouts import training_pages

# A comment, a tag with its attributes, another declaration, or a tag that the page's end cuts off.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[!?/a-zA-Z][^>]*+(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile("[A-Z]?[a-z]+")

#: Elements whose text is never shown in the page or belongs to a form.
_SKIPPED = {t: re.compile(f"</{t}", re.I) for t in "script style title textarea select button noscript iframe template svg object".split()}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCKS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
_IS_BLOCK = frozenset(_BLOCKS)
#: Start tags that end an open element of these kinds, up to the element that holds them.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_ENDS |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Page:
    """Elements in page order, each with the number after its last descendant, and the text between tags."""

    def __init__(self, html: str, names: dict[str, int]):
        # Element 0 is the page itself. Marks: a bit for the tag and one for each known name in the attributes.
        self.parent, self.end, self.depth, self.marks, self.around, self.main = [0], [0], [0], [0], [0], [False]
        self.parts: list[tuple[int, int, str, bool]] = []  # element, block, text, in a link
        self._open = [("", 0)]
        self._counts: Counter[str] = Counter()
        block = at = links = 0
        while True:
            found = _MARKUP.search(html, at)
            text = html[at : found.start() if found else len(html)]
            if text and not text.isspace():
                self.parts.append((self._open[-1][1], block, unescape(text) if "&" in text else text, links > 0))
            elif text and self.parts:
                self.parts.append((self._open[-1][1], block, " ", False))
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if tag == "br":
                self.parts.append((self._open[-1][1], block, " ", False))
            if not tag or tag in _VOID - {"hr"}:
                continue
            block += tag in _IS_BLOCK
            if found[1]:
                links -= tag == "a" and links > 0
                self._close({tag}, ())
            elif tag in _SKIPPED:
                close = _SKIPPED[tag].search(html, at)
                at = close.start() if close else len(html)
            else:
                links += tag == "a"
                if tag != "hr":
                    self._start(tag, found[3], names)
        self._pop(0)

    def _start(self, tag: str, attributes: str, names: dict[str, int]) -> None:
        is_block = tag in _IS_BLOCK
        if is_block:
            self._close({"p"}, {"td", "th", "caption"})
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        marks = names.get("<" + tag, 0)
        if attributes and not attributes.isspace():
            for value in _NAMES.findall(attributes):
                for name in _NAME.findall("".join(value)):
                    marks |= names.get(name.lower(), 0)
        elif not is_block:
            return
        if is_block or marks:
            parent = self._open[-1][1]
            self._open.append((tag, len(self.parent)))
            self._counts[tag] += 1
            self.parent.append(parent)
            self.end.append(0)
            self.depth.append(len(self._open) - 1)
            self.marks.append(marks)
            self.around.append(self.marks[parent] | self.around[parent])
            self.main.append("data-main" in attributes)

    def _close(self, tags: set[str], within: set[str] | tuple) -> None:
        """End the innermost open element of the given kinds, unless one that limits the search lies inside it."""
        if not any(self._counts[t] for t in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                return self._pop(i)
            if self._open[i][0] in within:
                return

    def _pop(self, first: int) -> None:
        for tag, i in self._open[first:]:
            self.end[i] = len(self.parent)
            self._counts[tag] -= 1
        del self._open[first:]


_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_SIZES = np.array([1, 4, 10, 25, 60, 150, 400, 1000, 3000])
_FEW = np.array([1, 2, 3, 5, 8, 13])


def _tests(pages: list[Page], n_names: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tests of all elements of all pages, and each one's parent and depth; numbers run over all pages."""
    sizes = [len(p.parent) for p in pages]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    gather = lambda name: np.array([v for p in pages for v in getattr(p, name)], np.int64)
    parent, end, depth = gather("parent") + first, gather("end") + first, gather("depth")
    n = len(parent)
    own = np.zeros((5, n + 1), np.int64)  # characters, those in links, stops, parts of text, elements
    own[4, :-1] = 1
    rows = [(i + at, len(t), len(t) * link, t.count(".") + t.count(","), t != " ") for p, i in zip(pages, np.cumsum(sizes) - sizes) for at, _, t, link in p.parts]
    if rows:
        at, *values = np.array(rows, np.int64).T
        for k, v in enumerate(values):
            own[k] += np.bincount(at, v, n + 1).astype(np.int64)
    before = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(own[:, :-1], 1)], 1)
    inside = before[:, end] - before[:, :n]
    chars, links, stops, parts, elements = inside
    page_chars, siblings = chars[first], np.bincount(parent, minlength=n)[parent]
    order = np.arange(n) - parent
    share = lambda a, b: a / np.maximum(b, 1)
    numbers = [
        (share(links, chars), _STEPS),
        (share(chars, page_chars), _STEPS),
        (share(before[0, :n] - before[0, first], page_chars), _STEPS),
        (share(20 * stops, chars), _STEPS),
        (share(chars, chars[parent]), _STEPS),
        (share(links[parent], chars[parent]), _STEPS),
        (chars, _SIZES),
        (own[0, :n], _SIZES),
        (share(chars, elements), _SIZES),
        (share(chars[parent] - chars, siblings - 1), _SIZES),
        (share(chars, parts), _SIZES),
        (depth, _FEW),
        (siblings, _FEW),
        (order, _FEW),
    ]
    width = -(-n_names // 8)
    bits = lambda name: np.unpackbits(np.frombuffer(b"".join(m.to_bytes(width, "little") for p in pages for m in getattr(p, name)), np.uint8).reshape(n, width), 1, bitorder="little")
    return np.concatenate([*(v[:, None] >= steps for v, steps in numbers), bits("marks"), bits("around")], 1).astype(np.uint8), parent, depth


class Extractor:
    """Fitted trees with the tags and attribute names that they know."""

    def __init__(self, n_pages: int = 2500, seed: int = 1, least_pages: int = 5):
        html = training_pages(n_pages, seed)
        seen = Counter(w.lower() for h in html for w in {x for v in _NAMES.findall(h) for x in _NAME.findall("".join(v))})
        known = [*("<" + t for t in _BLOCKS), *sorted(w for w, n in seen.items() if n >= least_pages)]
        self.names = {name: 1 << i for i, name in enumerate(known)}
        pages = [Page(h, self.names) for h in html]
        tests, parent, depth = _tests(pages, len(known))
        label = np.array([m for p in pages for m in p.main])
        for level in range(depth.max(), 0, -1):  # what holds article text somewhere is to be kept
            np.logical_or.at(label, parent[depth == level], label[depth == level])
        real = depth > 0
        self.trees = BoostedTrees().fit(tests[real], label[real])

    def texts(self, htmls: list[str]) -> list[str]:
        """Main text of each page."""
        pages = [Page(h, self.names) for h in htmls]
        if not pages:
            return []
        tests, parent, depth = _tests(pages, len(self.names))
        value = np.clip(self.trees.log_odds(tests), -6, 6).astype(np.float64)
        by_depth = np.argsort(depth, kind="stable")
        levels = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])
        # From the leaves up: what an element and the best choice below it add if it is kept.
        for level in levels[:0:-1]:
            np.add.at(value, parent[level], np.maximum(value[level], 0))
        keep = value > 0
        keep[levels[0]] = True
        for level in levels[1:]:
            keep[level] &= keep[parent[level]]
        out, first, keep = [], 0, keep.tolist()
        for page in pages:
            blocks: dict[int, list[str]] = {}
            for at, block, text, _ in page.parts:
                if keep[first + at]:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join("".join(b).split()) for b in blocks.values())
            out.append("\n".join(line for line in lines if line))
            first += len(page.parent)
        return out


def _extract(extractor: Extractor, run_bytes: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, at = batch.column(2), 0
            while at < batch.num_rows:
                n = 1
                while at + n < batch.num_rows and n < 500 and html.slice(at, n + 1).nbytes < run_bytes:
                    n += 1
                texts = extractor.texts(html.slice(at, n).to_pylist())
                columns = [batch.column(0).slice(at, n), batch.column(1).slice(at, n), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])
                at += n

    return extract


def main_texts(pages: DataFrame, run_bytes: int = 4_000_000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars (characters of the text).

    The text is the article's blocks in page order, joined by line breaks; white space
    inside a block is one space and character references are decoded. Menus,
    headers, footers, side boxes, notices, adverts, forms, scripts and comments are left
    out. Null and empty pages, and pages without an article, have an empty text; text
    outside all elements is kept. Repeated rows each give a row. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_of(html_col).alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_extract(Extractor(), run_bytes), f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
