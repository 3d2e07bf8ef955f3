"""The main text of web pages: a recurrent network labels each block of text by its markup, its words and the blocks around it."""

from __future__ import annotations

import random
import re
import zlib
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import sample_rows
from panelkit.llm.recurrent import fit, label

# Elements that end a block of text where they start or end; all others run on in the line.
BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
                   "h3 h4 h5 h6 header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements without text to read.
UNREAD = frozenset("head iframe math noscript object script select style svg template textarea title".split())
NEVER_CLOSED = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be left out: each ends where one of the second list starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}}
# How pages mark the parts of a page: element names, and words of class, id and role after a dot.
MAIN_MARKS = ["article", "main", "div .article", "div .post", "div .content", "div .entry", "section .story", "div .article .body", "div .main"]
OTHER_MARKS = {
    "menu": ["nav", "div .nav", "ul .menu", "div .navigation", "div .breadcrumb", "div .navbar"],
    "header": ["header", "div .header", "div .masthead", "div .topbar"],
    "footer": ["footer", "div .footer", "div .copyright", "div .legal"],
    "sidebar": ["aside", "div .sidebar", "div .related", "div .widget", "div .recommended", "div .share"],
    "notice": ["div .cookie", "div .notice", "div .consent", "div .banner", "div .newsletter", "div .popup", "div .alert"],
    "advert": ["div .ad", "div .ads", "div .advert", "div .sponsored", "div .promo", "div .advertisement"],
    "form": ["form", "form .search", "form .login", "div .subscribe", "fieldset", "button"],
    "comments": ["div .comments", "section .comments", "ul .comment .list", "article .comment", "div .replies", "div .disqus"],
}
_SHARED_MARKS = {"div", "ul", "section", "article", ".list"}
MAIN_ELEMENTS = {"article", "main"}
OTHER_WORDS = {m for marks in OTHER_MARKS.values() for mark in marks for m in mark.split()} - _SHARED_MARKS

PATH_SIZE, WORD_SIZE = 128, 32
TRAINING_PAGES = 400
PIECE = 60  # blocks of a page that the network sees together in training
TRAINING_PIECES = 600


class _Page(HTMLParser):
    """Collects (path, text, characters in links) for each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.marks, self.blocks, self.text, self.linked, self.unread = [], [], [], [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        while self.open and tag in ENDED_BY.get(self._innermost(), ()):
            self._pop_to(self._innermost())
        if tag == "br":
            self.text.append(" ")
        if tag in NEVER_CLOSED:
            return
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        self.open.append(tag)
        self.marks.append((tag, *("." + w for w in re.findall("[a-z]+", words))))
        self.unread += tag in UNREAD

    def _innermost(self):
        """The innermost open element that can end by itself, if no other block is open inside it."""
        for tag in reversed(self.open):
            if tag in ENDED_BY:
                return tag
            if tag in BLOCKS:
                return None

    def _pop_to(self, tag):
        while True:
            last = self.open.pop()
            self.marks.pop()
            self.unread -= last in UNREAD
            if last == tag:
                return

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag in self.open:
            self._pop_to(tag)

    def handle_data(self, data):
        if not self.unread:
            self.text.append(data)
            if "a" in self.open:
                self.linked += len(data)

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(m for marks in self.marks for m in marks), text, self.linked))
        self.text, self.linked = [], 0


def read_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks of text of a page in its order: marks on the way from the root, text with single spaces, characters in links."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def _path_vector(path) -> np.ndarray:
    out = np.zeros(PATH_SIZE)
    out[[zlib.crc32(m.encode()) % PATH_SIZE for m in path]] = 1
    return out


def _text_vector(text: str, linked: int) -> np.ndarray:
    """Hashed words, scaled to length 1, and the length, the share in links and the share of full stops and commas."""
    words = text.lower().split()
    hashed = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in words])
    counts = np.bincount(hashed % WORD_SIZE, weights=1.0 - (hashed >> 16 & 1) * 2.0, minlength=WORD_SIZE)
    return np.concatenate([counts / max(np.linalg.norm(counts), 1), [
        np.log1p(len(text)) / 8, min(linked / len(text), 1), (text.count(".") + text.count(",")) / len(words)]])


def _marked_pieces(batches):
    """Pieces of pages that mark their article, with the label that the marks give to each block."""
    for batch in batches:
        rows = []
        for page, html in zip(batch["page"], batch["html"]):
            blocks = read_blocks(html)
            if any(MAIN_ELEMENTS & set(path) for path, _, _ in blocks):
                for at in range(0, len(blocks), PIECE):
                    piece = blocks[at:at + PIECE]
                    rows.append((page, at, [list(p) for p, _, _ in piece], [_text_vector(t, n).tolist() for _, t, n in piece]))
        yield pd.DataFrame(rows, columns=["page", "at", "paths", "texts"])


def _is_main(path) -> bool:
    return bool(MAIN_ELEMENTS & set(path)) and not OTHER_WORDS & set(path)


def _rebuilt(rng: random.Random, main: list, other: list) -> list:
    """(path, text vector, label) of a made-up page: an article from ``main`` in other markup, among other parts.

    Other parts take their texts from either side, since comments read like an article.
    """
    mark = lambda marks, inner: (*("html", "body", *rng.choice([(), ("div",), ("div", ".wrapper"), ("div", ".page")])), *rng.choice(marks).split(), inner)

    def part(name):
        texts = main if name == "comments" or not other or rng.random() < 0.3 else other
        marks = [rng.choice(OTHER_MARKS[name])]
        return [(mark(marks, rng.choice(["p", "li", "div", "a", "span"])), rng.choice(texts), 0) for _ in range(rng.randint(1, 5))]

    before = [b for name in rng.sample(["notice", "header", "menu", "advert", "form"], rng.randint(1, 4)) for b in part(name)]
    after = [b for name in rng.sample(["comments", "sidebar", "advert", "form", "footer"], rng.randint(1, 4)) for b in part(name)]
    way = mark([rng.choice(MAIN_MARKS)], "p")
    article = [((*way[:-1], rng.choice(["p", "p", "p", "h1", "h2", "li", "blockquote"])), text, 1) for text in main]
    if len(article) > 2 and rng.random() < 0.5:  # a part inside the article
        at = rng.randrange(1, len(article))
        article[at:at] = [((*way[:-1], *path[2:]), text, 0) for path, text, _ in part(rng.choice(["advert", "sidebar", "form", "comments"]))]
    return before + article + after


def train_extractor(pages: DataFrame, html: str = "html", seed: int = 42) -> dict | None:
    """Train the network on pages that mark their article, and on the same texts in the markup of other pages.

    At most TRAINING_PAGES pages are read for this and at most TRAINING_PIECES pieces of them,
    of up to PIECE blocks each, reach the driver. None if no page read marks an article.
    """
    chosen = sample_rows(pages.select(F.col(html).alias("html")).where("html is not null"), TRAINING_PAGES, "html")
    pieces = (chosen.select(F.xxhash64("html").alias("page"), "html").mapInPandas(
        _marked_pieces, "page long, at int, paths array<array<string>>, texts array<array<double>>")
        .orderBy(F.xxhash64("page", "at"), "page", "at").limit(TRAINING_PIECES).collect())
    if not pieces:
        return None
    rng, examples = random.Random(seed), []
    other = [t for p in pieces for path, t in zip(p["paths"], p["texts"]) if not _is_main(path)]
    for piece in pieces:
        blocks = [(path, text, int(_is_main(path))) for path, text in zip(piece["paths"], piece["texts"])]
        main = [text for _, text, is_main in blocks if is_main]
        examples.append(blocks)
        if main:
            examples += [_rebuilt(rng, main[:rng.randint(1, len(main))], other) for _ in range(2)]
    return fit([(np.array([np.concatenate([_path_vector(p), t]) for p, t, _ in blocks]), np.array([y for _, _, y in blocks]))
                for blocks in examples], seed)


def extract_text(pages: DataFrame, model: dict | None, html: str = "html", out: str = "main_text") -> DataFrame:
    """Add the main text of each page: the blocks that the network takes for its article, joined by blank lines.

    The network reads all blocks of a page in both directions before it labels one. Character references are
    decoded and white space inside a block becomes one space. Null and empty pages, pages without
    text, and all pages without a model give an empty text. Repeated rows are kept, and so are other columns.
    """
    def texts(column: pd.Series) -> pd.Series:
        paths, found = {}, []
        for start in range(0, len(column), 500):
            read = [read_blocks(page) for page in column.iloc[start:start + 500]]
            blocks = [b for page in read for b in page]
            if not blocks or model is None:
                found += [""] * len(read)
                continue
            x = np.empty((len(blocks), PATH_SIZE + WORD_SIZE + 3))
            for i, (path, text, linked) in enumerate(blocks):
                if path not in paths:
                    paths[path] = _path_vector(path)
                x[i, :PATH_SIZE], x[i, PATH_SIZE:] = paths[path], _text_vector(text, linked)
            chances = iter(label(model, x, [len(page) for page in read]))
            found += ["\n\n".join([text for _, text, _ in page if next(chances) >= 0.5]) for page in read]
        return pd.Series(found, dtype=object)

    return pages.withColumn(out, F.pandas_udf(texts, "string")(F.col(html)))
