"""The main text of web pages, by a linear-chain conditional random field over a page's blocks.

A page's blocks are the stretches of text between block-level tags, in page order. Each has features of its
ancestors (tags, class and id words) and of its text (length, links, punctuation). The field scores the two
labels of every block and of every pair of neighbours, and Viterbi's algorithm finds the best labelling.

It learns from two kinds of labelled pages: a few written out below, and pages of the corpus whose markup says
what the article is. The latter are learnt a second time without those telling tags, so that the model also
reads pages that lack them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SKIPPED = {"script", "style", "head", "template", "noscript", "svg", "iframe", "select", "textarea", "button"}
BLOCK_TAGS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
              "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre",
              "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "form", "dialog"}
#: Training pages written for this model, with invented text: <i> marks blocks that belong to the article.
_WRITTEN = [
    '<div class="menu"><a>Home</a></div><div class="content"><h1><i>Title of it</i></h1><p><i>A first long paragraph, with commas and an end.</i></p>'
    '<p><i>Another sentence of the same text.</i></p></div><div class="comments"><p>Great read, thanks!</p><p>I do not agree with this at all.</p></div>',
    '<header class="header"><p>Daily news, all day long.</p></header><main><h2><i>Heading</i></h2><p><i>Some text that the reader came for.</i></p>'
    '<aside class="sidebar"><p>Most read this week.</p></aside><p><i>The text goes on here.</i></p><ul><li><i>one point of a list</i></li></ul></main>'
    '<footer class="footer"><p>All rights reserved.</p></footer>',
    '<div id="cookie" class="notice banner"><p>We use cookies to improve this site.</p></div><article><h1><i>Name</i></h1><div class="ad advert promo sponsored">'
    '<p>Buy one now, and get one free.</p></div><p><i>What happened, and why it did.</i></p><form class="newsletter subscribe"><p>Leave your address here.</p></form>'
    '<p><i>Short end.</i></p><section class="comments comment"><p>First!</p><div class="comment reply"><p>This was a good article, I think.</p></div></section></article>',
    '<nav class="nav breadcrumb"><ul><li><a>News</a></li><li><a>Sport</a></li></ul></nav><article><p><i>Only a line.</i></p></article>'
    '<div class="related share social"><a>Read this too</a></div>',
    '<p><i>A page without any other tags holds only its text.</i></p>', '<i>Plain text</i>', '<i>A short note without tags, and that is all of it.</i>',
    '<body><p><i>One short paragraph.</i></p></body>', '<html><body><article><p><i>Closed today.</i></p></article></body></html>',
    '<article><h1><i>Packing list</i></h1><p><i>Take these along:</i></p><ul><li><i>a tent</i></li><li><i>two warm blankets</i></li><li><i>water</i></li></ul>'
    '<ol><li><i>Open the tent</i></li><li><i>Sleep</i></li></ol><figure><img><figcaption><i>The tent at night</i></figcaption></figure><p><i>Come back by noon.</i></p></article>',
    '<nav><ul><li><a>Start</a></li><li><a>Maps</a></li></ul></nav><div><h2><i>Bread</i></h2><ul><li><i>flour</i></li><li><i>salt and water</i></li></ul><table><tr><td><i>Oven</i></td><td><i>220 degrees</i></td></tr></table>'
    '<blockquote><p><i>The best bread I ever had.</i></p></blockquote></div><footer><ul><li><a>Imprint</a></li></ul></footer>',
    '<article><p><i>The bridge opens in May, after two years of work.</i></p><aside><p>Related: all bridges of the region.</p><ul><li><a>More bridges</a></li></ul></aside>'
    '<p><i>Cars may use it from June on.</i></p><form><label>Your address</label><p>Get our letter every week.</p></form><p><i>Cyclists have a lane of their own.</i></p></article>',
    '<main><h1><i>Harvest</i></h1><p><i>It rained a lot, so the apples are large.</i></p><figure><figcaption><i>Apples in a basket</i></figcaption></figure></main>'
    '<section id="responses" class="discussion thread"><h3>3 responses</h3><div><p>My apples are small this year.</p></div><div><p>Same here, sadly.</p></div></section>',
    '<div id="page"><div id="top"><a>Home</a> <a>About</a></div><div id="text"><h1><i>Snow</i></h1><p><i>Snow fell in the night, and the roads are closed.</i></p><ul><li><i>Stay at home</i></li></ul></div>'
    '<div id="disqus_thread" class="replies feedback"><p>Thank you for the warning!</p><p>It is still snowing here.</p></div><div id="bottom">© Valley news</div></div>',
    '<header><p>News from the coast.</p></header><nav><p>All topics</p></nav><article><p><i>The lighthouse is dark tonight.</i></p></article><footer><p>Written by the coast office.</p></footer>',
    '<article><h1><i>Foxes</i></h1><p><i>Foxes live in the city too, where they find food.</i></p><div class="replies"><p>One lives in my garden.</p></div></article>',
    '<article><h1><i>Trams</i></h1><p><i>A new line opens, with ten stops.</i></p><ul class="discussion"><li><p>At last!</p></li><li><p>It took them long enough.</p></li></ul></article>',
]
#: Times that each written page counts. Most pages of a corpus may share one layout, which would outweigh all others.
WRITTEN_WEIGHT = 10


@dataclass
class Block:
    text: str
    linked: int
    tag: str
    ancestors: frozenset[str]
    words: frozenset[str]
    marked: bool = field(default=False)


class _Blocks(HTMLParser):
    """Collects the blocks of a page; a missing end tag ends with its parent, and a <p> ends the one before."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.skipping, self.marked = 0, 0, False

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            tags = [t for t, _ in self.open]
            self.found.append(Block(text, self.linked, next((t for t in reversed(tags) if t in BLOCK_TAGS), ""), frozenset(tags),
                                    frozenset().union(*(w for _, w in self.open)), self.marked))
        self.parts, self.linked, self.marked = [], 0, False

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.skipping -= sum(t in SKIPPED for t, _ in self.open[k:])
                del self.open[k:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self.skipping and tag == "body":  # a head that was never closed
                self._close("head")
            if any(t == "p" for t, _ in self.open):
                self._close("p")
        if tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            words = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()) if attrs else ()
            self.open.append((tag, frozenset(words)))
            self.skipping += tag in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            tags = [t for t, _ in self.open]
            self.linked += len(data) if "a" in tags else 0
            self.marked |= "i" in tags


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page: references decoded, white space made single spaces, none empty."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.found


def _features(page: list[Block], landmarks: bool = True) -> list[list[str]]:
    hidden = set() if landmarks else ARTICLE_TAGS | OTHER_TAGS
    out = []
    for k, block in enumerate(page):
        size = len(block.text)
        out.append(["any", f"size {size.bit_length()}", f"links {4 * block.linked // size}", f"end {block.text[-1] in '.!?:;\"'}",
                    f"place {min(k, 3)}", f"place {max(k - len(page), -3)}", f"sign {'©' in block.text}",
                    *(f"tag {t}" for t in [block.tag] if t not in hidden), *(f"in {t}" for t in block.ancestors - hidden), *(f"word {w}" for w in block.words)])
    return out


class PageField:
    """The conditional random field: weights of (feature, label) and of (label, next label)."""

    def __init__(self, pages: list[tuple[list[list[str]], list[bool]]], steps: int = 120, rate: float = 0.3, decay: float = 1e-3):
        self.index = {f: k for k, f in enumerate(sorted({f for page, _ in pages for block in page for f in block}))}
        self.weights, self.moves = np.zeros((len(self.index), 2)), np.zeros((2, 2))
        longest = max(len(page) for page, _ in pages)
        n = len(pages)
        inside, labels = np.zeros((n, longest), bool), np.zeros((n, longest), int)
        at, which = [], []
        for i, (page, marks) in enumerate(pages):
            inside[i, :len(page)], labels[i, :len(page)] = True, marks
            for t, block in enumerate(page):
                at += [i * longest + t] * len(block)
                which += [self.index[f] for f in block]
        at, which = np.array(at), np.array(which)
        truth = np.eye(2)[labels] * inside[..., None]
        true_moves = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(steps):  # gradient ascent on the labels' log-likelihood
            scores = np.stack([np.bincount(at, self.weights[which, y], n * longest) for y in (0, 1)], axis=1).reshape(n, longest, 2)
            posterior, moved = self._posteriors(scores, inside)
            missing = (truth - posterior).reshape(-1, 2)
            slope = np.stack([np.bincount(which, missing[at, y], len(self.index)) for y in (0, 1)], axis=1)
            for value, up, square in ((self.weights, slope / n - decay * self.weights, squares[0]), (self.moves, (true_moves - moved) / n - decay * self.moves, squares[1])):
                square += up ** 2
                value += rate * up / np.sqrt(square)

    def _posteriors(self, scores: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every block and expected label pairs, by the forward-backward recursion."""
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        step, longest = np.exp(self.moves), scores.shape[1]
        forward, back = np.zeros_like(emit), np.ones_like(emit)
        for t in range(longest):
            forward[:, t] = emit[:, t] * (forward[:, t - 1] @ step if t else 1)
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            ahead = (emit[:, t + 1] * back[:, t + 1]) @ step.T
            back[:, t] = np.where(inside[:, t + 1, None], ahead / ahead.sum(axis=1, keepdims=True), 1)
        posterior = forward * back
        posterior *= inside[..., None] / posterior.sum(axis=2, keepdims=True)
        pairs = forward[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
        pairs *= (inside[:, 1:] / pairs.sum(axis=(2, 3)))[..., None, None]
        return posterior, pairs.sum(axis=(0, 1))

    def labels(self, page: list[list[str]]) -> list[int]:
        """The most probable labelling of a page's blocks (Viterbi)."""
        if not page:
            return []
        gain = [sum((self.weights[self.index[f]] for f in block if f in self.index), np.zeros(2)).tolist() for block in page]
        (a, b), (c, d) = self.moves.tolist()
        zero, one = gain[0]
        came = []
        for to_zero, to_one in gain[1:]:
            came.append((zero + a < one + c, zero + b < one + d))
            zero, one = max(zero + a, one + c) + to_zero, max(zero + b, one + d) + to_one
        out = [int(one > zero)]
        for step in reversed(came):
            out.append(int(step[out[-1]]))
        return out[::-1]


def _labelled(html: str | None) -> list[tuple[list[list[str]], list[bool]]]:
    """Training pages from one whose markup has an article: with and without the tags that tell."""
    page = blocks(html)
    marks = [bool(b.ancestors & ARTICLE_TAGS) and not b.ancestors & OTHER_TAGS for b in page]
    return [(_features(page, landmarks), marks) for landmarks in (True, False)] if any(marks) else []


def fit(pages: DataFrame, most_pages: int = 300, longest_page: int = 100_000) -> PageField:
    """The model from the written pages and at most ``most_pages`` of the corpus, of up to ``longest_page`` characters."""
    short = pages.where(F.length("html") <= longest_page)
    # ids first: every task sends its candidates to the driver, which whole pages would fill
    ids = [row[0] for row in short.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages).collect()]
    chosen = short.where(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id").collect()
    written = [blocks(html) for html in _WRITTEN]
    for page in written:
        for block in page:
            block.ancestors -= {"i"}
    examples = [(_features(page, landmarks), [b.marked for b in page]) for page in written for landmarks in (True, False)] * WRITTEN_WEIGHT
    return PageField(examples + [example for row in chosen for example in _labelled(row["html"])])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars and n_blocks of the page.

    Blocks of the article join by a line break, whole and in page order. Null and empty pages and pages
    without an article have an empty text. Rows repeated under one id give a row each; an empty table none.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts, sizes = [], []
            for html in batch.column("html"):
                page = blocks(html.as_py())
                texts.append("\n".join(b.text for b, main in zip(page, model.labels(_features(page))) if main))
                sizes.append(len(page))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64()), pa.array(sizes, pa.int64())], ["page_id", "url", "text", "n_chars", "n_blocks"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long, n_blocks long")
