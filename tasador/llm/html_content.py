"""Main text of web pages: a conditional random field over their text blocks.

A page is read into leaf blocks, the stretches of text between block-level
tags.  Each gets features from its ancestors and from its own words, and a
linear-chain conditional random field labels the whole sequence, so that a
short line between two paragraphs of an article stays with them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import slices

#: Elements that end a block; all others are part of the text around them.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
                   "tfoot th thead title tr ul".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript textarea title svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element that opens closes an open one of these first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Tags, and words of class, id and role, that mark what stands around an article.
AROUND_TAGS = frozenset("nav aside footer form button select fieldset dialog menu".split())
AROUND_WORDS = frozenset(
    "ad ads adv advert advertisement alert author-box banner bio breadcrumb breadcrumbs byline comment comments complementary consent contentinfo "
    "cookie cookies copyright disclaimer disqus feedback footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter "
    "notice overlay pagination pager popup promo promoted promotion related recommended replies reply search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription tags teaser toc toolbar tooltip trending widget widgets".split())
INSIDE_WORDS = frozenset("article article-body body content entry entry-content main main-content post post-content story text".split())

#: Words of class and id that mark an advert in the middle of a text.
ADVERT_WORDS = frozenset("ad ads adv advert advertisement promo promoted promotion sponsor sponsored".split())

#: Possessive, so that a page is read once whatever it holds.  A quote that is never closed is an ordinary character.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Place(NamedTuple):
    """Where a block stands: what its ancestors say about it."""

    around: bool = False   # one is marked as something else than the article
    article: bool = False  # one is an article or main element
    content: bool = False  # one is named like content
    tag: str = ""          # the innermost

    def within(self, tag: str, names: frozenset) -> Place:
        """The place inside a child element."""
        words = {part for name in names for part in (name, *name.split("-"))}
        marked = tag in AROUND_TAGS or bool(words & AROUND_WORDS) or (tag == "header" and not self.article)
        return Place(self.around or marked, self.article or tag in ("article", "main"), self.content or bool(words & INSIDE_WORDS), tag)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    place: Place


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order.

    A block ends at block-level tags and at inline elements that are marked as
    adverts.  Broken markup never fails, and time grows with the length of the
    page alone: what cannot be a tag is text.
    """
    page, out, pieces = page or "", [], []
    path, opened = [("", Place())], Counter()
    at = linked = links = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            pieces.append(html.unescape(piece) if "&" in piece else piece)
            linked += len(piece) if links else 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, linked, path[-1][1]))
        pieces.clear()
        linked = 0

    def leave() -> str:
        name = path.pop()[0]
        opened[name] -= 1
        return name

    while m := _TAG.search(page, at):
        add(page[at:m.start()])
        at, (ending, name, rest) = m.end(), m.groups()
        if not name:
            continue
        name = name.lower()
        names = frozenset(w for x in _NAMES.findall(rest) for w in "".join(x).lower().replace("_", "-").split()) if rest and not ending else frozenset()
        if name == "a":
            links = 0 if ending else 1
        if name == "br":
            pieces.append(" ")
        elif name in HIDDEN and not ending:
            if not (rest or "").endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in BLOCKS or names & ADVERT_WORDS or (ending and opened[name]):
            close_block()
            if ending:
                while opened[name] and leave() != name:
                    pass
            else:
                if name in BLOCKS and path[-1][0] == "p":
                    leave()
                if name in CLOSES and path[-1][0] in CLOSES[name]:
                    leave()
                if name not in VOID:
                    path.append((name, path[-1][1].within(name, names)))
                    opened[name] += 1
        elif opened[name] and name not in VOID:  # an element of the same name inside a marked one
            path.append((name, path[-1][1]))
            opened[name] += 1
    add(page[at:])
    close_block()
    return out


FEATURES = ("bias", "around", "article", "content", "heading", "paragraph", "item", "table", "words_1", "words_4", "words_12", "words_30",
            "links_some", "links_most", "sentence", "rights", "first", "last")


def features(page: list[Block]) -> np.ndarray:
    """One row of 0/1 features for each block."""
    out = np.zeros((len(page), len(FEATURES)), np.float32)
    for k, block in enumerate(page):
        last = block.place.tag
        n, share = block.text.count(" ") + 1, block.linked / len(block.text)
        out[k] = (1, *block.place[:3], last in ("h1", "h2", "h3", "h4", "h5", "h6"), last in ("p", "blockquote", "pre"), last in ("li", "dd", "dt"), last in ("td", "th"), n < 4, 4 <= n < 12, 12 <= n < 30, n >= 30, 0 < share < 0.5, share >= 0.5,
                  block.text[-1] in ".!?:;\"'”»…", "©" in block.text or "rights reserved" in block.text.lower(), k == 0, k == len(page) - 1)
    return out


class Field(NamedTuple):
    """Weights of each feature for label 1 over label 0, and of label pairs."""

    weight: np.ndarray
    step: np.ndarray  # 2 x 2, from the label before

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence, by Viterbi."""
        if not len(x):
            return np.zeros(0, bool)
        (aa, ab), (ba, bb) = self.step.tolist()
        gains, back = (x @ self.weight).tolist(), []
        a, b = 0.0, gains[0]
        for gain in gains[1:]:
            back.append((b + ba > a + aa, b + bb >= a + ab))
            a, b = max(a + aa, b + ba), max(a + ab, b + bb) + gain
        label = b > a
        out = [label]
        for to_a, to_b in reversed(back):
            label = to_b if label else to_a
            out.append(label)
        return np.array(out[::-1], bool)


def fit(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5, ridge: float = 1e-3) -> Field:
    """Maximise the likelihood of labelled pages, given as (features, labels)."""
    weight, step = np.zeros(len(FEATURES)), np.zeros((2, 2))
    pages = [p for p in pages if len(p[0])]
    if not pages:
        return Field(weight, step)
    most = max(len(x) for x, _ in pages)
    x = np.zeros((len(pages), most, len(FEATURES)), np.float32)
    y, real = np.zeros((len(pages), most), int), np.zeros((len(pages), most), bool)
    for k, (a, b) in enumerate(pages):
        x[k, :len(a)], y[k, :len(a)], real[k, :len(a)] = a, b, True
    pair = real[:, 1:]
    seen = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    speed_w, speed_s = np.full(len(weight), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        gain = np.stack([np.zeros(real.shape), x @ weight], 2)
        ahead, behind = np.zeros_like(gain), np.zeros_like(gain)
        ahead[:, 0] = gain[:, 0]
        for t in range(1, most):
            ahead[:, t] = np.where(real[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, 1) + gain[:, t], ahead[:, t - 1])
        for t in range(most - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(step + (gain[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        whole = np.logaddexp.reduce(ahead[:, -1], 1)
        p = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None]) * real
        pairs = np.exp(ahead[:, :-1, :, None] + step + (gain + behind)[:, 1:, None, :] - whole[:, None, None, None]) * pair[:, :, None, None]
        up_w = ((y * real - p)[:, :, None] * x).sum((0, 1)) / real.sum() - ridge * weight
        up_s = (seen - pairs.sum((0, 1))) / real.sum() - ridge * step
        speed_w, speed_s = speed_w + up_w ** 2, speed_s + up_s ** 2
        weight, step = weight + rate * up_w / np.sqrt(speed_w), step + rate * up_s / np.sqrt(speed_s)
    return Field(weight, step)


def markup_labels(page: list[Block]) -> np.ndarray:
    """Labels that a page's own markup gives: inside its article, and not marked otherwise.

    A page without an article element counts its unmarked blocks.
    """
    whole = any(block.place.article for block in page)
    return np.array([not b.place.around and (b.place.article or not whole) for b in page], bool)


def _training_pages(page: str, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """A page and a copy in which some markup is hidden, as many sites have little of it."""
    found = blocks(page)
    x, y = features(found), markup_labels(found)
    bare = x.copy()
    for name in ("article", "content", "paragraph"):
        if rng.random() < 0.5:
            bare[:, FEATURES.index(name)] = 0
    bare[rng.random(len(bare)) < 0.1, FEATURES.index("around")] = 0
    return [(x, y), (bare, y)]


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 300, max_chars: int = 200_000) -> Field:
    """Learn from up to ``max_pages`` pages of at most ``max_chars``, chosen by a hash of the id and labelled by their markup."""
    keys = (pages.where(F.length(html_col) <= max_chars).select(F.col(id_col).alias("key")).orderBy(F.xxhash64("key"), "key").limit(max_pages))
    rows = pages.select(F.col(id_col).alias("key"), F.col(html_col).alias("html")).join(F.broadcast(keys), "key").orderBy("key", "html").limit(max_pages).collect()
    rng = np.random.default_rng(7)
    return fit([p for r in rows for p in _training_pages(r.html, rng)])


def main_text(page: str | None, field: Field) -> str:
    found = blocks(page)
    return " ".join(b.text for b, keep in zip(found, field.labels(features(found))) if keep)


def extract(pages: DataFrame, field: Field, html_col: str = "html", to: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` with the main text in column ``to``, empty where there is none.

    A column that already has this name is replaced.
    """
    pages = pages.drop(to)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                yield part.append_column(to, pa.array([main_text(p.as_py(), field) for p in part.column(html_col)], pa.string()))

    return pages.mapInArrow(extracted, pages.withColumn(to, F.lit("")).schema)
