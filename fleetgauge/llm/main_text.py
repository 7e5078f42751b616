"""Main text of web pages by a linear-chain conditional random field.

A page becomes a row of leaf blocks: stretches of text between block-level tags.
Each block has features of its ancestors' tags, of the words in their class,
id and role attributes, of its text, and of its place: inside, before or after the
element that holds most of the page's text, and with or without the main heading.
A conditional random field, which also weighs how
labels follow each other, marks every block as main text or not; Viterbi finds
the best marking of a whole page.

The field is trained on labelled pages of two kinds.  ``labelled_pages`` takes a bounded sample of
real pages whose ``article`` elements say what is main text.  ``training_pages`` lays out
page parts in many arrangements, so no single site's layout is learnt.  Half of all
pages lose their class, id and role attributes, and a third their telling tags, before they are
learnt from, so the place and text of a block count where names say nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
SILENT = frozenset("script style noscript template title svg iframe object select textarea button datalist".split())
# An opening tag on the left ends an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          **{t: {"p"} for t in ("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                                "main nav ol p pre section table ul").split()}}
# Elements that hold a text's own blocks; all other block-level elements can hold a whole text.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption header hgroup".split())
TELLING_TAGS = re.compile(r"(</?)(?:article|main|nav|aside|section|header|footer)\b", re.I)
NAMING_ATTRIBUTES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PARTS_OF_NAMES = re.compile("[a-z]+")
# Spaces that HTML folds.
BLANKS = re.compile("[ \t\n\r\f\v ]+")


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset, tuple[int, str] | None]] = []
        self.blocks: list[tuple[str, frozenset]] = []
        # Of each block, the elements around it that can hold a whole text.
        self.holders: list[list[tuple[int, str]]] = []
        self.opened = 0
        self.text: list[str] = []
        self.linked = self.size = 0

    def finish_block(self) -> None:
        text = BLANKS.sub(" ", "".join(self.text)).strip()
        if text:
            names = frozenset().union(*(f for _, f, _ in self.open)) | {"tag:" + t for t, _, _ in self.open[-1:]}
            links = "links:" + ("all" if self.linked > 0.8 * self.size else "some" if self.linked else "none")
            length = "length:" + ("short" if len(text) < 25 else "middle" if len(text) < 80 else "long")
            ending = "ending:" + ("stop" if text[-1] in ".!?:;\"')»”…。" else "open")
            self.blocks.append((text, names | {links, length, ending}))
            self.holders.append([h for _, _, h in self.open if h])
        self.text, self.linked, self.size = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.finish_block()
        if tag in VOID:
            return
        ending = CLOSES.get(tag, ())
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ending:
                del self.open[at:]
                break
            if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                break
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        own = set() if tag in INLINE else {"in:" + tag} | {"name:" + w for w in PARTS_OF_NAMES.findall(named)}
        self.opened += 1
        self.open.append((tag, frozenset(own), None if tag in INLINE or tag in TEXT_TAGS else (self.opened, tag)))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.finish_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        if any(t in SILENT for t, _, _ in self.open):
            return
        self.text.append(data)
        self.size += len(data)
        self.linked += len(data) * any(t == "a" for t, _, _ in self.open)


def _places(page: _Blocks) -> list[set[str]]:
    """Where each block stands to the element with most of the page's text and to the main heading.

    That element is found from the outside in, as long as one inner element has
    over half of the text that is not links.
    """
    sizes: dict[tuple[int, str], int] = {}
    for (text, features), holders in zip(page.blocks, page.holders):
        for holder in holders:
            sizes[holder] = sizes.get(holder, 0) + len(text) * ("links:all" not in features)
    total, main = sum(len(t) for t, f in page.blocks if "links:all" not in f), None
    # An inner element opens after the outer one, and two with over half of it cannot lie side by side.
    for holder in sorted(sizes):
        if 2 * sizes[holder] > (sizes[main] if main else total):
            main = holder
    headed = next((h[-1] if h else None for (_, f), h in zip(page.blocks, page.holders) if "in:h1" in f), None)
    places, seen = [], False
    for holders in page.holders:
        inside = main is None or main in holders
        seen |= inside
        below = holders[holders.index(main) + 1:] if inside and main else []
        places.append({"place:" + ("inside" if inside else "after" if seen else "before"),
                       "below:" + (below[0][1] if below else "none"),
                       "heading:" + ("none" if headed is None else "with" if headed in holders else "without")})
    return places


def page_blocks(html: str | None) -> list[tuple[str, frozenset]]:
    """Text and features of every leaf block, in page order."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.finish_block()
    return [(text, features | place) for (text, features), place in zip(page.blocks, _places(page))]


# Parts of made-up training pages: opening tag and what the part holds.
MAIN_PARTS = ["<article>", "<main>", '<div class="content">', '<div class="post-body">', '<div id="article">', '<section class="story text">',
              '<div class="entry">', '<main role="main"><article>', "<div>", "<td>"]
OTHER_PARTS = [
    ("<nav>", "links"), ('<ul class="menu">', "links"), ('<div class="navigation bar">', "links"), ('<div role="navigation">', "links"),
    ('<div class="breadcrumb crumbs">', "links"), ("<header>", "short"), ('<div id="header" class="masthead top">', "short"),
    ('<div role="banner">', "short"), ("<footer>", "short"), ('<div class="footer copyright bottom">', "short"), ('<div role="contentinfo">', "short"),
    ("<aside>", "text"), ('<div class="sidebar side widget">', "text"), ('<div role="complementary">', "text"), ('<div class="related more recommended">', "links"),
    ('<div class="ad">', "text"), ('<div class="ads advert advertisement sponsored promo banner">', "text"), ('<div class="cookie consent notice">', "text"),
    ('<div class="notice alert popup modal overlay">', "text"), ('<div role="alert">', "text"), ('<div role="dialog">', "text"),
    ("<form>", "short"), ('<form class="search newsletter subscribe signup">', "text"), ('<div class="share social">', "links"), ('<div class="tags meta">', "links"),
    ('<div class="comments">', "remarks"), ('<section id="comments" class="comment replies reply discussion">', "remarks"),
    ('<ol class="commentlist responses">', "remarks"), ('<section class="comments">', "remarks"), ('<div id="comments">', "text"),
    ('<div class="disclaimer legal">', "text"), ('<div class="pagination pager">', "links")]
# Features of blocks inside an article that are no main text.
NOT_MAIN = frozenset(["in:nav", "in:aside", "in:footer", "in:form", "name:comment", "name:comments"])
# Other parts that pages also put inside the article.
INNER_PARTS = [p for p in OTHER_PARTS if p[0] not in ("<header>", "<nav>")]


def without_names(html: str, random: np.random.Generator) -> str:
    """The page, half of the time without naming attributes and a third of the time with plain ``div`` for telling tags."""
    if random.random() < 0.5:
        html = NAMING_ATTRIBUTES.sub("", html)
    return TELLING_TAGS.sub(r"\1div", html) if random.random() < 0.33 else html


def labelled_pages(pages: DataFrame, n: int = 200, chars: int = 100_000, seed: int = 6) -> list[tuple[list[frozenset], np.ndarray]]:
    """Block features and labels of up to ``n`` real pages with an ``article`` element, picked by hash.

    The hashes are dealt to ``n`` buckets, and the page with the smallest one of each is taken, so copies
    of a page count once and tasks pass on hashes, not pages.
    What stands in the article is main text, but for menus, forms, notes and comments
    that are named as such.  Pages of over ``chars`` characters are passed over, so at most
    ``n * chars`` characters reach the driver.  They serve for fitting only.
    """
    random = np.random.default_rng(seed)
    fit = pages.where(F.col("html").contains("<article") & (F.char_length("html") <= chars))
    key = F.xxhash64("html")
    keys = [r[1] for r in fit.groupBy(F.pmod(key, F.lit(n))).agg(F.min(key)).collect()]
    chosen = fit.where(key.isin(keys)).groupBy(key.alias("key")).agg(F.min("html").alias("html")).orderBy("key").collect()
    found = []
    for _, html in chosen:
        marks = [f for _, f in page_blocks(html)]
        labels = np.array(["in:article" in f and not f & NOT_MAIN for f in marks], int)
        features = [f for _, f in page_blocks(without_names(html, random))]
        if len(features) == len(labels) > 0:
            found.append((features, labels))
    return found


def training_pages(n: int = 800, seed: int = 5, hide: bool = True) -> list[tuple[list[frozenset], np.ndarray]]:
    """Block features and labels (1: main text) of made-up pages; with ``hide``, many lose their names."""
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]

    def words(low: int, high: int) -> str:
        return " ".join("w" * int(k) for k in random.integers(2, 9, random.integers(low, high)))

    def filled(part: str, kind: str) -> str:
        if kind == "links":
            inner = "".join(f"<li><a href='#'>{words(1, 4)}</a></li>" for _ in range(random.integers(1, 6)))
        elif kind == "short":
            inner = words(1, 9)
        elif kind == "remarks":
            entry = pick(["<div><p>%s</p><p>%s.</p></div>", "<p>%s: %s.</p>", "<li><b>%s</b> %s.</li>", "<div><h4>%s</h4>%s.</div>"])
            inner = "".join(entry % (words(1, 3), words(2, 40)) for _ in range(random.integers(1, 6)))
        else:
            inner = "".join(f"<p>{words(3, 40)}{pick(['.', '.', ''])}</p>" for _ in range(random.integers(1, 4))) if random.random() < 0.6 else words(3, 40) + "."
        return part + inner + "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", part)))

    def main() -> str:
        part = pick(MAIN_PARTS)
        body = [f"<h1>\x02{words(2, 10)}</h1>"] * (random.random() < 0.8)
        for _ in range(random.integers(1, 9)):
            kind = random.random()
            if kind < 0.7:
                body.append(f"<p>\x02{words(1, 60)}{pick(['.', '.', '.', ''])}</p>")
            elif kind < 0.8:
                body.append(f"<{(h := pick(['h2', 'h3']))}>\x02{words(1, 8)}</{h}>")
            elif kind < 0.9:
                body.append("<ul>" + "".join(f"<li>\x02{words(1, 15)}</li>" for _ in range(random.integers(1, 5))) + "</ul>")
            else:
                body.append(pick(["<blockquote>\x02%s.</blockquote>", "<pre>\x02%s</pre>", "<table><tr><td>\x02%s</td></tr></table>",
                                  "<p>\x02%s <a href='#'>link</a>.</p>", "<figure><figcaption>\x02%s</figcaption></figure>"]) % words(2, 30))
            if random.random() < 0.16:
                body.append(filled(*pick(INNER_PARTS)))
        if random.random() < 0.2:
            body.append(filled(*pick([p for p in INNER_PARTS if p[1] == "remarks"])))
        return part + "".join(body) + "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", part)))

    pages = []
    for _ in range(n):
        before, after = ("".join(filled(*pick(OTHER_PARTS)) for _ in range(random.integers(0, 6))) for _ in range(2))
        inner = before + main() + after
        html = f"<html><body>{inner if random.random() < 0.7 else '<div class=wrapper>' + inner + '</div>'}</body></html>"
        blocks = page_blocks(without_names(html, random) if hide else html)
        pages.append(([f for _, f in blocks], np.array([t.startswith("\x02") for t, _ in blocks], int)))
    return [p for p in pages if p[0]]


@dataclass
class Field:
    """Weights of each feature for the labels 0 and 1, and of each label after another."""

    features: dict[str, int]
    weights: np.ndarray
    following: np.ndarray

    def rows(self, blocks: list[frozenset]) -> list[list[int]]:
        return [[self.features[f] for f in block if f in self.features] for block in blocks]

    def evidence(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[r].sum(0) for r in rows])

    def best_labels(self, blocks: list[frozenset]) -> list[int]:
        """The likeliest labels of all blocks together (Viterbi)."""
        (no, yes), (nn, ny), (yn, yy), back = (0.0, 0.0), self.following[0].tolist(), self.following[1].tolist(), []
        for i, (a, b) in enumerate(self.evidence(self.rows(blocks)).tolist()):
            if i:
                back.append((int(yes + yn > no + nn), int(yes + yy > no + ny)))
                no, yes = max(no + nn, yes + yn), max(no + ny, yes + yy)
            no, yes = no + a, yes + b
        labels = [int(yes > no)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[frozenset], np.ndarray]], rounds: int = 12, rate: float = 0.2, shrink: float = 1e-4) -> Field:
    """Maximum likelihood by gradient steps, one page at a time."""
    names = sorted({f for blocks, _ in pages for block in blocks for f in block})
    field = Field({f: i for i, f in enumerate(names)}, np.zeros((len(names), 2)), np.zeros((2, 2)))
    random, rows = np.random.default_rng(3), [field.rows(blocks) for blocks, _ in pages]
    for turn in range(rounds):
        step = rate / (1 + turn)
        for i in random.permutation(len(pages)):
            labels, evidence = pages[i][1], field.evidence(rows[i])
            n = len(labels)
            forward, backward = evidence.copy(), np.zeros((n, 2))
            for t in range(1, n):
                forward[t] += np.logaddexp(*(forward[t - 1][:, None] + field.following))
            for t in range(n - 2, -1, -1):
                backward[t] = np.logaddexp(*(field.following + evidence[t + 1] + backward[t + 1]).T)
            total = np.logaddexp(*forward[-1])
            slope = np.eye(2)[labels] - np.exp(forward + backward - total)
            for t in range(n):
                field.weights[rows[i][t]] += step * slope[t]
            pairs = np.exp(forward[:-1, :, None] + field.following + (evidence + backward)[1:, None, :] - total)
            observed = np.zeros((2, 2))
            np.add.at(observed, (labels[:-1], labels[1:]), 1)
            field.following += step * (observed - pairs.sum(0)) / max(1, n - 1)
        field.weights *= 1 - shrink
    return field


@lru_cache(maxsize=1)
def default_field() -> Field:
    return train(training_pages())


def train_on_pages(pages: DataFrame) -> Field:
    """A field trained on a bounded sample of the given pages and on made-up ones."""
    return train(training_pages() + labelled_pages(pages))


def main_text(html: str | None, field: Field) -> str:
    """The blocks marked as main text, joined by spaces."""
    blocks = page_blocks(html)
    return " ".join(t for (t, _), keep in zip(blocks, field.best_labels([f for _, f in blocks])) if keep) if blocks else ""


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; NULL, empty and textless pages have empty text."""
    weights = field or default_field()

    def extract(batches):
        for batch in batches:
            texts = [main_text(h, weights) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
