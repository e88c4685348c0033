"""Main text of web pages by a conditional random field over their text blocks.

A page is read into leaf blocks: runs of text between block-level tags. Each
block is described by the tags around it, by the words in their class, id and
role, and by its text; a linear-chain model with two labels, main text or not,
weighs these together with the labels of neighbouring blocks, and Viterbi
decoding picks the likeliest labels of the page. The model is trained on
labelled pages that are laid out in many ways around texts of real pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements within a line of text, formulas included.
INLINE = frozenset(
    "math mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup mover munder munderover mstyle mspace mpadded semantics "
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text no reader sees as text of the page.
UNSEEN = frozenset("script style template title annotation textarea select".split())
# Elements that a head may hold; any other one ends it.
IN_HEAD = frozenset("html head base link meta noscript script style template title".split())
# An opening tag ends open elements of these kinds, up to the nearest of the second kinds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text with white space joined, the share of it in links, and what it lies in."""

    text: str
    features: list[str]


class Blocks(HTMLParser):
    """Reads a page into its leaf blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def read(self, page: str) -> list[Block]:
        self.feed(page)
        self.close()
        self.flush()
        return self.blocks

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = frozenset().union(*(f for _, f in self.open))
            leaf = next((t for t, _ in reversed(self.open) if t not in INLINE), "none")
            words = text.count(" ") + 1
            share = min(3, 4 * self.linked // max(1, len(text)))
            own = [f"leaf:{leaf}", f"words:{min(7, words.bit_length())}", f"linked:{share}", f"end:{text[-1] in '.!?:;…。！？'}", f"sign:{text[0] in '©®'}"]
            self.blocks.append(Block(text, [*around, *own, "always"]))
        self.parts, self.linked = [], 0

    def _end(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            if tag == "body":  # it ends whatever the head left open
                self._end(0)
            elif self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
                self._end(len(self.open) - 1)
            kinds, until = ENDS.get(tag, ({"p"}, {"button", "td", "th", "li", "div", "article", "section", "blockquote"}))
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in kinds:
                    self._end(at)
                    break
                if self.open[at][0] in until:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            hidden = any(k == "hidden" or (k == "style" and v and "display:none" in v.replace(" ", "").lower()) for k, v in attrs)
            known = [] if tag in INLINE else [f"in:{tag}"]
            self.open.append((tag, frozenset([*known, *(f"word:{w}" for w in WORD.findall(named)), *["hidden"] * hidden])))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        at = next((n for n in range(len(self.open) - 1, -1, -1) if self.open[n][0] == tag), -1)
        if tag not in INLINE:
            self.flush()
        if at >= 0:
            self._end(at)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


@dataclass
class ChainModel:
    """Weights of features for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        if not blocks:
            return []
        ((oo, om), (mo, mm)) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for number, score in enumerate(self.scores(blocks).tolist()):
            if number:
                to_other, to_main = (other + oo, main + mo), (other + om, main + mm)
                back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += score
        labels = [main > other]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of main text for each block, and of each pair of neighbouring labels summed."""
        emit = np.stack([np.zeros(len(scores)), scores], axis=1)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for n in range(1, len(emit)):
            ahead[n] += np.logaddexp(ahead[n - 1, 0] + self.steps[0], ahead[n - 1, 1] + self.steps[1])
        for n in range(len(emit) - 2, -1, -1):
            after = emit[n + 1] + behind[n + 1]
            behind[n] = np.logaddexp(self.steps[:, 0] + after[0], self.steps[:, 1] + after[1])
        total = np.logaddexp(*ahead[-1])
        pairs = np.exp(ahead[:-1, :, None] + self.steps + (emit + behind)[1:, None, :] - total).sum(axis=0)
        return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs


def train_chain(pages: list[tuple[list[Block], list[bool]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> ChainModel:
    """A model that maximises the labels' likelihood, by adaptive gradient steps."""
    model, seen, seen_steps, order = ChainModel(), Counter(), np.full((2, 2), 1e-6), random.Random(7)
    pages = [p for p in pages if p[0]]
    for _ in range(rounds):
        order.shuffle(pages)
        for blocks, labels in pages:
            truth = np.array(labels, int)
            chance, pairs = model.expected(model.scores(blocks))
            for block, error in zip(blocks, truth - chance, strict=True):
                if abs(error) > 1e-3:
                    for f in block.features:
                        seen[f] += error * error
                        now = model.weights.get(f, 0.0)
                        model.weights[f] = now + rate * (error - decay * now) / (0.1 + seen[f] ** 0.5)
            found = np.zeros((2, 2))
            np.add.at(found, (truth[:-1], truth[1:]), 1)
            seen_steps += (found - pairs) ** 2
            model.steps += rate * (found - pairs) / (0.1 + np.sqrt(seen_steps))
    return model


MAIN = ["<article>", "<main>", '<main id="content">', '<div class="content">', '<div id="main" class="post">', '<div class="entry-content">', '<section class="article-body">', '<div class="story text">', "<div>", ""]
LINKS = ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div class="breadcrumb">', '<div class="related links">', '<div class="share social">', '<aside class="sidebar">', '<div id="sidebar">', "<header>", "<footer>", '<div class="tags">']
NOTES = ["<aside>", '<aside class="sidebar">', '<div class="ad">', '<div class="ads advert advertisement">', '<div class="promo sponsored">', '<div class="banner">', '<div class="cookie notice">', '<div class="consent" role="dialog">', '<div class="newsletter subscribe signup">', '<div class="alert message" role="alert">', '<div class="popup modal overlay">', "<footer>", '<div class="footer copyright">', "<header>", '<div class="header site">', '<div class="widget">', '<div id="sidebar">']
TALK = ['<section class="comments">', '<div id="comments">', '<section id="responses">', '<div class="discussion replies">', '<div class="disqus thread">']


def laid_out(texts: list[str], choice: random.Random) -> tuple[list[Block], list[bool]]:
    """A labelled page: some ``texts`` as its article, others around and inside it."""
    mark = "\ue000"
    pick = lambda low, high: " ".join(choice.choice(texts).split()[: choice.randint(low, high)]) or "x"
    close = lambda opening: f"</{opening[1:].split()[0].rstrip('>')}>" if opening else ""

    def links() -> str:
        opening = choice.choice(LINKS)
        items = "".join(f'<li><a href="/">{pick(1, 4)}</a></li>' for _ in range(choice.randint(1, 7)))
        return f"{opening}<ul>{items}</ul>{close(opening)}"

    def note() -> str:
        opening = choice.choice(NOTES)
        inside, head = pick(2, 25), f"<h2>{pick(1, 4)}</h2>" if choice.random() < 0.3 else ""
        return opening + head + (f"<p>{inside}</p>" if choice.random() < 0.5 else inside) + close(opening)

    def form() -> str:
        return f'<form><label>{pick(1, 4)}</label><input><p>{pick(2, 12)}</p><button>{pick(1, 3)}</button></form>'

    def talk() -> str:
        opening = choice.choice(TALK)
        posts = "".join(f'<div class="{choice.choice(["comment", "reply", "comment-body"])}"><p>{pick(3, 60)}</p></div>' for _ in range(choice.randint(1, 5)))
        head = choice.choice(["h2", "h3", "h4", "p"])
        return f"{opening}<{head}>{pick(1, 3)}</{head}>{posts}{close(opening)}"

    def some(kinds: list, most: int) -> str:
        return "".join(choice.choice(kinds)() for _ in range(choice.randint(0, most)))

    opening = choice.choice(MAIN)
    kinds = ["p"] * 8 + ["div", "li", "blockquote", "h2", "pre", "td"]
    body = [f"<h1>{mark}{pick(2, 12)}</h1>"] if choice.random() < 0.8 else []
    for _ in range(choice.randint(1, 9)):
        kind = choice.choice(kinds)
        body.append(f"<{kind}>{mark}{pick(1, 8) if kind == 'h2' else pick(1, 120)}</{kind}>")
        if choice.random() < 0.1:
            body.append(choice.choice([note, form, links])())
    inner, outer = (talk(), "") if choice.random() < 0.3 else ("", talk() if choice.random() < 0.3 else "")
    page = f"<body>{some([links, note, form], 4)}{opening}{''.join(body)}{inner}{close(opening)}{outer}{some([links, note, form], 4)}</body>"
    blocks = Blocks().read(page)
    labels = [mark in b.text for b in blocks]
    return blocks, labels


def learn_layouts(pages: DataFrame, html: str = "html", most_pages: int = 200, layouts: int = 1500) -> ChainModel:
    """A model from labelled layouts of the texts of at most ``most_pages`` whole pages, picked by a hash."""
    sample = pages.select(F.col(html).alias("h")).filter("length(h) > 0").orderBy(F.xxhash64("h")).limit(most_pages)
    texts = [b.text for row in sample.toArrow()["h"].to_pylist() for b in Blocks().read(row) if b.text.count(" ") >= 5]
    choice = random.Random(11)
    return train_chain([laid_out(texts or ["some words of a short page"], choice) for _ in range(layouts)])


def main_text(html: Column, model: ChainModel) -> Column:
    """The main text of every whole page, one line per block; empty for null.

    Character references are decoded, white space inside a block is one space.
    """

    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages:
            blocks = Blocks().read(page.as_py() or "")
            found.append("\n".join(b.text for b, kept in zip(blocks, model.decode(blocks), strict=True) if kept))
        return pa.array(found, pa.string())

    return F.arrow_udf(extract, T.StringType())(html)
