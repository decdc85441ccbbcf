"""Extract the main text of web pages.

A page is cut into leaf blocks, the stretches of text that no block element
divides.  A linear-chain conditional random field labels each block as main
text or not: features of the elements around the block and of its text score
the labels, and transitions between neighbouring blocks let a doubtful one
follow those beside it.  Viterbi decoding finds the best labels of the page.
The field is trained on labelled pages by maximum likelihood.

Character references are decoded, white space inside a block becomes one space,
and the blocks are joined by line breaks; nothing else is dropped.

Odd input: NULL or empty pages, and pages without any main text, give an empty
text.  Broken markup is read as browsers read it, roughly: unknown end tags are
ignored, and open elements end with their parent.  Each page is read alone, so
repeated rows get equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.labelled_pages import labelled_pages

TRAINING_PAGES, ROUNDS = 500, 12

# Elements whose content is not text of the page, that divide text, and that have no end.
HIDDEN = {"script", "style", "title", "template", "noscript", "iframe", "textarea", "select", "svg"}
BLOCKS = set("""address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of these kinds, unless it lies outside the given containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Parts of a page in which an open element outside of them never ends.
PARTS = {"article", "aside", "blockquote", "dialog", "fieldset", "figure", "footer", "form", "header", "main", "nav", "section"}

# What words in class, id and role names hint at.
HINTS = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs toc pagination tabs",
    "head": "header masthead banner top topbar",
    "foot": "footer copyright legal bottom imprint",
    "side": "sidebar side aside rail widget widgets",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "talk": "comment comments reply replies discussion respond",
    "share": "share sharing social related recommended",
    "main": "article content post entry story text body main",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}

#: Elements that say what the text in them is for.
ROLES = set("article main nav header footer aside form dialog section button label".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(maxsize=10_000)
def element_features(tag: str, attributes: str) -> frozenset[str]:
    """What an element says about all text in it."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes))
    hints = {HINT_OF[word] for word in re.findall(r"[a-z]+", names.lower()) if word in HINT_OF}
    hints = hints - {"main"} or hints  # a "main-menu" is a menu, "comment-text" a comment
    own = {f"in {tag}"} if tag in BLOCKS and tag not in ("html", "body", "div") else set()
    nearest = {f"nearest {role}" for role in hints | ({tag} & ROLES)}
    return frozenset(own | {f"named {hint}" for hint in hints} | nearest)


@lru_cache(maxsize=10_000)
def inside(around: frozenset[str], own: frozenset[str]) -> frozenset[str]:
    """Features of text in an element: the nearest role hides those further out."""
    if any(name.startswith("nearest") for name in own):
        around = frozenset(name for name in around if not name.startswith("nearest"))
    return around | own


def leaf_blocks(html: str) -> list[tuple[str, frozenset[str], int]]:
    """Text, features of the elements around it, and characters in links of each block."""
    blocks: list[tuple[str, frozenset[str], int]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    is_open: Counter = Counter()
    parts: list[str] = []
    linked = 0

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1][1], linked))
        parts.clear()
        linked = 0

    def close_element(tag: str):
        while stack[-1][0] != tag:
            is_open[stack.pop()[0]] -= 1
        is_open[stack.pop()[0]] -= 1

    def end_implied(tag: str):
        """End what a browser ends before an element begins: a paragraph, which
        holds no blocks, and then a neighbour of the same kind."""
        inner = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in BLOCKS), 0)
        if stack[inner][0] == "p":
            close_element("p")
        kinds, containers = ENDS.get(tag, ((), ()))
        if any(is_open[kind] > 0 for kind in kinds):
            for name, _ in reversed(stack):
                if name in kinds:
                    return close_element(name)
                if name in containers or name in PARTS:
                    return

    at, n, last_end = 0, len(html), html.rfind(">")
    while at < n:
        tag_at = html.find("<", at)
        if tag_at < 0:
            tag_at = n
        if tag_at > at:
            parts.append(html[at:tag_at])
            if is_open["a"]:
                linked += tag_at - at
        if tag_at == n:
            break
        if html.startswith("<!--", tag_at):
            end = html.find("-->", tag_at + 4)
            at = n if end < 0 else end + 3
            continue
        if html.startswith(("<!", "<?"), tag_at):
            end = html.find(">", tag_at)
            at = n if end < 0 else end + 1
            continue
        match = TAG.match(html, tag_at) if tag_at < last_end else None
        if not match:
            parts.append("<")
            at = tag_at + 1
            continue
        at, tag = match.end(), match[2].lower()
        if tag in HIDDEN:
            if not match[1]:
                end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = end.end() if end else n
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close_block()
        if match[1]:
            if is_open[tag] > 0:
                close_element(tag)
        elif tag not in VOID:
            if tag in BLOCKS and (is_open["p"] > 0 or tag in ENDS):
                end_implied(tag)
            stack.append((tag, inside(stack[-1][1], element_features(tag, match[3]))))
            is_open[tag] += 1
    close_block()
    return blocks


def block_features(text: str, around: frozenset[str], linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [
        *around, "always", f"words {min(words.bit_length(), 6)}", f"links {min(3, 4 * linked // (len(text) + 1))}",
        "ends as a sentence" if text[-1] in ".!?…:;\"'”»)" else "ends openly", *(["copyright"] if "©" in text else []),
    ]


class Field:
    """A linear-chain conditional random field with the labels 0 and 1.

    A feature adds its weight to label 1; ``steps[a, b]`` scores label b after a.
    """

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, features: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(name, 0.0) for name in names) for names in features]

    def learn(self, features: list[list[str]], labels: list[int], rate: float) -> None:
        """One step towards a higher likelihood of the labels of one page."""
        scores = np.array(self.scores(features))
        emit = np.column_stack([np.zeros(len(scores)), scores])
        forward, backward = emit.copy(), np.zeros_like(emit)
        for i in range(1, len(emit)):
            forward[i] += np.logaddexp(*(forward[i - 1][:, None] + self.steps))
            j = len(emit) - 1 - i
            backward[j] = np.logaddexp(*(self.steps + emit[j + 1] + backward[j + 1]).T)
        total = np.logaddexp(*forward[-1])
        surplus = np.array(labels) - np.exp(forward + backward - total)[:, 1]
        for names, change in zip(features, surplus * rate):
            for name in names:
                self.weights[name] = self.weights.get(name, 0.0) + change
        pairs = np.exp(forward[:-1, :, None] + self.steps + (emit + backward)[1:, None, :] - total).sum(axis=0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1], labels[1:]), 1)
        self.steps += rate * (seen - pairs)

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        other = main = 0.0
        back = []
        for i, score in enumerate(self.scores(features)):
            if i:
                from_other, from_main = (other + s00 >= main + s10), (other + s01 > main + s11)
                back.append((0 if from_other else 1, 0 if from_main else 1))
                other, main = max(other + s00, main + s10), max(other + s01, main + s11)
            main += score
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=1)
def trained_field(pages: int = TRAINING_PAGES, rounds: int = ROUNDS) -> Field:
    """A field trained on made-up labelled pages, the same ones every time."""
    examples = [([block_features(*block) for block in leaf_blocks(html)], labels) for html, labels in labelled_pages(pages)]
    field = Field()
    for turn in range(rounds):
        for features, labels in examples:
            field.learn(features, labels, rate=0.1 / (1 + turn))
    return field


def main_text(html: str | None, field: Field) -> str:
    blocks = leaf_blocks(html or "")
    if not blocks:
        return ""
    labels = field.decode([block_features(*block) for block in blocks])
    return "\n".join(text for (text, _, _), label in zip(blocks, labels) if label)


def extracted(html: Column, field: Field) -> Column:
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, field) for page in pages], dtype=object)
    return F.pandas_udf(extract, "string")(html)


def extract_pages(pages: DataFrame, field: Field | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    text = extracted(pages[html], field or trained_field())
    found = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
