"""Labelled web pages for training the extraction of main text.

The pages are made up: each is a random arrangement of the parts that pages
have, once with elements that say what they are (``<nav>``), once with names in
``class`` or ``id``, once without any hint.  Every block is labelled as main
text or not, in page order.
"""

from __future__ import annotations

import random

SYLLABLES = "an be con de en for ga hi in ka la men no or pre qui re so ta un ver wi yo zu".split()

#: Element and class names of the parts around an article.
AROUND = {
    "head": (["header"], ["site-header", "masthead", "top-banner"]),
    "menu": (["nav"], ["main-menu", "navigation", "breadcrumbs", "navbar"]),
    "side": (["aside"], ["sidebar", "widget-area", "side-rail"]),
    "notice": (["dialog"], ["cookie-notice", "consent-banner", "alert", "gdpr"]),
    "advert": (["aside"], ["ad", "ads", "advert", "sponsored", "promo-box"]),
    "form": (["form"], ["newsletter-signup", "login-form", "search-box"]),
    "comments": (["section"], ["comments", "comment-list", "reader-replies", "discussion"]),
    "related": (["aside"], ["related-posts", "share-bar", "social-links", "recommended"]),
    "foot": (["footer"], ["site-footer", "footer", "copyright", "legal"]),
}
MAIN = (["article", "main"], ["article-body", "post-content", "entry", "story-text", "content"])
BEFORE, INSIDE, AFTER = ("head", "menu", "notice", "advert"), (
    "advert", "related", "comments", "form", "foot", "menu", "side", "notice"), (
    "side", "related", "comments", "advert", "form", "foot")


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        r = self.random
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high)))

    def block(self, tag: str, text: str, main: bool) -> str:
        self.labels.append(int(main))
        return f"<{tag}>{text}</{tag}>" if self.random.random() < 0.9 else f"<{tag}>{text}"

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 20).capitalize() + "." for _ in range(self.random.randint(low, high)))

    def wrapped(self, names: tuple, content: str, hinted: bool = False) -> str:
        elements, classes = names
        way = self.random.random() * (0.9 if hinted else 1)
        if way < 0.45:
            return f"<{(tag := self.random.choice(elements))}>{content}</{tag}>"
        if way < 0.9:
            return f'<div {self.random.choice(["class", "id"])}="{self.random.choice(classes)}">{content}</div>'
        return f"<div>{content}</div>"

    def part(self, kind: str, hinted: bool = False) -> str:
        r, n = self.random, self.random.randint(1, 6)
        if r.random() < 0.5:  # any part may be written in sentences
            inner = "".join(self.block("p", self.sentences(1, 2), False) for _ in range(r.choice([1, 1, 2])))
        elif kind in ("menu", "related", "side") or kind == "head" and r.random() < 0.5:
            inner = "<ul>" + "".join(self.block("li", f'<a href="/x">{self.words(1, 3)}</a>', False) for _ in range(n)) + "</ul>"
        elif kind == "foot":
            inner = self.block("p", f"&copy; {self.words(1, 3)} {self.sentences(0, 2)}", False)
        elif kind == "form":
            inner = self.block("label", self.words(1, 4), False) + self.block("button", self.words(1, 2), False)
        else:
            inner = "".join(self.block("p", self.sentences(1, 3), False) for _ in range(r.randint(1, 4)))
        return self.wrapped(AROUND[kind], inner, hinted)

    def article(self) -> str:
        r, blocks = self.random, []
        if r.random() < 0.8:
            blocks.append(self.block("h1", self.words(2, 9), True))
        for _ in range(r.choice([1, 2, r.randint(1, 14)])):
            kind = r.random()
            if kind < 0.62:
                blocks.append(self.block("p", self.sentences(1, 8) if r.random() < 0.7 else self.words(1, 6) + r.choice([".", ""]), True))
            elif kind < 0.69:
                blocks.append(self.block("h2", self.words(1, 6), True))
            elif kind < 0.76:
                blocks.append("<ul>" + "".join(self.block("li", self.words(1, 15), True) for _ in range(r.randint(1, 5))) + "</ul>")
            elif kind < 0.8:
                blocks.append(self.block("blockquote", self.sentences(1, 3), True))
            else:
                blocks.append(self.part(r.choice(INSIDE), hinted=True))
        return self.wrapped(MAIN, "".join(blocks))

    def page(self) -> tuple[str, list[int]]:
        r, self.labels = self.random, []
        before = "".join(self.part(kind) for kind in BEFORE if r.random() < 0.6)
        body = before + self.article() + "".join(self.part(kind) for kind in AFTER if r.random() < 0.5)
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>", self.labels


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, list[int]]]:
    """Pages with the label of every block: 1 for main text, else 0."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
