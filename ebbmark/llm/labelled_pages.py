"""A small set of synthetic pages labelled with their main text, used to bootstrap the block classifier.

The pages cover the variations the classifier must handle: sections marked by semantic tags, by classes or not at
all, boilerplate inside and outside the article, one-word paragraphs, verbose notices and long comments. The text
itself is filler, since no feature depends on the wording.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Wrapper element for each page section, by markup style: semantic tags, classes, or unmarked.
_WRAPPERS = {
    "masthead": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div role="alert"', 'div class="cookie-notice"', "div"),
    "advert": ("aside", 'div class="ad"', "div"),
    "column": ("main", 'div id="content"', "div"),
    "article": ("article", 'div class="post-content"', "div"),
    "sidebar": ("aside", 'div id="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comment-list"', "div"),
    "signup": ("form", 'div class="newsletter"', "form"),
    "footer": ("footer", 'div class="site-footer"', "div"),
}
_UNMARKED = 2


class _PageGenerator:
    def __init__(self, number: int):
        self.random = Random(number)
        self.style = number % 3
        self.blocks = 0
        self.main = []

    def words(self, min_words: int, max_words: int) -> str:
        """Generate filler text that is unique within the page."""
        self.blocks += 1
        return " ".join(
            [
                f"block{self.blocks}",
                *["word"] * (self.random.randint(min_words, max_words) - 1),
            ]
        )

    def part(self, name: str, inner_html: str, marked: bool = False) -> str:
        """Wrap ``inner_html`` in the element for the named section.

        Unless ``marked`` is set, the wrapper is sometimes unmarked, since even sites that mark their articles leave
        some boilerplate unmarked.
        """
        style = self.style if marked or self.random.random() < 0.7 else _UNMARKED
        element = _WRAPPERS[name][style]
        return f"<{element}>{inner_html}</{element.split()[0]}>"

    def links(self, max_words: int) -> str:
        items = (
            f'<li><a href="/">{self.words(1, max_words)}</a></li>'
            for _ in range(self.random.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def remark(self, min_words: int, max_words: int) -> str:
        link = self.random.choice(["", "", ' <a href="/">more</a>'])
        return self.random.choice(["{}", "<p>{}</p>"]).format(
            self.words(min_words, max_words) + link
        )

    def content(
        self, tag: str, min_words: int, max_words: int, link_text: str = ""
    ) -> str:
        text = self.words(min_words, max_words)
        self.main.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def article(self) -> str:
        """Generate an article whose title is inside it, just before it, or missing."""
        title_position = self.random.choices(
            ["inside", "before", "missing"], [7, 2, 1]
        )[0]
        title = "" if title_position == "missing" else self.content("h1", 1, 12)
        parts = [title] if title_position == "inside" else []
        builders = [
            lambda: self.content("p", 25, 160),
            lambda: self.content("p", 15, 90, "a cited page"),
            lambda: self.content("p", 1, 12),
            lambda: self.content("p", 2, 10, "see here"),
            lambda: self.content("h2", 1, 8) + self.content("p", 10, 80),
            lambda: f"<ul>{self.content('li', 1, 15)}{self.content('li', 1, 15)}</ul>",
            lambda: self.content("blockquote", 5, 40),
            lambda: self.content("span", 1, 70) + "<br>",
            lambda: self.content("div", 1, 70),
            lambda: f"<section>{self.content('h2', 1, 8)}{self.content('p', 10, 120)}</section>",
            lambda: self.part("sidebar", self.links(8)),
        ]
        if self.style == _UNMARKED:
            parts.append(self.content("p", 60, 200))
        else:
            builders.append(
                lambda: self.part("advert", self.remark(3, 30), marked=True)
            )
        parts += [
            self.random.choice(builders)()
            for _ in range(self.random.choice([0, 1, 2, 4, 8, 14]))
        ]
        body = self.part(
            "article", "".join(parts) or self.content("p", 1, 30), marked=True
        )
        return f"<div>{title}{body}</div>" if title_position == "before" else body

    def comments(self) -> str:
        layout = self.random.choice(
            [
                "<div><b>{0}</b><p>{1}</p></div>",
                "<div><p>{1}</p></div>",
                "<p>{0}: {1}</p>",
            ]
        )
        posts = (
            layout.format(self.words(1, 5), self.words(2, 70))
            for _ in range(self.random.randint(1, 5))
        )
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>{''.join(posts)}")

    def html(self) -> str:
        masthead_tag = self.random.choice(["h1", "h2", "div"])
        above = [
            self.part(
                "masthead", f"<{masthead_tag}>{self.words(1, 4)}</{masthead_tag}>"
            ),
            self.part("menu", self.links(2)),
            self.part("notice", self.remark(8, 45)),
            self.part("advert", self.remark(2, 25)),
        ]
        below = [
            self.part(
                "sidebar",
                f"<h3>{self.words(1, 3)}</h3>{self.links(10)}{self.remark(5, 40)}",
            ),
            self.comments(),
            self.part("signup", self.remark(4, 20)),
            self.part("footer", self.remark(3, 30)),
        ]
        above, below = (
            self.random.sample(parts, self.random.randint(0, 4))
            for parts in (above, below)
        )
        main_html = self.article()
        if below and self.random.random() < 0.4:
            main_html = self.part("column", main_html + below.pop(0))
        return f"<html><body>{''.join(above)}{main_html}{''.join(below)}</body></html>"


def example_pages(spark: SparkSession, seeds: range = range(300)) -> DataFrame:
    """Generate one deterministic page per seed, with its ``html`` and main ``text``."""
    pages = [_PageGenerator(seed) for seed in seeds]
    rows = [{"html": page.html(), "text": "\n".join(page.main)} for page in pages]
    # Use a single partition so that training produces the same tree on any cluster.
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
