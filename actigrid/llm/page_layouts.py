"""Generate synthetic labelled pages from a crawl's words, for when no labelled data is available.

The main text is known by construction, whatever the layout. Landmarks and class names are missing
or misleading as often as on the web, so no single feature leaks the label.
"""

import math
import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from actigrid.llm import batches
from actigrid.llm.frames import distinct_sample
from actigrid.llm.html_blocks import parse_blocks
from actigrid.sources.scratch import stage

# For each page section: its typical elements, ARIA roles, and class names or ids.
_PAGE_SECTIONS = {
    "story": (
        "article",
        "article",
        "post entry story content article-body entry-content",
    ),
    "wrapper": (
        "main form section",
        "main",
        "page wrap wrapper container row content main",
    ),
    "header": ("header", "banner", "header site-header masthead banner top-bar"),
    "footer": ("footer", "contentinfo", "footer site-footer copyright legal"),
    "menu": (
        "nav menu",
        "navigation menu menubar toolbar",
        "nav navbar navigation menu top-menu main-nav breadcrumb breadcrumbs pagination pager",
    ),
    "sidebar": (
        "aside",
        "complementary",
        "sidebar widget related related-posts related-links related-articles recommended",
    ),
    "advert": (
        "aside",
        "complementary",
        "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo",
    ),
    "notice": (
        "dialog form aside",
        "dialog alert search form",
        "notice cookie cookies cookie-banner cookie-notice consent gdpr modal popup newsletter "
        "subscribe signup share sharing share-buttons social social-links",
    ),
    "comments": (
        "article",
        "comment",
        "comments comment comment-list comment-section user-comments replies reply disqus-thread",
    ),
}
# Words that indicate boilerplate, but also occur as prefixes of unrelated names.
_AMBIGUOUS_NAMES = (
    "cookie share related menu social notice sidebar comments header legal".split()
)
# Probabilities that a site uses (landmark elements, descriptive class names).
_MARKUP_STYLES = [(0, 0), (0, 1), (1, 0), (1, 1), (0.6, 0.7)]
_WORD_PATTERN = re.compile(r"[^\W\d_]{1,30}")


def generate_labelled_pages(
    df: DataFrame, column: str = "html", n_pages: int = 2000
) -> DataFrame:
    """Generate about ``n_pages`` rows of ``html`` and its main ``text``, one block per line.

    Words come from up to ``n_pages`` distinct pages or plain texts, sampled deterministically by
    hash. If there are fewer, each is used for several layouts. Null inputs and those without words
    use a placeholder word. Empty input returns an empty DataFrame.
    """
    batches.limit_batch_size(df.sparkSession)
    sources = df.select(batches.sanitize_text(column).alias("source"))
    sample = stage(distinct_sample(sources, n_pages), "sample")
    n_layouts = n_pages // max(sample.count(), 1)

    def generate_pages(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            sources = batch["source"].to_pylist()
            pages = [
                page
                for source in sources
                for page in _generate_layouts(source, n_layouts)
            ]
            yield pa.record_batch(list(map(pa.array, zip(*pages))), ["html", "text"])

    return stage(
        sample.mapInArrow(generate_pages, "html string, text string"), "labelled"
    )


def _generate_layouts(source: str, n_layouts: int) -> Iterator[tuple[str, str]]:
    words = [
        word
        for block in parse_blocks(source)[1]
        for word in _WORD_PATTERN.findall(block.text)
    ]
    seed = zlib.crc32(source.encode()) * n_layouts
    return (_PageGenerator(words, seed + i).page() for i in range(n_layouts))


class _PageGenerator:
    """Generator for one random page. ``main`` collects the main text blocks as they are built."""

    def __init__(self, words: list[str], seed: int):
        self.chance = random.Random(seed)
        self.words = cycle(words or ["word"])
        self.serial = count()
        self.main = []
        self.landmarks, self.names = self.chance.choice(_MARKUP_STYLES)
        self.title = self.pick("h1 h1 h1 h1 h2 h2 none")

    def page(self) -> tuple[str, str]:
        if self.maybe(0.02):
            return self.block("span", 60), *self.main
        body = self.story() if self.maybe(0.9) else ""
        layers = [
            ("advert menu", "comments comments sidebar advert notice"),
            ("sidebar menu advert", "sidebar sidebar comments advert"),
            (
                "header header menu menu notice advert",
                "footer footer footer notice menu",
            ),
        ]
        for depth, layer in enumerate(
            layers[self.chance.choice([0, 0, 1, 1, 1, 2, 2, 2, 3]) :]
        ):
            if depth:
                body = self.element("wrapper", body, decoy=self.maybe(0.3))
            before, after = (
                self.some(0, 2, lambda: self.furniture(self.pick(sections)))
                for sections in layer
            )
            table_layout = f"<table><tr><td>{before}</td><td>{body}</td></tr><tr><td>{after}</table>"
            body = table_layout if self.maybe(0.05) else before + body + after
        return ("" if self.maybe(0.3) else "<html><body>") + body, "\n".join(self.main)

    def story(self) -> str:
        title = "" if self.title == "none" else self.block(self.title, 12)
        if title and self.maybe(0.3):
            byline = self.some(0, 1, lambda: f"<p>{self.phrase(6)}</p>")
            title = f"<header>{title}{byline}</header>"
        tag = self.pick("p p p p p div")
        max_words = self.chance.choice([6, 40, 150, 150, 400])
        body = self.block(tag, max_words)
        for _ in range(self.chance.choice([0, 1, 2, 4, 7])):
            if self.maybe(0.3):
                body += self.furniture(
                    self.pick("advert advert notice sidebar comments"), True
                )
            body += self.passage(tag, max_words)
        if self.maybe(0.2):
            body = f'<div class="{self.pick(_PAGE_SECTIONS["story"][2])}">{body}</div>'
        if self.maybe(0.25):
            body += self.furniture(
                self.pick("comments comments footer notice sidebar menu"), True
            )
        article = title + body
        return (
            article
            if self.maybe(0.08)
            else self.element("story", article, decoy=self.maybe(0.3))
        )

    def passage(self, tag: str, max_words: int) -> str:
        passage_type = self.pick(
            "text text text text text list links table section quote figure"
        )
        if passage_type == "list" or passage_type == "links":
            link_probability = 0.6 if passage_type == "links" else 0
            items = self.some(
                1, 5, lambda: self.block("li", 15, self.maybe(link_probability))
            )
            return "<{0}>{1}</{0}>".format(self.pick("ul ol"), items)
        if passage_type == "table":
            header, row = (
                self.some(2, 4, lambda: self.block(cell, 5)) for cell in ("th", "td")
            )
            class_name = self.pick("header footer head row")
            return (
                f'<table><tr class="{class_name}">{header}</tr><tr>{row}</tr></table>'
            )
        if passage_type == "section":
            heading = self.some(0, 1, lambda: self.block(self.pick("h2 h3"), 8))
            inner_html = heading + self.some(1, 3, lambda: self.block(tag, max_words))
            wrapper_tag = self.pick("section div")
            element_id = self.decoy() if self.maybe(0.6) else ""
            return (
                inner_html
                if self.maybe(0.2)
                else f'<{wrapper_tag} id="{element_id}">{inner_html}</{wrapper_tag}>'
            )
        if passage_type == "figure":
            return f"<figure><img>{self.block('figcaption', 20)}</figure>"
        return self.block(
            self.pick("blockquote pre") if passage_type == "quote" else tag, max_words
        )

    def furniture(self, section: str, in_article: bool = False) -> str:
        def render_link() -> str:
            return f'<a href="/">{self.phrase(5)}</a>'

        def render_text() -> str:
            max_words = 400 if section == "comments" else 60
            return "<{0}>{1}</{0}>".format(
                self.pick("p span div"), self.phrase(max_words)
            )

        links = "<ul>" + self.some(2, 7, lambda: f"<li>{render_link()}</li>") + "</ul>"
        if section == "menu":
            inner_html = (
                links
                if self.maybe(0.7)
                else self.some(2, 6, lambda: render_link() + " | ")
            )
        elif section == "comments":
            wrapper_tag = self.pick("div div span article li")
            inner_html = self.some(
                1, 4, lambda: f"<{wrapper_tag}>{render_text()}</{wrapper_tag}>"
            )
        else:
            inner_html = self.some(1, 2, render_text) + (
                links if self.maybe(0.25) else ""
            )
        if section != "menu" and self.maybe(0.25):
            heading = "h1" if section == "header" else self.pick("h2 h3 h4")
            inner_html = f"<{heading}>{self.phrase(4)}</{heading}>{inner_html}"
        return self.element(section, inner_html, declared=in_article)

    def element(
        self, section: str, inner_html: str, declared: bool = False, decoy: bool = False
    ) -> str:
        """Wrap ``inner_html`` in an element for the given page section.

        ``declared`` forces an identifying tag, role or class. Boilerplate inside the article needs
        one, or it would be indistinguishable from content.
        """
        landmarks, roles, class_names = _PAGE_SECTIONS[section]
        tag = self.pick("div div div section")
        attributes = ""
        if self.maybe(
            self.landmarks * (0.3 if section in ("advert", "comments") else 0.95)
        ):
            tag = self.pick(landmarks)
        elif self.maybe(0.08):
            attributes = f' role="{self.pick(roles)}"'
        if (
            self.maybe(self.names)
            or declared
            and tag in ("div", "section")
            and not attributes
        ):
            suffix = (
                f"-{self.new_name()}" if section == "advert" and self.maybe(0.5) else ""
            )
            attributes += f' class="{self.pick(class_names)}{suffix}"'
        if decoy:
            attributes += f' id="{self.decoy()}"'
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def block(self, tag: str, max_words: int, is_link: bool = False) -> str:
        """Render a main text block and record its text in ``main``."""
        self.main.append(text := self.phrase(max_words))
        link_end = (
            len(text) if is_link else text.find(" ") + 1 if self.maybe(0.15) else 0
        )
        return f'<{tag}><a href="/">{text[:link_end]}</a>{text[link_end:]}</{tag}>'

    def decoy(self) -> str:
        return f"{self.chance.choice(_AMBIGUOUS_NAMES)}-{self.new_name()}"

    def new_name(self) -> str:
        """Return a random token with no model weight, like most class name tokens in a crawl."""
        return "".join(self.chance.choices(string.ascii_lowercase, k=8))

    def phrase(self, max_words: int) -> str:
        """Return a phrase with a unique numeric suffix, so its label matches no other block."""
        words = islice(self.words, math.ceil(max_words * self.chance.random() ** 2))
        return f"{' '.join(words)}{next(self.serial)}"

    def some(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.chance.randint(min_count, max_count))
        )

    def pick(self, options: str) -> str:
        return self.chance.choice(options.split())

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
