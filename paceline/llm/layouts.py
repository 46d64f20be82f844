"""Generate synthetic labelled HTML pages: random layouts modelled on real sites, with known main content.

The extractor uses structure, names, lengths and punctuation as features, never the words themselves. Placeholder tokens
can therefore serve as text, and a model trained on these pages works for any language with whitespace-delimited words.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paceline.llm.extraction import BLOCK_SEPARATOR

# Maps each page region to the semantic tags and class/id names that sites commonly use for it.
PAGE_REGIONS = {
    "header": (["header"], ["header", "site-header", "masthead", "topbar"]),
    "menu": (["nav"], ["nav", "menu", "navbar", "breadcrumbs", "share", "pagination"]),
    "advert": ([], ["ad", "ads", "advert", "sponsored", "promo", "banner"]),
    "notice": (
        ["dialog"],
        ["cookie-banner", "consent", "notice", "newsletter", "alert"],
    ),
    "sidebar": (["aside"], ["sidebar", "related", "widget", "popular-posts"]),
    "comments": ([], ["comments", "comment-list", "replies", "discussion"]),
    "footer": (["footer"], ["footer", "site-footer", "copyright", "legal"]),
    "article": (
        ["article", "article", "main"],
        ["content", "post", "entry-content", "story", "article-body", "main"],
    ),
}
# Topic-based class/id names for articles and their sections. Many resemble the names of boilerplate regions.
TOPICS = (
    "background",
    "cookie-recipes",
    "discussion",
    "head-injuries",
    "history",
    "legal-history",
    "methods",
    "related-work",
    "results",
    "search-algorithms",
    "side-effects",
    "social-life",
)


class Layout:
    """Generator for one random page. Regions use semantic tags, descriptive class/id names, or neither."""

    def __init__(self, seed: int):
        self.random, self.main = random.Random(seed), []
        self.style = self.random.choices(["tags", "names", "plain"], [5, 4, 2])[0]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self.random.randrange(10_000)}"
            for _ in range(self.random.randint(min_words, max_words))
        )

    def topic(self, attribute: str, probability: float) -> str:
        return f' {attribute}="{self.random.choice(TOPICS)}"' * self.chance(probability)

    def sentence(self, min_words: int, max_words: int) -> str:
        text = self.text(min_words, max_words)
        return text.rstrip(".,") + "." if self.chance(0.85) else text

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/{self.random.randrange(999)}">{self.text(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return f"<ul>{list_items}</ul>" if self.chance(0.7) else " | ".join(links)

    def filler(self, min_words: int, max_words: int) -> str:
        text = self.sentence(min_words, max_words)
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def wrap(self, region: str, inner_html: str, named: bool = False) -> str:
        tags, names = PAGE_REGIONS[region]
        if self.style == "tags" and tags and self.chance(0.9):
            tag = self.random.choice(tags)
            return f"<{tag}{self.topic('class', 0.3 * (region == 'article'))}>{inner_html}</{tag}>"
        use_descriptive_name = named or (self.style != "plain" and self.chance(0.9))
        name = (
            self.random.choice(names)
            if use_descriptive_name
            else "".join(self.random.choices("bcfgkqxz", k=3))
        )
        name += "-" + self.text(1, 1) if self.chance(0.15) else ""
        tag = (
            "section"
            if region in ("comments", "sidebar") and self.chance(0.3)
            else "div"
        )
        return f'<{tag} {self.random.choice(["class", "id"])}="{name}">{inner_html}</{tag}>'

    def content(self, tag: str, text: str, with_link: bool = False) -> str:
        self.main.append(text)
        words = text.split()
        if with_link:
            link_index = self.random.randrange(len(words))
            words[link_index] = f'<a href="/more">{words[link_index]}</a>'
        return f"<{tag}{self.topic('id', 0.3 * tag.startswith('h'))}>{' '.join(words)}</{tag}>"

    def form(self) -> str:
        label, button = self.text(1, 6), self.text(1, 2)
        intro = self.filler(3, 20) * self.chance(0.5)
        return f"<form>{intro}<label>{label}</label><input><button>{button}</button></form>"

    def extra(self, named: bool = False) -> str:
        region = self.random.choice(
            ["advert", "advert", "notice", "menu", "sidebar", "form"]
        )
        if region == "form":
            return self.form()
        if region == "menu":
            return self.wrap(region, self.links())
        if region == "sidebar":
            heading = f"<h3>{self.text(1, 3)}</h3>" * self.chance(0.6)
            prose = "".join(
                self.filler(8, 70) for _ in range(self.random.randint(0, 2))
            )
            return self.wrap(
                region,
                heading + prose + self.links(9) * (not prose or self.chance(0.6)),
                named,
            )
        return self.wrap(
            region, self.filler(2, 40) + f" {self.link()}" * self.chance(0.3), named
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        class_attr = ' class="comment"' * (self.style != "plain")
        entries = []
        for _ in range(self.random.randint(1, 5)):
            author = (
                f"<div>{self.link(2) if self.chance(0.5) else self.text(1, 2)}</div>"
                * self.chance(0.7)
            )
            entries.append(f"<{tag}{class_attr}>{author}{self.filler(3, 90)}</{tag}>")
        caption = self.random.choice(
            ["Comments", f"{len(entries)} replies", self.text(1, 2)]
        )
        heading = f"<h3>{caption}</h3>" * self.chance(0.7)
        return self.wrap(
            "comments", heading + "".join(entries) + self.form() * self.chance(0.3)
        )

    def paragraph(self, tag: str) -> str:
        kind = self.random.choices(
            ["prose", "short", "heading", "list", "quote", "table"],
            [24, 6, 3, 1, 1, 0.5],
        )[0]
        if kind == "heading":
            return self.content(self.random.choice(["h2", "h3", "h4"]), self.text(1, 8))
        if kind == "list":
            return (
                "<ul>"
                + "".join(self.content("li", self.text(1, 20)) for _ in range(3))
                + "</ul>"
            )
        if kind == "quote" and self.chance(0.5):
            return f"<blockquote>{self.content('p', self.sentence(4, 40))}</blockquote>"
        if kind == "quote":
            return self.content(
                self.random.choice(["blockquote", "pre"]), self.sentence(4, 40)
            )
        if kind == "table":
            rows = (
                "".join(self.content(cell_tag, self.text(1, 4)) for _ in range(2))
                for cell_tag in ("th", "td")
            )
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        return self.content(
            tag,
            self.sentence(*((1, 7) if kind == "short" else (8, 120))),
            self.chance(0.15),
        )

    def body(self, tag: str) -> str:
        parts = []
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8])):
            parts.append(
                self.paragraph(tag)
                + (self.extra(named=True) if self.chance(0.08) else "")
            )
        return "".join(parts)

    def section(self, section_tag: str, tag: str) -> str:
        heading = self.content("h2", self.text(1, 5)) if self.chance(0.6) else ""
        return f"<{section_tag}{self.topic('id', 0.6 if section_tag == 'section' else 0.1)}>{heading}{self.body(tag)}</{section_tag}>"

    def article(self) -> str:
        title_tag = "h2" if self.chance(0.15) else "h1"
        title = self.content(title_tag, self.text(1, 14)) if self.chance(0.8) else ""
        title_outside_article = self.chance(0.1)
        if self.style != "plain" and not title_outside_article and self.chance(0.25):
            title = self.wrap("header", title, named=True)
        tag = "div" if self.chance(0.08) else "p"
        structure = self.random.choices(["flat", "nested", "sections"], [5, 2, 3])[0]
        if structure == "sections":
            section_tag = self.random.choice(["section", "section", "div"])
            body = self.body(tag) if self.chance(0.5) else ""
            body += "".join(
                self.section(section_tag, tag) for _ in range(self.random.randint(1, 3))
            )
        else:
            body = (
                self.body(tag)
                if structure == "flat"
                else f"<div>{self.body(tag)}</div>"
            )
        trailing_html = self.wrap(
            "footer", self.filler(2, 15), named=True
        ) * self.chance(0.1)
        trailing_html += (
            self.comments() if self.style != "plain" and self.chance(0.1) else ""
        )
        if title_outside_article:
            return title + self.wrap("article", body + trailing_html)
        return self.wrap("article", title + body + trailing_html)

    def page(self) -> tuple[str, str]:
        site_name = (
            self.link(2)
            if self.style == "plain" or self.chance(0.5)
            else self.text(1, 10)
        )
        logo = f"<h1>{site_name}</h1>" * self.chance(0.4) + self.filler(
            1, 20
        ) * self.chance(0.5)
        menu = self.wrap("menu", self.links()) * self.chance(0.9)
        header = (
            self.wrap("header", logo + menu, named=self.style != "plain")
            if self.chance(0.5)
            else menu
        )
        before, after = (
            "".join(self.extra() for _ in range(self.random.randint(0, 2)))
            for _ in range(2)
        )
        main_html = (self.article() if self.chance(0.98) else "") + (
            self.comments() if self.chance(0.4) else ""
        )
        if self.chance(0.3):
            wrappers = [
                "<main>{}</main>",
                '<div class="wrap has-sidebar">{}</div>',
                "<div>{}</div>",
            ]
            main_html = self.random.choice(wrappers).format(main_html)
        legal = (
            "&copy; " * self.chance(0.7)
            + self.filler(2, 30)
            + self.links() * self.chance(0.3)
        )
        footer = self.wrap("footer", legal) * self.chance(0.9)
        body = f"{header}{before}{main_html}{after}{footer}"
        if self.chance(0.05):
            notice = f"&copy; {self.text(2, 12)}"
            body = f"<table><tr><td>{header}<tr><td>{self.links()}<td>{main_html}<tr><td>{notice}</table>"
        return f"<html><body>{body}</body></html>", BLOCK_SEPARATOR.join(self.main)


def generate_labelled_pages(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages ``(html, text)`` for training an extractor, alone or with your own labelled pages."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*(Layout(seed).page() for seed in batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "text": text})

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, text string"
    )
