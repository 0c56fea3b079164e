"""Synthetic labelled pages for training the text extractor until real labelled data is available.

Pages come from a seeded random generator. They surround an article with boilerplate (menus, notices, adverts,
forms and comments) in common markup styles: semantic elements, ``div`` elements with a class or ID, and plain ones.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

_CONTENT_NAMES = [
    "content",
    "main",
    "post",
    "entry-content",
    "article-body",
    "story",
    "mainContent",
    "post-text",
]


def generate_starter_pages(
    spark: SparkSession, count: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages as ``(html, main_text)`` rows."""
    pages = [_PageGenerator(f"{seed}:{i}").page() for i in range(count)]
    return spark.createDataFrame(pages, "html string, main_text string")


class _PageGenerator(Random):
    def page(self) -> tuple[str, str]:
        self.style = self.choice(["semantic", "semantic", "named", "named", "nameless"])
        self.lines: list[str] = []
        if self.random() < 0.1:
            return self.bare_text(), "\n".join(self.lines)
        header = self.some(self.menu, self.masthead, self.notice, self.advert)
        content = self.article() + self.some(
            self.comments, self.sidebar, self.advert, self.form
        )
        if self.random() < 0.4:
            content = (
                f"<div>{content}</div>"
                if self.random() < 0.5
                else self.region("main", _CONTENT_NAMES, content)
            )
        body = (
            header
            + content
            + self.some(self.footer, self.footer, self.notice, self.menu)
        )
        wrapper = self.choice(
            [
                "{}",
                "{}",
                "{}",
                "<div>{}</div>",
                "<div><div>{}</div></div>",
                "<form>{}</form>",
            ]
        )
        return (
            f"<html><title>{self.words(2, 6)}</title><body>{wrapper.format(body)}</body>",
            "\n".join(self.lines),
        )

    def bare_text(self) -> str:
        """Generate main text with no title and little or no markup."""
        texts = [
            self.wanted(self.words(1, self.choice([3, 30, 200])))
            for _ in range(self.choice([1, 1, 3]))
        ]
        prefix, suffix = self.choice(
            [("<p>", "</p>"), ("<div>", "</div>"), ("", "<hr>")]
        )
        return "".join(prefix + text + suffix for text in texts)

    def article(self) -> str:
        has_markup_hints = self.style != "nameless"
        if has_markup_hints and self.random() < 0.1:
            return self.region("article", _CONTENT_NAMES, self.bare_text())
        num_blocks = self.choice(
            [0, 1, 1, 2, 3, 5, 9, 30] if has_markup_hints else [4, 6, 9, 15]
        )
        title = f"<h1>{self.wanted(self.words(1, 12))}</h1>"
        parts = [
            (
                f"<header>{title}</header>"
                if has_markup_hints and self.random() < 0.15
                else title
            )
        ]
        max_words = self.choice([4, 15, 60, 150, 400]) if has_markup_hints else 150
        for _ in range(num_blocks):
            parts.append(self.article_block(max_words))
            if has_markup_hints and self.random() < 0.1:
                parts.append(self.choice([self.advert, self.sidebar, self.form])())
        if has_markup_hints and self.random() < 0.3:
            parts.append(self.some(self.comments, self.footer))
        return self.region(
            self.choice(["article", "article", "main"]), _CONTENT_NAMES, "".join(parts)
        )

    def article_block(self, max_words: int) -> str:
        def generate_items(tag: str, max_item_words: int) -> str:
            texts = [
                self.wanted(self.words(1, max_item_words))
                for _ in range(self.randint(2, 4))
            ]
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        match self.choices(
            ["p", "h2", "ul", "table", "blockquote", "linked"], [14, 1, 1, 1, 1, 2]
        )[0]:
            case "ul":
                return f"<ul>{generate_items('li', 15)}</ul>"
            case "table":
                return f"<table><tr>{generate_items('td', 3)}</tr><tr>{generate_items('td', 3)}</tr></table>"
            case "linked":
                text = self.words(3, max_words)
                link_text = self.words(1, 4)
                self.wanted(f"{text} {link_text}")
                return f'<p><em>{text}</em> <a href="/">{link_text}</a></p>'
            case tag:
                return f"<{tag}>{self.wanted(self.words(1, 8 if tag == 'h2' else max_words))}</{tag}>"

    def menu(self) -> str:
        return self.region(
            "nav", ["menu", "navbar", "main-nav", "breadcrumbs"], self.links(2)
        )

    def masthead(self) -> str:
        inner_html = f"<h1>{self.words(1, 3)}</h1>{self.some(self.menu)}<p>{self.words(2, 9)}</p>"
        return self.region("header", ["header", "site-header", "masthead"], inner_html)

    def sidebar(self) -> str:
        inner_html = f"<h3>{self.words(1, 3)}</h3>{self.links(8)}{self.some(lambda: f'<p>{self.aside_words()}</p>')}"
        return self.region(
            "aside", ["sidebar", "widget", "related-posts", "share"], inner_html
        )

    def footer(self) -> str:
        inner_html = self.choice(["{}", "<p>{}</p>"]).format(
            self.aside_words()
        ) + self.some(lambda: self.links(2))
        return self.region("footer", ["footer", "site-footer", "copyright"], inner_html)

    def notice(self) -> str:
        inner_html = f"<p>{self.aside_words()}</p><button>{self.words(1, 2)}</button>"
        return self.region(
            None, ["cookie-notice", "consent", "alert", "banner", "box"], inner_html
        )

    def advert(self) -> str:
        inner_html = self.choice(
            ["{}", "{}", "<p>{}</p>", '<a href="/">{}</a>']
        ).format(self.aside_words())
        return self.region(
            None, ["ad", "ads", "advert", "sponsored-content", "promo"], inner_html
        )

    def form(self) -> str:
        return f"<form><p>{self.words(3, 20)}</p><label>{self.words(1, 2)}</label><input></form>"

    def comments(self) -> str:
        def generate_comment() -> str:
            inner_html = (
                f'<a href="/">{self.words(1, 2)}</a><p>{self.aside_words()}</p>'
            )
            return self.region(
                "article", ["comment", "comment-body", "text", "item"], inner_html
            )

        thread = "".join(generate_comment() for _ in range(self.randint(1, 6)))
        return self.region(
            None,
            ["comments", "post-comments", "discussion"],
            f"<h3>{self.words(1, 2)}</h3>{thread}",
        )

    def region(self, tag: str | None, names: list[str], inner_html: str) -> str:
        if self.style == "nameless":
            return f"<div>{inner_html}</div>"
        if tag and self.style == "semantic":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div {self.choice(["class", "id"])}="{self.choice(names)}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.randint(1, 7))
        ]
        return (
            " ".join(links)
            if self.random() < 0.3
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.random() < 0.5)

    def wanted(self, line: str) -> str:
        self.lines.append(line)
        return line

    def aside_words(self) -> str:
        return self.words(
            2, 20 if self.style == "nameless" else self.choice([10, 25, 90])
        )

    def words(self, min_words: int, max_words: int) -> str:
        letters = string.ascii_lowercase
        words = (
            "".join(self.choices(letters, k=self.randint(3, 8)))
            for _ in range(self.randint(min_words, max_words))
        )
        period_probability = self.choice([0, 0.05, 0.1, 0.3])
        return " ".join(
            word + "." * (self.random() < period_probability) for word in words
        )
