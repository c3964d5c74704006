"""Synthetic labelled starter pages: placeholder text in common website layouts.

They bootstrap extractor training before any real pages are labelled, and cover layouts missing from
a corpus's own pages with semantic markup. Each page identifies its regions by semantic tags, by
descriptive class names, or not at all, so the model also learns text and position features.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.html_blocks import REGION_KEYWORDS

NUM_STARTER_PAGES = 600
FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua enim ad".split()
SEMANTIC_TAGS = {
    "content": "article",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}


def generate_starter_pages(
    spark: SparkSession, count: int = NUM_STARTER_PAGES, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their ``html`` and expected main ``text``."""
    pages = [
        _PageGenerator(Random(f"{seed} {page_index}")).write()
        for page_index in range(count)
    ]
    return spark.createDataFrame(pages, "html string, text string")


class _PageGenerator:
    def __init__(self, rng: Random):
        self.draw = rng
        self.naming = rng.choices(["tags", "classes", "none"], [2, 2, 1])[0]
        self.main_blocks: list[str] = []

    def write(self) -> tuple[str, str]:
        body = self.draw.choices(
            [self.whole_page, self.article, self.fragment], [18, 1, 1]
        )[0]()
        return body, "\n\n".join(self.main_blocks)

    def fragment(self) -> str:
        if self.draw.random() < 0.3:
            return self.draw.choice([self.menu, self.footer])()
        return self.main(self.draw.choice(["body", "div", "p", "span"]), self.prose())

    def whole_page(self) -> str:
        top = self.some(0.6, self.notice, self.header, self.menu, self.advert)
        middle = self.some(0.2, self.menu, self.sidebar) + self.article()
        middle += self.some(0.4, self.advert, self.comments, self.form, self.sidebar)
        wrapper_tag = self.draw.choice(
            ["main", "div"] if self.naming == "tags" else ["div", "td"]
        )
        if self.draw.random() < 0.6:
            middle = f"<{wrapper_tag}>{middle}</{wrapper_tag}>"
        bottom = self.some(0.9, self.footer) + self.some(0.2, self.notice)
        return f"<html><body>{top}{middle}{bottom}</body></html>"

    def some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.draw.random() < probability
        )

    def several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self.draw.randint(1, max_count)))

    def words(self, min_words: int, max_words: int) -> str:
        sampled_words = self.draw.choices(
            FILLER_WORDS, k=self.draw.randint(min_words, max_words)
        )
        # The random numeric suffix avoids accidental duplicates among short blocks.
        return f"{' '.join(sampled_words).capitalize()}{self.draw.randrange(10**6)}"

    def prose(self) -> str:
        return self.words(1, self.draw.choice([5, 20, 60, 120])) + self.draw.choice(
            "....!x"
        )

    def link(self) -> str:
        return f'<a href="#">{self.words(1, self.draw.choice([2, 8]))}</a>'

    def region(self, name: str, inner_html: str) -> str:
        if self.naming == "tags" and name in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[name]}>{inner_html}</{SEMANTIC_TAGS[name]}>"
        use_keyword = self.naming != "none" and self.draw.random() < 0.95
        class_name = (
            self.draw.choice(REGION_KEYWORDS[name].split()) if use_keyword else "box"
        )
        tag = self.draw.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def line(self, text: str) -> str:
        return self.draw.choice(["<p>{}</p>", "<div>{}</div>"]).format(text)

    def links(self) -> str:
        if self.draw.random() < 0.3:
            return f"<div>{self.several(8, lambda: self.link() + ' | ')}</div>"
        return f"<ul>{self.several(8, lambda: f'<li>{self.link()}</li>')}</ul>"

    def menu(self) -> str:
        return self.region("menu", self.links())

    def header(self) -> str:
        site_name = self.draw.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
            self.words(1, 3)
        )
        return self.region(
            "header", site_name + self.some(0.4, lambda: self.line(self.words(3, 12)))
        )

    def notice(self) -> str:
        return self.region(
            "notice", self.line(f"{self.words(8, 40)}. {self.some(0.5, self.link)}")
        )

    def advert(self) -> str:
        text = self.draw.choice([self.link(), self.words(3, 30) + "."])
        return self.region("advert", self.draw.choice([text, self.line(text)]))

    def form(self) -> str:
        return self.region(
            "form", self.several(2, lambda: self.line(self.words(1, 15)))
        )

    def sidebar(self) -> str:
        blurb = self.some(0.4, lambda: self.line(self.words(8, 50) + "."))
        return self.region(
            "sidebar", f"<h3>{self.words(1, 3)}</h3>{blurb}{self.links()}"
        )

    def footer(self) -> str:
        legal_notice = self.line(f"{self.draw.choice(['© ', ''])}{self.words(2, 25)}.")
        return self.region("footer", self.some(0.4, self.links) + legal_notice)

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.some(0.7, lambda: self.line(self.words(1, 4)))
            return self.region("comments", f"{author}<p>{self.words(3, 60)}.</p>")

        return self.region(
            "comments", f"<h3>{self.words(1, 2)}</h3>{self.several(5, build_comment)}"
        )

    def main(self, tag: str, text: str, linked: str = "") -> str:
        self.main_blocks.append(f"{linked} {text}".strip())
        return f'<{tag}><a href="#">{linked}</a> {text}</{tag}>'

    def passage(self) -> str:
        def build_table_row() -> str:
            return (
                f"<tr>{self.several(3, lambda: self.main('td', self.words(1, 5)))}</tr>"
            )

        builder_weights = {
            lambda: self.main("p", self.prose()): 20,
            lambda: self.main("p", self.prose(), linked=self.words(1, 4)): 3,
            lambda: self.main(self.draw.choice(["h2", "h3"]), self.words(1, 8)): 3,
            lambda: self.main(
                self.draw.choice(["blockquote", "pre", "div"]), self.prose()
            ): 2,
            lambda: f"<ul>{self.several(4, lambda: self.main('li', self.words(1, 15)))}</ul>": 2,
            lambda: f"<table>{self.several(3, build_table_row)}</table>": 1,
            self.advert: self.naming != "none",
            self.sidebar: 0.5,
        }
        return self.draw.choices(list(builder_weights), builder_weights.values())[0]()

    def article(self) -> str:
        title = self.some(0.9, lambda: self.main("h1", self.words(1, 12)))
        layout = self.draw.choice(
            ["flat", "flat", "headed", "wrapped", "sections", "title first"]
        )
        body = self.several(14, self.passage)
        if layout == "headed":
            title = self.region(
                "header", title + self.some(0.5, lambda: self.line(self.link()))
            )
        elif layout == "wrapped":
            body = f"<div>{body}</div>"
        elif layout == "sections":
            body = f"<section>{body}</section><section>{self.several(6, self.passage)}</section>"
        body += self.some(0.12, self.menu, self.form, self.footer, self.comments)
        if layout == "title first":
            return title + self.region("content", body)
        return self.region("content", title + body)
