"""Synthetic labelled pages in common layouts, for training the block classifier before you have labelled data.

The text consists of placeholder words, since the classifier uses only word counts, links and markup.
"""

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each layout delimits page sections differently: semantic elements, class names, plain divs, or no containers.
_LAYOUTS = ("semantic", "named", "boxed", "flat")
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "main": "main",
    "article": "article",
    "signup": "form",
    "footer": "footer",
}


def generate_example_pages(spark: SparkSession, num_pages: int = 400) -> DataFrame:
    """Generate pages with columns ``html`` and ``main_blocks`` (the text of each article block)."""
    pages = [_Page(seed) for seed in range(num_pages)]
    html = [page.render() for page in pages]
    return spark.createDataFrame(pa.table({"html": html, "main_blocks": [page.main_blocks for page in pages]}))


class _Page:
    def __init__(self, seed: int):
        self.draw, self.layout = random.Random(seed), _LAYOUTS[seed % len(_LAYOUTS)]
        self.serial, self.main_blocks = itertools.count(), []
        self.is_marked = self.layout in ("semantic", "named")

    def render(self) -> str:
        author = self.maybe(f"{self.link(0, 2)} {self.words(1, 4)}")
        comments = (f"<div>{author}<p>{self.filler()}</div>" for _ in self.times(1, 4))
        leading_sections = [
            self.part("cookie", f"<p>{self.filler()} {self.maybe(self.link(1, 3))}</p>"),
            self.part("header", f"<div>{self.link(1, 3)}</div>{self.maybe(f'<p>{self.words(2, 10)}</p>')}"),
            self.part("menu", self.links(1, 2)),
            self.part("ad", self.filler()),
        ]
        trailing_sections = [
            self.part("comments", f"<h3>{self.words(1, 3)}</h3>{''.join(comments)}"),
            self.part("signup", f"<p>{self.words(3, 20)}</p><input><button>{self.words(1, 2)}</button>"),
            self.part("sidebar", f"<h3>{self.words(1, 3)}</h3><p>{self.maybe(self.filler())}</p>{self.links(2, 9)}"),
            self.part("article", f"<h3>{self.link(3, 9)}</h3><p>{self.words(5, 20)}</p>"),
            self.part("footer", f"{self.maybe(self.links(1, 3))}{self.filler()}"),
        ]
        content = self.article() + self.maybe(trailing_sections.pop(0))
        content = self.maybe(content) or self.part("main", content)
        return "".join([*map(self.maybe, leading_sections), content, *map(self.maybe, trailing_sections)])

    def article(self) -> str:
        if self.is_marked and self.draw.random() < 0.15:
            return self.part("article", self.main("p", 30, 90) + self.body())
        title, body = self.main(self.maybe("h1") or "h2", 1, 14), self.body()
        match self.draw.randrange(8):
            case 0 | 3:
                return title + self.part("article", body + self.main("p", 30, 90))
            case 1:
                return self.part("article", f"{title}<div>{body}</div>")
            case 2:
                return self.part("article", f'<a href="/">{title}</a>{body}')
        return self.part("article", title + body)

    def body(self) -> str:
        # Without markup hints, a very short article is indistinguishable from boilerplate, so add a long paragraph.
        parts = [] if self.is_marked else [self.main("p", 50, 120)]
        for _ in self.times(1, self.draw.choice([2, 6, 16])):
            match self.draw.randrange(14):
                case 0:
                    parts += self.main("h2", 1, 8), self.main("p", 10, 90)
                case 1:
                    parts += "<ul>", *(self.main("li", 1, 12) for _ in self.times(2, 4)), "</ul>"
                case 2:
                    related_links = self.maybe(self.links(1, 8)) or f"<p>{self.words(1, 2)} {self.link(5, 10)}</p>"
                    parts += related_links, self.main("p", 1, 60)
                case 3 if self.is_marked:
                    parts.append(self.part("ad", self.filler()))
                case 4 | 5 | 6:
                    parts.append(self.main("p", 1, 8))
                case 7:
                    parts += "<div>", *(self.main("p", 20, 150) for _ in self.times(2, 6)), "</div>"
                case 8:
                    parts += "<table><tr>", *(self.main("td", 1, 5) for _ in self.times(2, 3)), "</table>"
                case _:
                    parts.append(self.main("p", 8, self.draw.choice([40, 250])))
        return "".join(parts)

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        num_link_words = int(len(words) * self.draw.uniform(0, 0.65)) if self.draw.random() < 0.25 else 0
        link = f'<a href="/">{" ".join(words[:num_link_words])}</a>' if num_link_words else ""
        return f"<{tag}>{link} {' '.join(words[num_link_words:])}</{tag}>"

    def part(self, name: str, inner_html: str) -> str:
        if self.layout == "semantic" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        if self.is_marked:
            return f'<div class="{name}">{inner_html}</div>'
        if name in ("cookie", "ad", "footer") and self.draw.random() < 0.4:
            return f'<div class="{name}">{inner_html}<p>{self.words(15, 80)}</div>'
        return f"<div>{inner_html}</div>" if self.layout == "boxed" else f"<p>{inner_html}</p>"

    def links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(min_words, max_words)}</li>' for _ in self.times(1, 6))}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def filler(self) -> str:
        """Generate boilerplate text: usually short, but up to paragraph length when it has its own container."""
        return self.words(1, self.draw.choice([6, 12, 16] if self.layout == "flat" else [12, 40, 130]))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(f"w{next(self.serial)}" for _ in self.times(min_words, max_words))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def maybe(self, markup: str) -> str:
        return markup if self.draw.random() < 0.6 else ""
