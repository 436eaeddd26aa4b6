"""Synthetic web pages with varied layouts, each labelled with its ground-truth main text."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from sondeline.llm.page_features import KEYWORDS_BY_CATEGORY

_WORDS = {category: words.split() for category, words in KEYWORDS_BY_CATEGORY.items()}
_NEUTRAL_WORDS = "area bar block box col container inner item list page panel row site top wrap".split()
_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PHRASES = {
    "advert": ["Advertisement", "Sponsored:"],
    "comments": ["Comments", "Reply"],
    "footer": ["© 2020", "Copyright", "All rights reserved."],
    "form": ["Subscribe to our newsletter", "Sign up", "Log in"],
    "notice": ["We use cookies.", "Your privacy"],
    "sharing": ["Share this"],
    "sidebar": ["Related", "Read more"],
}


def generate_labelled_pages(
    spark: SparkSession, num_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``html`` and its main ``text``."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(5000)]
    rows = [_SyntheticPage(rng, words).build() for _ in range(num_rows)]
    return spark.createDataFrame(rows, "html string, text string")


class _SyntheticPage:
    """Builder for a page that uses semantic tags, descriptive class names, both or neither."""

    def __init__(self, rng: random.Random, words: list[str]):
        self.chance = rng
        self.pick = rng.choice
        self.words = words
        self.semantic, self.named = self.pick(
            [(1, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]
        )
        self.marked = self.semantic or self.named
        self.main_text: list[str] = []

    def build(self) -> tuple[str, str]:
        html = self.fragment() if self.maybe(0.08) else self.framed()
        return html, " ".join(self.main_text)

    def fragment(self) -> str:
        """Generate a short HTML fragment with no surrounding boilerplate."""
        tags = [
            self.pick(["p", "p", "div", "h1", "pre", "font"])
            for _ in range(self.count(1, 3))
        ]
        html = " ".join(self.kept(tag, 1, 80) for tag in tags)
        wrapper_tag = self.pick(["article", "div", "main"])
        return self.element(wrapper_tag, html) if self.maybe(0.3) else html

    def framed(self) -> str:
        before = self.some(0.45, "notice", "header", "menu", "advert")
        content = self.article() if self.maybe(0.96) or not self.marked else ""
        if content.startswith("<article"):
            content = self.stray() + content + self.stray()
        if self.maybe(0.4):
            content = self.wrapper(
                self.some(0.15, "menu", "advert") + content + self.trailers(0.3)
            )
        columns = [self.some(0.15, "sidebar"), content, self.some(0.35, "sidebar")]
        if not self.semantic and self.maybe(0.2):
            content = f"<table><tr><td>{'</td><td>'.join(filter(None, columns))}</td></tr></table>"
        else:
            content = (
                self.wrapper("".join(columns)) if self.maybe(0.3) else "".join(columns)
            )
        after = self.trailers(0.2) + self.some(0.8, "footer") + self.some(0.1, "notice")
        body = before + content + after if self.maybe(0.93) else content
        return self.wrapper(body) if self.maybe(0.2) else body

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability

    def count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from ``[low, high]``, favouring small values."""
        return int(low * ((high + 1) / low) ** self.chance.random())

    def prose(self, min_words: int, max_words: int, category: str = "") -> str:
        text = " ".join(
            self.chance.choices(self.words, k=self.count(min_words, max_words))
        )
        phrases = _PHRASES.get(category)
        return f"{self.pick(phrases)} {text}" if phrases and self.maybe(0.5) else text

    def element(self, tag: str, inner_html: str, css_class: str = "") -> str:
        if not css_class and self.maybe(0.25):
            css_class = self.pick([*_NEUTRAL_WORDS, *self.words[:40]])
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def name(self, category: str) -> str:
        suffix = (
            self.pick([*_NEUTRAL_WORDS, *_WORDS["content"]]) if self.maybe(0.4) else ""
        )
        return f"{self.pick(_WORDS[category])}-{suffix}"

    def wrapper(self, inner_html: str) -> str:
        tag = (
            "main"
            if self.semantic and "<main" not in inner_html and self.maybe(0.6)
            else "div"
        )
        misleading_class = (
            f"{self.pick(['has', 'no', 'with'])}-{self.name(self.pick(list(_PHRASES)))}"
        )
        css_class = self.pick(
            ["", "", self.name("content"), self.name("content"), misleading_class]
        )
        return self.element(
            "form" if self.maybe(0.02) else tag, inner_html, css_class * self.named
        )

    def article(self) -> str:
        headline = self.headline() if self.maybe(0.85) else ""
        blocks = self.blocks()
        footer = self.trailers(0.2) + self.some(0.15, "footer") if self.marked else ""
        tag = (
            self.pick(["article"] * 5 + ["main", "section", "div"])
            if self.semantic
            else "div"
        )
        css_class = self.name("content") * (self.named and self.maybe(0.85))
        match self.chance.randrange(14):
            case 0:
                return "".join([headline, *blocks, footer])
            case 1:
                return headline + self.element(
                    tag, "".join([*blocks, footer]), css_class
                )
            case 2 | 3 if css_class:
                mid = len(blocks) // 2
                halves = "".join([headline, *blocks[:mid]]), "".join(blocks[mid:])
                return self.clutter("advert").join(
                    self.element("div", h, css_class) for h in halves
                )
        return self.element(tag, "".join([headline, *blocks, footer]), css_class)

    def headline(self) -> str:
        self.main_text.append(self.prose(1, 14))
        title = self.pick(["{}"] * 7 + ['<a href="/">{}</a>']).format(
            self.main_text[-1]
        )
        html = self.element(self.pick(["h1"] * 4 + ["h2"]), title)
        if self.marked and self.maybe(0.2):
            tag = self.pick(["p", "div", "span"])
            html += self.element(tag, self.prose(2, 8), self.name("sharing"))
        if self.marked and self.maybe(0.2):
            tag = "header" if self.semantic else "div"
            return self.element(tag, html, self.name("header") * self.named)
        return html

    def blocks(self) -> list[str]:
        num_blocks = (
            self.count(1 if self.marked else 2, 14)
            if self.maybe(0.96)
            else self.count(20, 200)
        )
        max_words = (
            self.pick([4, 30, 80, 150] if self.marked else [80, 150])
            // (1 + num_blocks // 20)
            + 1
        )
        if self.maybe(0.06):
            self.main_text += [self.prose(1, max_words) for _ in range(num_blocks)]
            return [f"{line}<br>" for line in self.main_text[-num_blocks:]]
        tag = self.pick(["p"] * 9 + ["div"])
        blocks = [
            self.block(tag, 1 if self.marked else max_words // 8, max_words)
            for _ in range(num_blocks)
        ]
        if self.maybe(0.15):
            tag, group_size = "section" if self.semantic else "div", self.count(1, 5)
            starts = range(0, num_blocks, group_size)
            blocks = [
                self.element(tag, "".join(blocks[i : i + group_size])) for i in starts
            ]
        if self.maybe(0.25):
            return [
                self.element("div", "".join(blocks), self.name("content") * self.named)
            ]
        return blocks

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a paragraph, sometimes followed by another content element or boilerplate."""
        paragraph = self.kept(tag, max(min_words, 1), max_words)
        item_range = range(self.count(2, 8))
        match self.chance.randrange(40):
            case 0 | 1 | 2:
                return paragraph + self.kept(self.pick(["h2", "h3", "h4"]), 1, 9)
            case 3 | 4:
                items = "".join(self.kept("li", 1, 25) for _ in item_range)
                return paragraph + self.element(self.pick(["ul", "ol"]), items)
            case 5:
                cell_tags = ["th", *("td" for _ in item_range)]
                rows = "".join(
                    f"<tr>{self.kept(c, 1, 4)}{self.kept(c, 1, 9)}</tr>"
                    for c in cell_tags
                )
                return paragraph + self.element(
                    "table", self.pick(["", "<tbody>"]) + rows
                )
            case 6:
                return paragraph + self.kept(
                    self.pick(["blockquote", "pre", "div"]), 3, 60
                )
            case 7:
                outer_tag, inner_tag = self.pick(
                    [("blockquote", "p"), ("figure", "figcaption")]
                )
                return paragraph + self.element(outer_tag, self.kept(inner_tag, 2, 40))
            case 8:
                entry = self.kept("dt", 1, 3) + self.kept("dd", 2, 30)
                return paragraph + self.element("dl", entry)
            case 9:
                self.main_text.append(self.prose(1, max_words))
                return f"{paragraph}{self.main_text[-1]}<br>"
            case 10 | 11 | 12 | 13 if self.marked:
                return paragraph + self.clutter(
                    self.pick(["advert", "menu", *_PHRASES])
                )
        return paragraph

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = inner_html = self.prose(
            min_words, max_words, self.pick(list(_PHRASES)) * self.maybe(0.1)
        )
        while self.maybe(0.2):
            inline_text = self.prose(1, 6)
            tail_text = self.prose(1, max_words) * self.maybe(0.8)
            inline_html = self.element(
                self.pick(["a", "a", "span", "em", "code", "b", "sup"]), inline_text
            )
            inline_html = inline_html.replace("<a ", '<a href="/" ')
            if self.named and self.maybe(0.05):
                inline_html += self.element(
                    "span", self.prose(1, 8), self.name("advert")
                )
            text = f"{text} {inline_text} {tail_text}"
            inner_html = f"{inner_html} {inline_html} {tail_text}"
        self.main_text.append(text)
        return (
            self.element(tag, inner_html)
            if self.maybe(0.3)
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def some(self, probability: float, *categories: str) -> str:
        return "".join(
            self.clutter(category) for category in categories if self.maybe(probability)
        )

    def stray(self) -> str:
        """Occasionally generate boilerplate identifiable only by being outside ``<article>``."""
        tag = self.pick(["p", "div"])
        html = "".join(
            self.element(tag, self.prose(3, 80)) for _ in range(self.count(1, 3))
        )
        return self.pick([html, self.element("div", html)]) * self.maybe(0.15)

    def trailers(self, probability: float) -> str:
        return self.some(
            probability, "sharing", "advert", "sidebar", "comments", "form"
        )

    def clutter(self, category: str) -> str:
        max_words = 120 if self.marked else 25
        text = self.prose(2, max_words, category)
        if self.maybe(0.2):
            text += self.element(
                self.pick(["span", "em", "b"]), self.prose(1, 6), "note"
            )
        heading = (
            f"<h{self.count(2, 4)}>{self.prose(1, 3, category)}</h3>" * self.maybe(0.6)
        )
        paragraph_range = range(self.count(1, 3))
        paragraphs = "".join(
            f"<p>{self.prose(4, max_words, category)}" for _ in paragraph_range
        )
        match category:
            case "menu" | "sharing":
                inner_html = self.links()
            case "header":
                title = self.element(self.pick(["h1", "div", "p"]), self.prose(1, 4))
                body_options = [
                    "",
                    f"<p>{text}</p>",
                    self.clutter("menu"),
                    self.links(),
                ]
                inner_html = title + self.pick(body_options)
            case "sidebar":
                teaser = f"{self.element('h3', self.link(9))}{paragraphs}"
                teasers = (
                    self.element("article" if self.semantic else "div", teaser) * 2
                )
                body_options = [self.links(9), self.links(), paragraphs, teasers, text]
                inner_html = heading + self.pick(body_options)
            case "form":
                prompt = self.pick([f"<label>{text}</label>", paragraphs])
                inner_html = (
                    heading + prompt + "<input><button>Go</button>" * self.maybe(0.7)
                )
            case "comments":
                inner_html = heading + self.comments()
            case _:
                extra = self.pick(
                    ["", "", self.link(), self.links(), "<button>OK</button>"]
                )
                inner_html = self.pick([text, paragraphs]) + extra
        tag = _TAGS.get(category) if self.semantic or category == "form" else None
        css_class = self.name(category) * (self.named or self.semantic and not tag)
        if not tag or css_class and self.maybe(0.3):
            tag = self.pick(
                [
                    "div",
                    "div",
                    "section",
                    "div" if "<" in inner_html or not css_class else "p",
                ]
            )
        return self.element(tag, inner_html, css_class)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.prose(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.count(2, 9))]
        inline_links = self.pick([" ", " | "]).join(links)
        return self.pick([f"<ul><li>{'<li>'.join(links)}</ul>", inline_links])

    def comments(self) -> str:
        tag = self.pick(["div", "li", "article" if self.semantic else "div"])
        css_class = self.name("comments") * (self.named and self.maybe(0.5))
        body_class = self.name("content") * (self.named and self.maybe(0.5))
        author_tag = self.pick(["b", "div", "h4", "span"])
        author_template = self.element(author_tag, "{}", self.pick(["", "author"]))
        author_template *= not self.marked or self.maybe(0.75)
        reply_link = '<a href="/">Reply</a>' * self.maybe(0.4)
        body_only = self.marked and self.maybe(0.3)
        items = []
        for _ in range(self.count(1, 6) if self.maybe(0.95) else self.count(10, 60)):
            body_html = f"<p>{self.prose(4, 150 if self.marked else 50)}</p>"
            body_html = (
                self.element("div", body_html, body_class) if body_class else body_html
            )
            comment_html = (
                author_template.format(self.prose(1, 3)) + body_html + reply_link
            )
            items.append(
                body_html
                if body_only
                else f'<{tag} class="{css_class}">{comment_html}</{tag}>'
            )
        return (
            f"<ol>{''.join(items)}</ol>"
            if tag == "li" and not body_only
            else "".join(items)
        )
