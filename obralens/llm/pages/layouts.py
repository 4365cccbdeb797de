"""Generate synthetic labelled pages for training when no annotated pages are available.

The text is filler, since no feature depends on the words themselves. The markup varies as it does
on real sites: semantic tags, plain `div`s or tables, descriptive or meaningless class names, and
boilerplate around and inside the article. Articles are as likely to be a few short lines as they
are to be long, and may be shorter than their comment sections.
"""

from collections.abc import Callable
from random import Random

from obralens.llm.pages.dom import LABEL_ATTRIBUTE
from obralens.llm.pages.features import NAME_GROUPS

FILLER_WORDS = (
    "a of the and with river stone garden evening question mountains understand".split()
)

# Class names that carry no information about an element's content.
NEUTRAL_NAMES = "box col container grid inner item page panel row unit wrap wrapper x1 css-9f".split()


def labelled_page(seed: int) -> str:
    """Generate the HTML page for `seed`, with its main text marked by `LABEL_ATTRIBUTE`."""
    return _SyntheticSite(seed).page()


class _SyntheticSite(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.semantic_rate = self.choice([0, 0, 0.6, 1, 1])
        self.naming_rate = self.choice([0, 0.5, 0.9, 1, 1])

    def page(self) -> str:
        main = self.some(0.25, self.links, self.advert) + self.article()
        main += self.some(0.3, self.teasers, self.advert, self.form) + self.some(
            0.4, self.comments
        )
        columns = [self.some(0.25, self.sidebar), main, self.some(0.45, self.sidebar)]
        top = self.some(0.25, self.notice) + self.some(0.65, self.masthead, self.menu)
        top += self.some(0.3, self.advert)
        bottom = self.some(0.1, self.comments) + self.some(0.85, self.footer)
        bottom += self.some(0.2, self.notice)
        if self.chance(0.1):
            rows = (
                [top or self.link_list()],
                columns,
                [self.choice([bottom, self.line()])],
            )
            html = (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(row) for row in rows)
                + "</table>"
            )
        else:
            columns[1] = (
                self.region("main", "content", main) if self.chance(0.5) else main
            )
            html = top + self.wrapped("".join(columns)) + bottom
        if self.chance(0.06):
            return (
                self.article()
                if self.chance(0.5)
                else self.main_text(self.paragraphs(1, 4))
            )
        return f"<form>{html}</form>" if self.chance(0.03) else self.wrapped(html)

    def article(self) -> str:
        n_blocks = self.choice([1, 1, 2, 3, 4, 6, 9, 14, 24])
        text_fn = self.choices(
            [self.paragraph, self.div_paragraph, self.bare_text], [12, 1, 1]
        )[0]
        builders = text_fn, self.heading, self.bullets, self.exhibit, self.interruption
        weights = self.choice([[1, 0, 0, 0, 0], [20, 3, 2, 4, 0], [12, 2, 1, 2, 3]])
        blocks = [
            text_fn(),
            *(fn() for fn in self.choices(builders, weights, k=n_blocks - 1)),
        ]
        if self.chance(0.2):
            step = self.randint(1, 4)
            tag = self.choice(["section", "div"])
            sections = ("".join(blocks[i : i + step]) for i in range(0, n_blocks, step))
            blocks = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = "".join(blocks)
        body = self.region("div", "content", body) if self.chance(0.35) else body

        level = self.choice([1, 1, 1, 1, 2])
        title = f"<h{level}>{self.line()}</h{level}>" if self.chance(0.9) else ""
        title += self.not_main(self.some(0.15, self.byline))
        title = self.region("header", "header", title) if self.chance(0.2) else title
        tail = self.not_main(
            self.some(0.1, self.links, self.teasers, self.footer, self.comments)
        )
        if self.chance(0.12):
            return self.main_text(
                title + self.region("article", "content", body + tail)
            )
        if self.chance(0.05):
            return self.main_text(title + body)
        return self.main_text(self.region("article", "content", title + body + tail))

    def paragraph(self) -> str:
        return f"<p>{self.prose()}</p>"

    def paragraphs(self, min_count: int, max_count: int) -> str:
        return self.several(min_count, max_count, self.paragraph)

    def div_paragraph(self) -> str:
        return f"<div>{self.prose()}</div>"

    def bare_text(self) -> str:
        return f"{self.prose()}<br><br>"

    def heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.randint(2, 4), self.line())

    def bullets(self) -> str:
        return "<ul>" + self.several(1, 5, lambda: f"<li>{self.any_text()}") + "</ul>"

    def exhibit(self) -> str:
        return self.choice(
            [self.quotation, self.quotation, self.table, self.figure, self.source]
        )()

    def figure(self) -> str:
        return f"<figure><img><figcaption>{self.any_text()}</figcaption></figure>"

    def source(self) -> str:
        return f"<p>{self.words(0, 4)} {self.link(9)}.</p>"

    def quotation(self) -> str:
        content = self.choice([self.prose, self.paragraph])()
        return "<{0}>{1}</{0}>".format(self.choice(["blockquote", "pre"]), content)

    def table(self) -> str:
        build_row = lambda: "<tr>" + self.several(
            2, 3, lambda: f"<td>{self.words(1, 6)}"
        )
        return f"<table>{self.several(1, 3, build_row)}</table>"

    def interruption(self) -> str:
        """Generate in-article boilerplate. Plain-text adverts are identifiable only by markup."""
        if self.chance(0.4):
            return self.not_main(self.choice([self.links, self.form, self.teasers])())
        tag = self.choice(["div", "div", "aside", "p", "section"])
        content = self.any_text()
        content = content if tag == "p" or self.chance(0.5) else f"<p>{content}</p>"
        class_name = "" if tag == "aside" and self.chance(0.5) else self.name("insert")
        return self.not_main(f'<{tag} class="{class_name}">{content}</{tag}>')

    def byline(self) -> str:
        return '<{0} class="byline">{1}</{0}>'.format(
            self.choice(["p", "div"]), self.words(2, 7)
        )

    def masthead(self) -> str:
        brand = self.link() if self.chance(0.6) else self.words(1, 3)
        brand = "<{0}>{1}</{0}>".format(
            self.choice(["h1", "h2", "div", "div", "span"]), brand
        )
        slogan = self.some(0.35, lambda: f"<p>{self.line()}</p>", self.menu, self.form)
        return self.region("header", "header", brand + slogan)

    def menu(self) -> str:
        return self.region("nav", "furniture", self.link_list())

    def links(self) -> str:
        return self.region(
            "div", self.choice(["furniture", "insert"]), self.link_list()
        )

    def link_list(self) -> str:
        if self.chance(0.35):
            return self.some(0.3, lambda: self.words(1, 2)) + self.several(
                2, 7, self.link, " | "
            )
        return "<ul>" + self.several(1, 6, lambda: f"<li>{self.link()}</li>") + "</ul>"

    def advert(self) -> str:
        content = self.choice(
            [self.any_text, self.any_text, self.paragraph, self.link]
        )()
        return self.region(self.choice(["div", "div", "aside"]), "insert", content)

    def notice(self) -> str:
        content = self.choice([self.prose, self.paragraph])()
        return self.region(
            "div", "insert", content + self.some(0.5, self.link, "<input>".format)
        )

    def form(self) -> str:
        fields = self.several(
            1, 3, lambda: f"<p><label>{self.words(1, 3)}</label><input></p>"
        )
        fields = fields if self.chance(0.5) else "<input><button>go</button>"
        return f"<form>{self.some(0.4, self.heading, self.paragraph)}{fields}</form>"

    def teasers(self) -> str:
        tag = self.choice(["div", "li", "article"])
        has_summary = self.choice([0, 1])
        teaser = (
            lambda: f"<{tag}><h3>{self.link(9)}</h3>{self.paragraph() * has_summary}</{tag}>"
        )
        content = self.some(0.7, self.heading) + self.several(2, 4, teaser)
        return self.region(self.choice(["section", "aside"]), "insert", content)

    def sidebar(self) -> str:
        about = lambda: self.wrapped(
            self.some(0.6, self.heading) + self.paragraphs(1, 3)
        )
        widget = lambda: self.choice(
            [about, about, self.links, self.teasers, self.advert]
        )()
        return self.region("aside", "furniture", self.several(1, 3, widget))

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        has_author = self.choice([0, 1, 1])

        def build_comment() -> str:
            author = (
                f"<div>{self.choice([self.link(), self.words(1, 4)])}</div>"
                * has_author
            )
            return self.region(tag, "comments", author + self.paragraphs(1, 2))

        entries = self.several(
            1, 7, build_comment if self.chance(0.85) else self.paragraph
        )
        content = self.some(0.7, self.heading) + entries + self.some(0.3, self.form)
        return self.region("section", "comments", content)

    def footer(self) -> str:
        footer_text = self.choice([self.any_text, self.paragraph])()
        return self.region(
            "footer", "furniture", self.some(0.4, self.link_list) + footer_text
        )

    def region(self, semantic_tag: str, group: str, content: str) -> str:
        tag = semantic_tag if self.chance(self.semantic_rate) else "div"
        is_named = self.chance(
            self.naming_rate * (1 if tag in ("div", "section") else 0.5)
        )
        class_name = self.name(group) if is_named else self.choice(NEUTRAL_NAMES)
        return f'<{tag} class="{class_name}">{self.wrapped(content)}</{tag}>'

    def name(self, group: str) -> str:
        """Pick a class name from `group`, sometimes with a misleading prefix (`post-comments`)."""
        noise_group = (
            self.choice(["furniture", "header"]) if group == "content" else "content"
        )
        add_noise = self.chance(0.04 if group == "content" else 0.2)
        groups = [noise_group, group] if add_noise else [group]
        return "-".join(self.choice(NAME_GROUPS[key].split()) for key in groups)

    def wrapped(self, content: str) -> str:
        while self.chance(0.2):
            content = f'<div class="{self.choice(NEUTRAL_NAMES)}">{content}</div>'
        return content

    def main_text(self, content: str) -> str:
        return f'<mark {LABEL_ATTRIBUTE}="1">{content}</mark>'

    def not_main(self, content: str) -> str:
        return f'<mark {LABEL_ATTRIBUTE}="0">{content}</mark>'

    def prose(self) -> str:
        def build_sentence() -> str:
            inline = self.choices(
                ["", f"<b>{self.words(1, 3)}</b>", self.link()], [12, 1, 1]
            )[0]
            return f"{self.words(0, 8)} {inline} {self.words(1, 10)}."

        text = self.several(1, self.choice([1, 2, 5, 12]), build_sentence, " ")
        return text if self.chance(0.85) else text[:-1]

    def any_text(self) -> str:
        return self.choice([self.line, self.prose])()

    def line(self) -> str:
        return self.words(1, 11) + self.some(0.25, ".".format)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def words(self, min_count: int, max_count: int) -> str:
        return " ".join(
            self.choices(FILLER_WORDS, k=self.randint(min_count, max_count))
        )

    def several(
        self, min_count: int, max_count: int, fn: Callable[[], str], sep: str = ""
    ) -> str:
        return sep.join(fn() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(fn() for fn in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random() < probability
