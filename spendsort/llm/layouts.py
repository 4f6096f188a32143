"""Generate labelled training pages for the block labeller by placing real paragraphs in random layouts.

Only some sites distinguish the article from boilerplate in their markup, and a labeller trained on those
alone would overfit to it. Each region type is therefore generated with varying tags, with class or id names,
and with no hints, so the model must also learn structure and order. Some article sections also get
boilerplate-like ids, so the model cannot rely on a single keyword.
"""

import html
import random
import re
from collections.abc import Callable, Sequence
from functools import reduce

# Private-use character that prefixes each article block. It is stripped when the labels are extracted.
ARTICLE_MARK = "\ue000"

# Maps each region type to its semantic HTML tag, if any, and a typical class name.
_REGIONS = {
    "article": ("article", "post"),
    "main": ("main", "content"),
    "masthead": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "advert": (None, "advert"),
    "notice": (None, "cookie-notice"),
    "comments": (None, "comments"),
    "related": (None, "related"),
}
# Sampling weights for the block types in an article.
_STORY_BLOCKS = {
    "text": 60,
    "h2": 4,
    "h3": 2,
    "ul": 3,
    "ol": 1,
    "wrapped": 6,
    "pre": 1,
    "table": 1,
}
_WRAPPERS = (
    "blockquote",
    "blockquote p",
    "figure figcaption",
    "dl dd",
    "div",
    "div p",
    "section div p",
)
# Section anchors containing a token that sites also use for boilerplate.
_MISLEADING_TOPICS = "general-discussion related-fields depth-first-search far-side social-history market-share".split()
_PLACEHOLDER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor incididunt ut labore."


class LayoutGenerator:
    """Generates synthetic pages from a corpus of paragraphs. Output is deterministic for a given seed."""

    def __init__(self, paragraphs: Sequence[str]):
        self._words = (
            " ".join(paragraphs).replace(ARTICLE_MARK, "").split()
            or _PLACEHOLDER.split()
        )

    def page(self, seed: int) -> str:
        rng = self._random = random.Random(seed)
        self._tagged_share = rng.choice([0, 0, 0.5, 1])
        self._hinted_share = rng.choice([0, 0, 0.6, 1, 1])
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div", ""])
        self._has_classes = rng.random() < 0.6
        self._anchored_share, self._id_share = rng.choice([0, 0, 0.3, 0.8]), rng.choice(
            [0, 0, 0.7]
        )

        if rng.random() < 0.14:
            return rng.choice([self._article, self._story, self._lone_paragraph])()
        top = self._some(
            (self._masthead, 0.6),
            (self._menu, 0.8),
            (self._notice, 0.4),
            (self._advert, 0.4),
        )
        tail = self._some(
            (self._related, 0.3),
            (self._comments, 0.5),
            (self._form, 0.25),
            (self._advert, 0.2),
        )
        unwrapped_story = self._story()
        (story,) = rng.choices(
            [self._article(), self._region("main", unwrapped_story), unwrapped_story],
            [7, 2, 1],
        )
        story = rng.choice(
            [
                story + tail,
                self._region("main", story + tail),
                self._region("main", story) + tail,
            ]
        )
        columns = [
            self._some((self._sidebar, 0.3)),
            story,
            self._some((self._sidebar, 0.4)),
        ]
        middle = rng.choice(
            [
                "".join(columns),
                "".join(columns),
                self._box("".join(columns)),
                self._box("".join(map(self._box, columns))),
                _render_table([columns]),
            ]
        )
        bottom = self._some((self._form, 0.1), (self._advert, 0.1)) + self._some(
            (self._footer, 0.9)
        )
        body = top + middle + bottom + self._some((self._notice, 0.15))
        # Legacy sites use only a table and line breaks for layout.
        table_layout = _render_table([[top], columns, [bottom]])
        table_layout = (
            table_layout
            if self._hinted_share
            else re.sub(r"</?(div|p|h[1-4])\b[^>]*>", "<br>", table_layout)
        )
        return rng.choices(
            [body, self._box(body), table_layout],
            [12, 6, 2 if self._hinted_share else 9],
        )[0]

    def _article(self) -> str:
        rng = self._random
        saved_hinted_share = self._hinted_share
        is_hinted = rng.random() < saved_hinted_share or rng.random() < 0.15
        # If the article has markup hints, any boilerplate nested inside it has them too.
        self._hinted_share = 1
        inserts = [
            self._some((render, 0.15))
            for render in (self._advert, self._sidebar, self._form, self._notice)
        ]
        inserts[1] = inserts[1].replace(" id=", " class=", 1)
        tail = self._some((self._comments, 0.15), (self._footer, 0.1))
        self._hinted_share = saved_hinted_share
        inserts.append(
            self._some(
                (
                    lambda: f'<p><a href="/">{ARTICLE_MARK}{self._text(1, 9)}</a></p>',
                    0.15,
                )
            )
        )
        story = (
            self._story([*inserts * is_hinted, self._some((self._links, 0.15))])
            + tail * is_hinted
        )
        return self._region("article", story, is_hinted)

    def _story(self, inserts: Sequence[str] = ()) -> str:
        rng = self._random
        blocks = [self._story_block() for _ in range(self._count(1, 30))]
        if len(blocks) > 1 and rng.random() < 0.15 + self._anchored_share:
            size = rng.randint(1, 4)
            tag = rng.choice(["section", "section", "div"])
            sections = (
                "".join(blocks[start : start + size])
                for start in range(0, len(blocks), size)
            )
            blocks = [
                self._anchored(self._element(tag, self._marked("h2", 1, 8) + section))
                for section in sections
            ]
        for insert in inserts:
            blocks.insert(rng.randint(1, len(blocks)), insert)
        headline = self._marked(rng.choice(["h1", "h1", "h1", "h2"]), 1, 14)
        body = "".join(blocks)
        return rng.choices(
            [headline + body, headline + self._box(body), body, headline], [22, 6, 9, 1]
        )[0]

    def _lone_paragraph(self) -> str:
        paragraph = self._marked(self._paragraph_tag, 15, 200)
        return reduce(
            lambda content, _: self._box(content),
            range(self._random.randrange(6)),
            paragraph,
        )

    def _story_block(self) -> str:
        rng = self._random
        (kind,) = rng.choices(list(_STORY_BLOCKS), list(_STORY_BLOCKS.values()))
        if kind in ("ul", "ol"):
            return f"<{kind}>{self._repeat(lambda: self._marked('li', 1, 25), 2, 6)}</{kind}>"
        if kind == "table":
            return f"<table>{self._repeat(lambda: '<tr>' + self._marked('td', 1, 6) * 2, 2, 4)}</table>"
        if kind == "wrapped":
            *outer, inner = rng.choice(_WRAPPERS).split()
            return reduce(
                lambda content, tag: self._element(tag, content),
                reversed(outer),
                self._marked(inner, 1, 90),
            )
        if kind == "text":
            return self._marked(
                self._paragraph_tag, *rng.choice([(1, 30), (15, 200), (15, 200)])
            )
        return self._anchored(self._marked(kind, 1, 40 if kind == "pre" else 9))

    def _anchored(self, element: str) -> str:
        if self._random.random() >= self._anchored_share:
            return element
        return element.replace(
            " class=",
            f' id="{self._random.choice(_MISLEADING_TOPICS)}-{self._name()}" class=',
            1,
        )

    def _masthead(self) -> str:
        site_name = self._element(
            self._random.choice(["div", "h1", "h2", "p"]), self._maybe_link(1, 4)
        )
        return self._region(
            "masthead",
            site_name
            + self._some((lambda: self._prose(3, 14), 0.5), (self._menu, 0.4)),
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(3))

    def _related(self) -> str:
        return self._region("related", self._heading() + self._links())

    def _notice(self) -> str:
        controls = (lambda: self._element("button", self._text(1, 2)), 0.4), (
            lambda: self._link(1, 3),
            0.3,
        )
        return self._region("notice", self._prose(6, 45) + self._some(*controls))

    def _advert(self) -> str:
        return self._region(
            "advert", self._random.choice([self._prose, self._link])(2, 30)
        )

    def _form(self) -> str:
        controls = f"<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        return self._region(
            "form",
            self._heading() + self._some((lambda: self._prose(5, 25), 0.5)) + controls,
        )

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            card = self._element("h3", self._link(2, 9)) + self._prose(6, 30)
            return self._element(self._random.choice(["div", "div", "article"]), card)

        def render_widget() -> str:
            content = (
                self._heading()
                + self._random.choice(
                    [self._links, render_teaser, lambda: self._prose(8, 70)]
                )()
            )
            return self._random.choice([content, self._box(content)])

        return self._region("sidebar", self._repeat(render_widget, 1, 3))

    def _comments(self) -> str:
        rng = self._random
        tag = rng.choice(["div", "div", "li", "article"])
        byline_style = rng.choice(["block", "block", "inline", "no"])
        render_author = rng.choice([self._link, self._text])
        has_reply = rng.random() < 0.4

        def render_comment() -> str:
            byline = {
                "block": self._box(render_author(1, 4)),
                "inline": render_author(1, 3) + " ",
                "no": "",
            }[byline_style]
            return self._element(
                tag,
                byline + self._prose(4, 90) + self._box(self._link(1, 1)) * has_reply,
                "item",
            )

        return self._region(
            "comments", self._heading() + self._repeat(render_comment, 1, 7)
        )

    def _footer(self) -> str:
        small_print = self._repeat(lambda: self._prose(3, 40), 1, 2)
        return self._region(
            "footer",
            self._some((lambda: self._links(3), 0.4), (lambda: small_print, 0.9)),
        )

    def _region(self, kind: str, content: str, is_hinted: bool | None = None) -> str:
        tag, name = _REGIONS[kind]
        if not (
            self._random.random() < self._hinted_share
            if is_hinted is None
            else is_hinted
        ):
            return self._box(content)
        if tag and self._random.random() < self._tagged_share:
            return self._element(tag, content)
        element = self._element(
            self._random.choice(["div", "div", "section"]),
            content,
            f"{name} {self._name()}",
        )
        return (
            element.replace(' class="', ' id="site-', 1)
            if self._random.random() < self._id_share
            else element
        )

    def _links(self, max_words: int = 9) -> str:
        rng = self._random
        links = [self._link(1, max_words) for _ in range(self._count(2, 9))]
        if rng.random() < 0.6:
            return self._element("ul", "".join(f"<li>{link}</li>" for link in links))
        return self._box(rng.choice([" ", " | ", "<br>"]).join(links))

    def _heading(self) -> str:
        return self._element(
            self._random.choice(["h2", "h3", "h4"]), self._text(1, 3)
        ) * (self._random.random() < 0.6)

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._element(
            self._random.choice(["p", self._paragraph_tag, ""]),
            self._text(min_words, max_words),
        )

    def _marked(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        if len(text) > 20 and self._random.random() < 0.2:
            text = f"{text} {self._link(1, 4)} {self._text(1, 8)}"
        return self._element(tag, ARTICLE_MARK + text)

    def _box(self, content: str) -> str:
        return self._element("div", content, self._name())

    def _element(self, tag: str, content: str, name: str = "") -> str:
        return f'<{tag} class="{name}">{content}</{tag}>' if tag else f"{content}<br>"

    def _name(self) -> str:
        return "".join(self._random.choices("bcdfgkqxz", k=4)) * self._has_classes

    def _maybe_link(self, min_words: int, max_words: int) -> str:
        return self._random.choice([self._link, self._text])(min_words, max_words)

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._count(min_words, max_words)
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[index % len(self._words)]
            for index in range(start, start + n_words)
        )
        return html.escape(text) + "." * (
            max_words > 12 and self._random.random() < 0.85
        )

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution, so small counts are more likely."""
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _repeat(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(render() for _ in range(self._count(min_count, max_count)))

    def _some(self, *candidates: tuple[Callable[[], str], float]) -> str:
        """Render each candidate with its given probability and concatenate the results in random order."""
        parts = [
            render()
            for render, probability in candidates
            if self._random.random() < probability
        ]
        self._random.shuffle(parts)
        return "".join(parts)


def _render_table(rows: Sequence[Sequence[str]]) -> str:
    cells = ("".join(f"<td>{cell}</td>" for cell in row if cell) for row in rows)
    return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"
