"""Parse possibly malformed HTML into a sequence of text blocks and their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple
from zlib import crc32

# Hint flags derived from an element's tag and attributes. Many pages have none, so they are only signals.
# FURNITURE marks boilerplate. DOUBTFUL marks an id like "related-work", which may be boilerplate or a section anchor.
FURNITURE = 1
ARTICLE = 2
MAIN = 4
HIDDEN = 8
DOUBTFUL = 16

# HTML elements that delimit text blocks; all others are treated as inline.
BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table td th
    tr ul
""".split()
HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_CONTAINER_TAGS = {"", "article", "div", "main", "section"}
_BREAK_TAGS = {"br", "hr", "body"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form header label menu nav".split())
# Each start tag implicitly closes the listed elements while they are on top of the open element stack.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("button", "label"), set()),
}

# Tokens commonly found in the class, id or role attribute of each region type.
_BOILERPLATE_NAMES = re.compile(
    r"""ads?|adsbygoogle|adv|advert\w*|alert|aside|banner|breadcrumbs?|comments?|commentlist|complementary|consent
    |contentinfo|cookie\w*|copyright|dialog|disclaimer|discussion|disqus|foot|footer|gdpr|header|legal|login|masthead
    |\w*menu|menubar|modal|(?:main|top|side|sub)?nav|navbar|navigation|newsletter|notice|pager|pagination|popular|popup
    |promo\w*|rail|recommended|related|replies|reply|respond|responses|search|share|sharing|side|sidebar|signup|skip
    |social|sponsor\w*|subscribe|teaser|toolbar|topbar|trending|widgets?""",
    re.VERBOSE,
)
# The subset of boilerplate tokens that are rarely the topic of an article section.
_STRONG_BOILERPLATE_NAMES = re.compile(
    r"ads?|adsbygoogle|adv|advert|breadcrumbs?|comment(?:s|list)?|disqus|footer|header|masthead|\w*nav|\w+bar|respond"
)
_ARTICLE_NAMES = {"article", "articlebody", "entry", "hentry", "post", "story"}
_MAIN_NAMES = {"content", "main", "maincontent", "primary"}
# Modifiers such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_MODIFIER_NAME = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_][\w-]*|\bcomments-(?:open|closed)"
)
NAME_BUCKETS = 16

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Every alternative also terminates at end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects very long integer strings, and a character reference that long is out of range anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class StartTag(NamedTuple):
    """A parsed start tag: its ``BLOCK_TAGS`` index (-1 if inline), hint flags and bitmask of hashed name tokens."""

    tag_no: int
    hints: int
    name_bits: int


@dataclass
class Page:
    """A parsed page, with element ``parents`` and start tags (``openings``) in document order; element 0 is the root.

    For block ``i``, ``texts[i]`` is its text, ``holders[i]`` is its innermost enclosing element, and
    ``link_shares[i]`` is its link density.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    openings: list[StartTag] = field(default_factory=lambda: [StartTag(-1, 0, 0)])
    texts: list[str] = field(default_factory=list)
    holders: list[int] = field(default_factory=list)
    link_shares: list[float] = field(default_factory=list)


class BlockParser:
    """Reusable HTML parser that caches start tags across pages, since sites tend to repeat them."""

    def __init__(self):
        self._tag_numbers = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
        self._openings: dict[tuple[str, str], StartTag] = {}

    def read(self, markup: str) -> Page:
        """Parse HTML into text blocks, decoding entities, collapsing whitespace and skipping scripts, styles, etc."""
        self._page, self._open, self._n_open = Page(), [("", 0)], Counter()
        self._parts, self._n_linked, self._in_link, self._hidden = [], 0, False, None
        leading_text, *tokens = _MARKUP.split(
            _OVERLONG_REFERENCE.sub("\ufffd", markup.removeprefix("\ufeff"))
        )
        self._parts.append(leading_text)
        for slash, tag, attributes, text in zip(
            *(tokens[group::5] for group in range(1, 5)), strict=True
        ):
            if self._hidden and self._stays_hidden(slash, (tag or "").lower()):
                continue
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._hidden:
                self._parts.append(text)
                self._n_linked += self._in_link and len(text.strip())
        self._end_block()
        return self._page

    def _start(self, tag: str, attributes: str) -> None:
        if tag in self._tag_numbers:
            self._end_block()
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._n_open[self._open.pop()[0]] -= 1
            self._push(tag, self._opening(tag, attributes))
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            (attributes or self._n_open[tag])
            and tag not in _VOID_TAGS
            and tag != "html"
        ):
            # Track an inline element only if it is boilerplate between blocks, or is nested in such boilerplate.
            start_tag = self._opening(tag, attributes)
            is_between_blocks = self._open[-1][0] in _CONTAINER_TAGS and not any(
                map(str.strip, self._parts[-2:])
            )
            if (is_between_blocks and start_tag.hints & FURNITURE) or self._n_open[tag]:
                self._end_block()
                self._push(tag, start_tag)
            elif start_tag.hints & HIDDEN:
                self._hidden = tag, Counter([tag])

    def _stays_hidden(self, slash: str | None, tag: str) -> bool:
        """Track nesting in a hidden inline element and return whether it is still open.

        The element does not split the enclosing block, and closes no later than its parent.
        """
        hidden_tag, open_counts = self._hidden
        if not slash:
            open_counts[tag] += 1
        elif open_counts[tag]:
            open_counts[tag] -= 1
        elif self._n_open[tag]:
            open_counts.clear()
        if not open_counts[hidden_tag]:
            self._hidden = None
        return self._hidden is not None

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._n_open[closed_tag] -= 1
            self._in_link = False
        elif tag in self._tag_numbers or tag in _BREAK_TAGS:
            self._end_block()

    def _push(self, tag: str, start_tag: StartTag) -> None:
        self._page.parents.append(self._open[-1][1])
        self._page.openings.append(start_tag)
        self._open.append((tag, len(self._page.parents) - 1))
        self._n_open[tag] += 1

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(map(html.unescape, self._parts)).split()):
            self._page.texts.append(text)
            self._page.holders.append(self._open[-1][1])
            self._page.link_shares.append(min(self._n_linked / len(text), 1.0))
        self._parts, self._n_linked = [], 0

    def _opening(self, tag: str, attributes: str) -> StartTag:
        if (tag, attributes) not in self._openings:
            self._openings[tag, attributes] = StartTag(
                self._tag_numbers.get(tag, -1), *_parse_hints(tag, attributes)
            )
        return self._openings[tag, attributes]


def _parse_hints(tag: str, attributes: str) -> tuple[int, int]:
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    class_tokens, id_tokens = (
        _words(attrs, attr_names)
        for attr_names in (("class", "role", "itemprop"), ("id",))
    )
    tokens = class_tokens | id_tokens
    is_article = tag == "article" or not tokens.isdisjoint(_ARTICLE_NAMES)
    # Unlike the page header, an article's header contains the headline and is not boilerplate.
    exempt_names = {"header"} if is_article else set()
    boilerplate_tokens = set(
        filter(_BOILERPLATE_NAMES.fullmatch, tokens - exempt_names)
    )
    is_region_id = (
        id_tokens <= boilerplate_tokens
        and any(map(_STRONG_BOILERPLATE_NAMES.fullmatch, id_tokens))
        and tag not in HEADING_TAGS
    )
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        hints = HIDDEN | FURNITURE
    elif (
        tag in _BOILERPLATE_TAGS - exempt_names
        or class_tokens & boilerplate_tokens
        or is_region_id
    ):
        hints = FURNITURE
    elif boilerplate_tokens:
        hints = DOUBTFUL
    else:
        hints = ARTICLE * is_article | MAIN * (
            tag == "main" or not tokens.isdisjoint(_MAIN_NAMES)
        )
    return hints, sum({1 << crc32(token.encode()) % NAME_BUCKETS for token in tokens})


def _words(attrs: dict[str, str], attr_names: tuple[str, ...]) -> set[str]:
    hyphenated = re.sub(
        "(?<=[a-z])(?=[A-Z])", "-", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return set(re.findall("[a-z]+", _MODIFIER_NAME.sub("", hyphenated.lower())))
