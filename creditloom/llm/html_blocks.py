"""Split a web page into text blocks and compute shallow features for boilerplate detection.

Word counts and link densities of a block and its neighbours follow Kohlschütter et al. (2010). These cannot
distinguish a one-line paragraph from a one-line advert, so each block also gets features from its enclosing markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

FEATURES = (
    *(
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ),
    *("is_heading", "marked_aside", "marked_article"),
    *("in_core", "in_main_container", "next_in_main_container", "page_is_flat"),
)

# HTML tags grouped by role.
_NON_TEXT_TAGS = "script|style|title|textarea|template|noscript|noframes|iframe|svg"
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption header hgroup".split()
)
_ASIDE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label audio video canvas object".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr"},
}
_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Keywords in an element's class, id or role that indicate boilerplate or article content.
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot"
    " footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo rail recommended related replies reply respond search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar trending widget".split()
)
_ASIDE_COMPOUND = re.compile(
    "adbox|adslot|banner|comment(?!ary)|cookie|footer|sidebar|(?:main|sub|top)(?:menu|nav)"
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_TEXT_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block-level tags, and its ``FEATURES``."""

    text: str
    features: tuple[float, ...]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_aside: bool = False
    is_article: bool = False
    in_article: bool = False
    in_main_container: bool = False
    holds_title: bool = False
    prose_words: int = 0
    score: float = 0.0
    container: "_Element" = field(init=False)

    def __post_init__(self) -> None:
        self.container = self.parent.container if self.tag in _PROSE_TAGS else self


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    elements, runs = _flatten(html)
    _mark_asides(elements, runs)
    core = _mark_main_container(elements, runs)
    densities = [(0, 0.0), *((run.words, run.link_density) for run in runs), (0, 0.0)]
    # A main container that also includes the menus carries no signal, so fall back on the density features.
    has_menus = any(run.link_density == 1 or run.element.is_aside for run in runs)
    is_flat = (
        has_menus
        and not core.in_article
        and all(run.element.in_main_container for run in runs)
    )
    in_main = [*(run.element.in_main_container and not is_flat for run in runs), False]
    blocks = []
    for i, (text, _, _, element) in enumerate(runs):
        markup_features = (
            element.tag in _HEADING_TAGS,
            element.is_aside,
            element.in_article,
        )
        layout_features = element.container is core, in_main[i], in_main[i + 1], is_flat
        blocks.append(
            Block(
                text,
                (
                    *densities[i + 1],
                    *densities[i],
                    *densities[i + 2],
                    *markup_features,
                    *layout_features,
                ),
            )
        )
    return blocks


def _flatten(html: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse HTML into block-level elements (parents before children) and the text runs between their tags."""
    current, open_tags = _Element("body", None), Counter()
    elements, runs, text_parts, link_parts, in_link, offset = (
        [current],
        [],
        [],
        [],
        False,
        0,
    )

    def flush_run() -> None:
        if words := "".join(text_parts).split():
            runs.append(
                _TextRun(
                    " ".join(words),
                    len(words),
                    min(len(" ".join(link_parts).split()) / len(words), 1),
                    current,
                )
            )
        text_parts.clear()
        link_parts.clear()

    def add_text(raw: str) -> None:
        # Truncate long numeric entities: int() rejects thousands of digits, and eight already exceed the Unicode range.
        text_parts.append(
            unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if in_link:
            link_parts.append(text_parts[-1])

    def close_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            add_text(html[offset : match.start()])
        offset, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _VOID_TAGS:
            text_parts.append(" ")
        elif tag not in _INLINE_TAGS:
            flush_run()
            if not is_end_tag:
                while current.tag == "p" or tag in _CLOSED_BY.get(current.tag, ()):
                    close_element()
                is_aside, is_article = _classify_element(
                    tag, attributes, current.in_article
                )
                current = _Element(
                    tag, current, is_aside, is_article, is_article or current.in_article
                )
                elements.append(current)
                open_tags[tag] += 1
            elif open_tags[tag]:
                in_link = in_link and (tag == "p" or tag in _HEADING_TAGS)
                while close_element() != tag:
                    pass
    add_text(html[offset:])
    flush_run()
    return elements, runs


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Return ``(is_aside, is_article)`` from the tag and attributes. An aside is a hidden or boilerplate element."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = {
        part.lower()
        for name in ("class", "id", "role")
        for part in _NAME_PART.findall(attrs.get(name, ""))
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = "header" in {tag, *names} and not in_article
    has_aside_name = any(
        name in _ASIDE_NAMES or _ASIDE_COMPOUND.search(name) for name in names
    )
    is_aside = (
        is_hidden
        or is_page_header
        or tag in _ASIDE_TAGS
        or (has_aside_name and tag != "h1")
    )
    return is_aside, not is_aside and bool({tag, *names} & _ARTICLE_NAMES)


def _mark_asides(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate ``is_aside`` to descendants, but clear it on page wrappers.

    A page wrapper contains the title and most of the prose, such as a form around the whole page.
    """
    for run in runs:
        run.element.prose_words += round(run.words * (1 - run.link_density))
    for element in reversed(elements[1:]):
        element.parent.prose_words += element.prose_words
        element.parent.holds_title |= element.holds_title or element.tag in (
            "h1",
            "main",
        )
    for element in elements[1:]:
        has_main_content = element.prose_words > elements[
            0
        ].prose_words / 2 or element.tag in ("article", "main")
        is_page_wrapper = (
            has_main_content and element.holds_title and element.tag != "header"
        )
        element.is_aside = element.parent.is_aside or (
            element.is_aside and not is_page_wrapper
        )


def _mark_main_container(elements: list[_Element], runs: list[_TextRun]) -> _Element:
    """Return the core (highest-scoring) element and flag the article container that encloses it.

    Elements are scored by the amount of prose they contain, with directly contained prose weighted highest.
    """
    runs = [run for run in runs if not run.element.is_aside]
    title_containers = set()
    title_tag = "h1" if any(run.element.tag == "h1" for run in runs) else "h2"
    for _, num_words, link_density, element in runs:
        weight = (num_words * (1 - link_density) + 50 * (element.tag == title_tag)) * (
            4 if element.in_article else 1
        )
        element.container.score += weight
        if element.container.parent:
            element.container.parent.score += weight / 3
            if element.tag == title_tag:
                title_containers.add(element.container)
    ancestors = [core := max(elements, key=lambda element: element.score)]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    by_tag = [element for element in ancestors if element.tag == "article"]
    by_title = [
        element
        for element in ancestors
        if element in title_containers or (element.is_article and element.holds_title)
    ]
    by_name = [element for element in ancestors if element.is_article]
    (by_tag or by_title or by_name or ancestors)[0].in_main_container = True
    for element in elements[1:]:
        element.in_main_container |= element.parent.in_main_container
    return core
