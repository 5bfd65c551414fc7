"""Extract the main text of a web page by scoring its element tree.

Each text block is scored by length and comma count, and the score propagates to its ancestor containers with a
weight that decays at each level. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that belong to the same content.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from feedtide.functions.columns import pushdown_barrier
from feedtide.llm.frames import map_texts

# Fraction of a block's score added to each ancestor container, innermost first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for containers marked as content by their tag, or by their class, id or role.
TAG_BONUS, NAME_BONUS = 3.0, 1.5
# Minimum fraction of the best score for a sibling with: the same tag and names, the same tag and no names, neither.
TWIN_SHARE = 0.1
BARE_TWIN_SHARE = 0.3
SIBLING_SHARE = 0.75
# A container above this link density and below this many non-link characters is treated as a menu.
MAX_LINK_DENSITY, MENU_CHARS = 0.5, 200

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary ul".split()
)
_CONTAINERS = frozenset(
    "article body center details div main section table tbody td tfoot th thead tr".split()
)
_MENU_TAGS = frozenset("center div ol section table td ul".split())
_BOILERPLATE_BLOCKS = frozenset("aside dialog fieldset footer form menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS | frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCKS = _PARAGRAPHS | _CONTAINERS | _BOILERPLATE_BLOCKS
_VOID = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I)
    for tag in "iframe noframes noscript script style textarea title".split()
}
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS | {"hr"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(_HEADINGS, _HEADINGS | {"p"})

# Keywords matched against an element's class, id or role.
_BOILERPLATE_NAMES = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" and "tag-social" describe the page rather than the element itself.
_MODIFIER_NAME = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main content of the full ``html``, and ``n_chars``, its code point count, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a blank line
    in document order. Malformed HTML is parsed on a best-effort basis. Null, empty or boilerplate-only pages produce
    an empty string. Ties between containers are broken by document order. All rows are preserved, including
    duplicates, and existing ``text`` or ``n_chars`` columns are overwritten.
    """
    extracted = map_texts(
        "html",
        lambda: lambda content: main_text(content.decode(errors="replace")),
        "string",
    )
    return pages.withColumn("text", pushdown_barrier(extracted)).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(markup: str) -> str:
    """Extract the main text from a single HTML page."""
    elements = _Page(markup).elements
    _count_chars(elements)
    _score_containers(elements)
    best = max(elements, key=_Element.score)
    if not best.score():
        return ""
    selected = _with_siblings(_expand_to_wrapper(best), elements)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return "\n\n".join(
        block.text
        for block in elements
        if block.text and block in selected and not block.clutter
    )


@dataclass(eq=False)
class _Element:
    """A block-level element, or a text block if ``tag`` is empty."""

    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    clutter: bool = False
    in_article: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def ancestors(self) -> Iterator["_Element"]:
        element = self
        while element := element.parent:
            yield element

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        bonus = (
            TAG_BONUS
            if self.in_article
            else NAME_BONUS if self.names & _CONTENT_NAMES else 1
        )
        return self.points * bonus * (1 - self.link_density())


class _Page:
    """A parsed page: its elements and text blocks in document order, with boilerplate flagged."""

    def __init__(self, markup: str):
        self.current = _Element("body", None)
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        # Track the tag, nesting depth and enclosing element of inline boilerplate being skipped, such as a button.
        self.muted_tag, self.muted_depth, self.muted_in = "", 0, self.current
        pos = 0
        while tag_match := _MARKUP.search(markup, pos):
            self._add_text(markup[pos : tag_match.start()])
            pos = tag_match.end()
            tag = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(markup, pos).end()
            elif tag:
                self._start(tag, tag_match[3])
        self._add_text(markup[pos:])
        self._end_block()
        _mark_boilerplate(self.elements)

    def _add_text(self, text: str) -> None:
        if text and not self.muted_depth:
            text = (
                html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.pieces.append(text)
            self.link_chars += sum(map(len, text.split())) if self.in_link else 0
            self.after_break = self.after_break and text.isspace()

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            block = _Element(
                "",
                self.current,
                text=text,
                chars=len(text) - len(words) + 1,
                link_chars=self.link_chars,
            )
            self.elements.append(block)
        self.pieces, self.link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes)
        is_boilerplate = (
            is_hidden or tag in _BOILERPLATE_TAGS or bool(names & _BOILERPLATE_NAMES)
        )
        if tag == "br":
            if self.after_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_break = True
        elif tag in _BLOCKS or tag == "hr":
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._end(self.current.tag)
            if tag not in ("hr", "body"):
                in_article = self.current.in_article or tag in ("article", "main")
                self.current = _Element(
                    tag,
                    self.current,
                    names,
                    is_boilerplate or bool(self.muted_depth),
                    in_article,
                )
                self.elements.append(self.current)
                self.open_tags[tag] += 1
        elif (
            tag not in _VOID
            and not attributes.endswith(('"/', " /"))
            and attributes != "/"
        ):
            if self.muted_depth:
                self.muted_depth += tag == self.muted_tag
            elif is_boilerplate and self.current.tag != "pre":
                self.muted_tag, self.muted_depth, self.muted_in = tag, 1, self.current
            self.in_link |= tag == "a" and "href" in attributes.lower()

    def _end(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.muted_depth and tag == self.muted_tag:
            self.muted_depth -= 1
        elif self.open_tags[tag] or tag == "p":
            self._end_block()
            target_depth = max(self.open_tags[tag] - 1, 0)
            while self.open_tags[tag] > target_depth:
                if self.muted_depth and self.current is self.muted_in:
                    self.muted_depth = 0
                self.open_tags[self.current.tag] -= 1
                self.current = self.current.parent


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    if not attributes:
        return frozenset(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = _MODIFIER_NAME.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(names))), is_hidden


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on wrappers of the main content, regardless of their names.

    Flag header text as boilerplate, except for headings inside an article.
    """
    wrappers = set()
    h1_ancestors = set()
    in_header = set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        if (
            element.tag == "main"
            or element.tag in ("article", "form")
            and element in h1_ancestors
            or element in wrappers
        ):
            wrappers.add(element.parent)
            element.clutter = False
    for element in elements[1:]:
        parent = element.parent
        if (
            parent in in_header
            or (element.tag == "header" or "header" in element.names)
            and element not in wrappers
        ):
            in_header.add(element)
            element.clutter |= not element.tag and not (
                parent.tag in _HEADINGS and parent.in_article
            )


def _count_chars(elements: list[_Element]) -> None:
    """Aggregate character counts bottom-up, flagging menus as boilerplate and excluding all boilerplate."""
    for element in reversed(elements[1:]):
        if element.tag in _MENU_TAGS and element.link_density() > MAX_LINK_DENSITY:
            element.clutter |= element.chars - element.link_chars < MENU_CHARS
        if not element.clutter:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _score_containers(elements: list[_Element]) -> None:
    """Propagate block scores to ancestor containers. Descendants of boilerplate inherit the flag and are not scored."""
    containers: dict[_Element, list[_Element]] = {elements[0]: []}
    for element in elements[1:]:
        parent = element.parent
        nearest = [] if parent.tag in _PARAGRAPHS else [parent]
        containers[element] = (nearest + containers[parent])[: len(ANCESTOR_WEIGHTS)]
        element.clutter |= parent.clutter
        if element.text and not element.clutter:
            score = (
                min(element.chars / 25, 1)
                + min(element.chars / 100, 3)
                + sum(map(element.text.count, ",，、"))
            )
            for container, weight in zip(containers[element], ANCESTOR_WEIGHTS):
                container.points += weight * score * (1 - element.link_density())


def _expand_to_wrapper(best: _Element) -> _Element:
    """Return the nearest ``<article>`` at or above ``best``, or else its outermost wrapper with no additional text."""
    for element in (best, *best.ancestors()):
        if element.tag == "article":
            return element
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _with_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    max_scores = {element: element.score() for element in elements}
    for element in reversed(elements[1:]):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )

    def should_include(sibling: _Element) -> bool:
        if not sibling.tag or sibling.tag in _PARAGRAPHS:
            return (
                best.tag != "article" and sibling.link_density() < MAX_LINK_DENSITY / 2
            )
        if (sibling.tag, sibling.names) != (best.tag, best.names):
            return (
                best.tag != "article"
                and max_scores[sibling] >= SIBLING_SHARE * max_scores[best]
            )
        if best.tag == "section" or best.names & _CONTENT_NAMES:
            return sibling.link_density() <= MAX_LINK_DENSITY
        return (
            max_scores[sibling]
            >= (TWIN_SHARE if best.names else BARE_TWIN_SHARE) * max_scores[best]
        )

    return {best} | {
        element
        for element in elements
        if element.parent is best.parent and should_include(element)
    }
