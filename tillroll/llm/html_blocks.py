"""Split an HTML page into text blocks, each annotated with its root-to-leaf tag path."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple

from tillroll.llm.html_tokens import tokens

# Standard HTML tags and ARIA roles, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class or id keywords that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertis\w+|banner|breadcrumbs?|comments?|commentlist|consent"
    r"|cookies?|copyright|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|pagination|popup|promo|related|replies|reply|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|widgets?)(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(article|content|entry|main|post|story)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
# State and taxonomy classes (e.g. "has-sidebar", "tag-social") don't describe an element's role.
_STATE_NAME = re.compile(
    r"(?<!\S)(?:(?:category|tag)-|(?:\S*?[-_])?(?:has|no|with|without)[-_])\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])|\d+")


class DomPosition(NamedTuple):
    """A tag path ID and the ID of the container element that the text belongs to."""

    path: int = 0
    container: int = 0


@dataclass(eq=False, slots=True)
class Element:
    """An open element, including state inherited from its ancestors.

    ``place`` is the position of its direct text and ``inside`` is the base position for its
    children. ``article`` is the ID of the enclosing article, if any. ``furniture`` flags definite
    boilerplate, based on tag or role. ``suspect`` flags likely boilerplate, based mainly on class
    and id, which is less reliable because full-page wrappers can use the same names.
    """

    tag: str
    place: DomPosition = DomPosition()
    inside: DomPosition = DomPosition()
    article: int | None = None
    in_main: bool = False
    named_content: bool = False
    in_link: bool = False
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, tolerating unclosed and unmatched tags."""
    collector = _BlockCollector()
    for token in tokens(html):
        if isinstance(token, str):
            collector.add_text(token)
        elif token.closes:
            collector.end_tag(token.name)
        else:
            collector.start_tag(token.name, token.attributes)
    collector.end_block()
    return collector.blocks


class _BlockCollector:
    """Builds text blocks from a stream of HTML tokens.

    Inline elements go on the stack under their own tag but inherit the enclosing block's state.
    """

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [("", Element("body"))]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._with_paragraphs: set[int] = set()
        self._parts: list[str] = []
        self._owner = self._current
        self._link_chars = self._n_elements = 0

    @property
    def _current(self) -> Element:
        return self._open[-1][1]

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block and not self._current.unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._close("p")
            self._close("head")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
        build_element = self._block_element if is_block else self._inline_element
        self._open.append((tag, build_element(tag, attrs)))
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._current.unseen
        ):
            self.end_block()
        self._close(tag)

    def add_text(self, data: str) -> None:
        element = self._current
        if element.unseen or not self._parts and data.isspace():
            return
        if not self._parts:
            self._owner = element
        self._parts.append(data)
        self._link_chars += len(data.strip()) if element.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(text, min(self._link_chars, len(text)), self._owner)
            )
            if self._owner.tag == "p":
                self._with_paragraphs.add(self._owner.place.container)
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop()[0]] -= 1

    def _inline_element(self, tag: str, attrs: dict[str, str]) -> Element:
        in_code = self._open_tags["code"] or self._open_tags["pre"]
        is_boilerplate = not in_code and _BOILERPLATE_NAME.search(
            _normalize_class_and_id(attrs)
        )
        if tag in _NON_TEXT_TAGS or is_boilerplate or _is_hidden(attrs):
            return replace(self._current, unseen=True)
        return (
            replace(self._current, in_link=True) if "href" in attrs else self._current
        )

    def _block_element(self, tag: str, attrs: dict[str, str]) -> Element:
        self._n_elements += 1
        parent = self._current
        role = attrs.get("role", "").lower()
        names = _normalize_class_and_id(attrs)
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
        is_header = parent.article is None and (
            tag == "header" or _HEADER_NAME.search(names)
        )
        is_suspect = (
            parent.suspect
            or tag == "form"
            or is_header
            or _BOILERPLATE_NAME.search(names)
        )
        return Element(
            tag,
            *self._places(tag, names),
            article=self._n_elements if is_article else parent.article,
            in_main=parent.in_main or is_main,
            named_content=parent.named_content or bool(_CONTENT_NAME.search(names)),
            in_link=parent.in_link,
            unseen=parent.unseen or _is_hidden(attrs),
            furniture=parent.furniture
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES,
            suspect=bool(is_suspect) and not is_main and tag not in ("html", "body"),
        )

    def _places(self, tag: str, names: str) -> tuple[DomPosition, DomPosition]:
        """Return the ``place`` and ``inside`` positions for a new block element.

        A ``<div>`` with no class or id, or a layout table cell, can hold any kind of content. Its
        children therefore get unique paths, while its direct text counts as another paragraph.
        """
        parent = self._current

        def extend_path(name: object, container: int) -> DomPosition:
            key = (parent.inside.path, tag, name)
            return DomPosition(
                self._paths.setdefault(key, len(self._paths) + 1), container
            )

        is_layout_cell = (
            tag == "td" and parent.inside.container not in self._with_paragraphs
        )
        if is_layout_cell or tag == "div" and not names:
            unique_position = extend_path(self._n_elements, self._n_elements)
            return (
                unique_position
                if parent.tag == "body"
                else extend_path("", parent.inside.container)
            ), unique_position
        position = (
            extend_path("", parent.inside.container)
            if tag in PROSE_TAGS
            else extend_path(names, self._n_elements)
        )
        return position, position


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = "style" in attrs and _HIDDEN_STYLE.search(attrs["style"])
    return (
        bool(hidden_by_style) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )


def _normalize_class_and_id(attrs: dict[str, str]) -> str:
    """Lowercase the class and id and strip digits and state classes, so similar elements match."""
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
    return names and _STATE_NAME.sub("", _WORD_BREAK.sub("-", names).lower())
