"""Single-pass HTML tokenizer that tolerates malformed markup.

The standard library parser takes quadratic time on unclosed tags, so one malformed page could
stall an entire job. Here, each construct ends where a browser would end it, or at end of input.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: (?P<closes>/?) (?P<name>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Numbers this large are not valid code points and can exceed Python's int conversion digit limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A start or end tag, with lowercase tag and attribute names."""

    name: str
    closes: bool
    attributes: dict[str, str]


def tokens(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text, skipping comments, declarations and raw text element content."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        if not match["name"]:
            continue
        name, raw_attrs = match["name"].lower(), match["attributes"]
        attributes = {
            key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        yield Tag(name, bool(match["closes"]), attributes)
        if match["closes"]:
            continue
        if raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            yield Tag(name, True, {})
        elif name in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[name].search(html, pos).start()
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
