"""Parse HTML, including malformed markup, into a sequence of text blocks in an element tree.

Only content that a browser would not render as text is dropped. Boilerplate is not detected here.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags, grouped by parsing behaviour.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_NON_TEXT_TAGS = frozenset(
    "button select template svg canvas audio video object".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``holder`` is the nearest block-level element: itself, unless it is inline.

    ``marks`` holds its role and the words in its classes and id. The last word of a name is treated
    as the noun and the others as modifiers, so "cookie-banner" gives ``cookie-`` and ``.banner``.
    """

    name: str
    parent: "Element | None" = None
    marks: tuple[str, ...] = ()
    depth: int = 0
    in_link: bool = False
    is_unseen: bool = False
    holder: "Element" = field(init=False)

    def __post_init__(self):
        self.holder = self.parent.holder if self.name in _INLINE_TAGS else self


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with its total and in-link word counts."""

    text: str
    n_words: int
    n_linked: int
    holder: Element


def parse_blocks(markup: str) -> tuple[list[Element], list[Block]]:
    """Return block-level elements (parents first) and non-empty text blocks in document order."""
    elements, runs = _scan_tags(markup)
    return [e for e in elements if e.holder is e], list(
        filter(None, map(_build_block, runs))
    )


def _scan_tags(markup: str) -> tuple[list[Element], list[list[tuple[str, Element]]]]:
    """Collect elements and text runs in one pass. An end tag also closes any open descendants."""
    elements = [Element("")]
    stack = elements[:]
    open_counts = Counter()
    runs = [[]]
    pos = 0

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    while True:
        tag = _MARKUP_PATTERN.search(markup, pos)
        text = markup[pos : tag.start() if tag else None]
        if text and not stack[-1].is_unseen and (runs[-1] or not text.isspace()):
            runs[-1].append((text, stack[-1]))
        if not tag:
            return elements, runs
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in _RAW_TEXT_END_PATTERNS and not tag[1]:
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(markup, pos)
            pos = end_tag.end() if end_tag else len(markup)
        if not name or name in _RAW_TEXT_END_PATTERNS:
            continue
        if name == "br":
            runs[-1].append((" ", stack[-1]))
        elif name not in _INLINE_TAGS and runs[-1]:
            runs.append([])
        if tag[1]:
            close_element(name)
        elif (
            name not in _VOID_TAGS
            and not tag[3].endswith((" /", '"/', "'/"))
            and tag[3] != "/"
        ):
            if name == "a":
                close_element(name)
            for implied_end in (
                () if name in _INLINE_TAGS else ("p", *_IMPLIED_END_TAGS.get(name, ()))
            ):
                if stack[-1].holder.name == implied_end:
                    close_element(implied_end)
            elements.append(_create_element(name, tag[3], stack[-1]))
            stack.append(elements[-1])
            open_counts[name] += 1


def _create_element(name: str, raw_attrs: str, parent: Element) -> Element:
    is_root = name in ("html", "body")
    matches = () if is_root else _ATTRIBUTE_PATTERN.findall(raw_attrs)
    attrs = {key.lower(): "".join(value) for key, *value in matches}
    marks = [f"role={attrs['role'].lower()}"] if "role" in attrs else []
    for identifier in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        if words := [word.lower() for word in _NAME_PART_PATTERN.findall(identifier)]:
            marks += [*(f"{word}-" for word in words[:-1]), f".{words[-1]}"]
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return Element(
        name,
        parent,
        tuple(marks),
        parent.holder.depth + 1,
        parent.in_link or name == "a" and "href" in attrs,
        parent.is_unseen or name in _NON_TEXT_TAGS or bool(is_hidden),
    )


def _build_block(run: list[tuple[str, Element]]) -> Block | None:
    fragments = [(_unescape_html(text), element) for text, element in run]
    text = _WHITESPACE_PATTERN.sub(" ", "".join(text for text, _ in fragments)).strip(
        " "
    )
    if not text or text.isspace():
        return None
    n_words = text.count(" ") + 1
    n_linked = sum(len(text.split()) for text, element in fragments if element.in_link)
    container = next(element.holder for text, element in fragments if text.strip())
    return Block(text, n_words, min(n_linked, n_words), container)


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )
