"""A lenient HTML tree builder that infers omitted optional tags and never fails on malformed markup."""

import html
import re
from collections.abc import Collection
from itertools import pairwise
from typing import NamedTuple

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
LISTS = frozenset({"dir", "menu", "ol", "ul"})
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})

# Block-level elements, which start on a new line and implicitly close an open paragraph.
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FOREIGN_TAGS = frozenset({"math", "svg"})

# Elements whose content is raw text up to their end tag. Character references are decoded only in the escapable ones.
_ESCAPABLE_RAW_TEXT_TAGS = ("textarea", "title")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        *_ESCAPABLE_RAW_TEXT_TAGS,
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "xmp",
    )
}

# Scope boundaries: apart from table tags, a tag inside one of these elements cannot close an element outside it.
_SCOPES = CELLS | {"caption", "object", "table", "template"}
_TABLE_SCOPES = frozenset({"table", "template"})
_TABLE_PARENTS = {
    **dict.fromkeys(CELLS, ROW_GROUPS | {"table", "tr"}),
    "tr": ROW_GROUPS | {"table"},
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, frozenset({"table"})),
}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "button": ({"button"}, _SCOPES),
    "dd": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "li": ({"li"}, _SCOPES | LISTS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

# As in browsers, elements nested beyond this depth become siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list

    def children_named(self, tag: str) -> list["Element"]:
        return [
            child
            for child in self.children
            if not isinstance(child, str) and child.tag == tag
        ]


class Page(NamedTuple):
    """A parsed page: its ``body``, the text of its style sheets, and its title if it has one."""

    body: Element
    style_sheets: list[str]
    title: str | None


def parse(markup: str) -> Page:
    """Parse HTML into a ``Page``. All content goes in the body, where head elements are hidden based on their tag."""
    builder = _TreeBuilder()
    style_sheets, title, position = [], None, 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(_unescape(markup[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "body" and not match["end"]:
            builder.body.attributes.update(
                _parse_attributes(match["attributes"]) | builder.body.attributes
            )
        if tag in ("", "html", "head", "body"):
            continue
        if match["end"]:
            builder.end(tag)
            continue
        element = Element(tag, _parse_attributes(match["attributes"]), [])
        is_foreign = tag in _FOREIGN_TAGS or builder.is_inside(_FOREIGN_TAGS)
        is_empty = tag in _VOID_TAGS or (
            is_foreign and match["attributes"].endswith("/")
        )
        builder.start(element, stays_open=not is_empty and tag not in _RAW_TEXT_END)
        if tag in _RAW_TEXT_END and not is_empty:
            end_match = _RAW_TEXT_END[tag].search(markup, position)
            text = markup[position : end_match.start()]
            position = end_match.end()
            element.children.append(
                _unescape(text) if tag in _ESCAPABLE_RAW_TEXT_TAGS else text
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "",
                "all",
                "screen",
            ):
                style_sheets.append(text)
            elif tag == "title" and title is None and not is_foreign:
                title = " ".join(element.children[0].split())
    builder.add_text(_unescape(markup[position:]))
    return Page(builder.body, style_sheets, title)


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body", {}, [])
        self._open = [self.body]

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def is_inside(self, tags: Collection[str]) -> bool:
        return self._depth_of(tags, BLOCKS) > 0

    def start(self, element: Element, stays_open: bool = True) -> None:
        tag = element.tag
        if tag in _TABLE_PARENTS:
            if not (parent_depth := self._depth_of(_TABLE_PARENTS[tag], _TABLE_SCOPES)):
                self.add_text(" ")
                return
            del self._open[parent_depth + 1 :]
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start(Element("tr", {}, []))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._open.pop()
        if stays_open and len(self._open) >= _MAX_DEPTH:
            self._open.pop()
        self._open[-1].children.append(element)
        if stays_open:
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depth_of({"p"}, _SCOPES)):
            self.start(Element(tag, {}, []), stays_open=False)
        elif tag in _TABLE_PARENTS or tag == "table":
            self._close({tag}, _TABLE_SCOPES)
        elif tag in BLOCKS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _IMPLIED_END_TAGS[tag][1] if tag in _IMPLIED_END_TAGS else _SCOPES,
            )
        elif tag in _SCOPES or tag in ("button", "select"):
            self._close({tag}, ())
        elif depth := self._depth_of({tag}, _SCOPES):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Close an inline element, moving open blocks out of it and wrapping their existing content in a copy of it."""
        inline = self._open[depth]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(self._open[depth:])
            if child.tag in BLOCKS
        ]
        del self._open[depth:]
        for block in blocks:
            block.children[:] = [inline._replace(children=block.children.copy())]
            self._open[-1].children.append(block)
            self._open.append(block)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._depth_of(tags, boundary_tags):
            del self._open[depth:]

    def _depth_of(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if a boundary or the body comes first."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _unescape(text: str) -> str:
    # Truncate decimal references to eight digits (already beyond Unicode), as Python rejects very long integer strings.
    return html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
