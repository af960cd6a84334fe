"""Resolve the CSS properties that determine a page's visible text: ``display``, ``visibility`` and ``white-space``.

Values come from browser defaults, the page's own style sheets and inline ``style`` attributes. Only rules outside
``@`` blocks that use type, class, ID and attribute selectors, with child or descendant combinators, are supported.
Other rules, such as those for ``:hover``, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from staycast.llm.html_tree import BLOCKS, Element

# Elements whose content is not rendered as text by a browser with scripting enabled.
_HIDDEN_TAGS = """audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style
    template title video""".split()

_DEFAULT_STYLES = {
    **dict.fromkeys((*BLOCKS, "caption", "option"), {"display": "block"}),
    **dict.fromkeys(
        ("listing", "pre", "textarea", "xmp"),
        {"display": "block", "white-space": "pre"},
    ),
    **dict.fromkeys(_HIDDEN_TAGS, {"display": "none"}),
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)\s*+(!\s*important)?"
)
_SELECTOR_PART = re.compile(
    r"""(?P<combinator>\s*+>\s*+|\s++)
    | (?P<tag>[a-zA-Z][\w-]*+|\*)
    | (?P<named>[.\#][\w-]++)
    | \[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+(?P<value>"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]""",
    re.VERBOSE,
)

# Specificity weights for simple selectors (keyed by first character) and inline styles. Type selectors have weight 1.
_SPECIFICITY = {"*": 0, ".": 2**10, "[": 2**10, "#": 2**20}
_INLINE_SPECIFICITY = 2**30

_CHILD, _DESCENDANT = ">", ""


class _Step:
    """A node in the selector trie. ``declared`` holds the declarations of selectors that end at this node.

    ``onward`` holds the child nodes, indexed by combinator, most specific simple selector, then compound selector.
    """

    def __init__(self):
        self.declared: dict[tuple, tuple] = {}
        self.onward: dict[str, dict] = {_CHILD: {}, _DESCENDANT: {}}

    def then(self, combinator: str, simple_selectors: frozenset[str]) -> "_Step":
        index_key = max(simple_selectors, key=_specificity)
        return self.onward[combinator].setdefault(index_key, defaultdict(_Step))[
            simple_selectors
        ]


class Styles(NamedTuple):
    """Selector matching state at a DOM position: the trie nodes matched by its ``ancestors`` and ``parent``."""

    ancestors: frozenset[_Step]
    parent: frozenset[_Step] = frozenset()

    @classmethod
    def parse(cls, style_sheets: Iterable[str]) -> "Styles":
        """Build a selector trie from the style sheets and return the matching state for the document root."""
        root = _Step()
        for order, (selectors, body) in enumerate(
            rule for sheet in style_sheets for rule in _parse_rules(sheet)
        ):
            declarations = list(_parse_declarations(body))
            for path in (
                filter(None, map(_parse_selector, _split_selector_list(selectors)))
                if declarations
                else ()
            ):
                node, specificity = root, 0
                for combinator, simple_selectors in path:
                    node = node.then(combinator, frozenset(simple_selectors))
                    specificity += sum(map(_specificity, simple_selectors))
                for is_important, name, value in declarations:
                    node.declared[name, is_important] = (
                        is_important,
                        specificity,
                        order,
                        name,
                        value,
                    )
        return cls(frozenset([root] if root.onward[_DESCENDANT] else []))

    def enter(self, element: Element) -> tuple[dict[str, str], "Styles"]:
        """Return the element's properties, excluding inherited values, and the matching state for its children."""
        tag, attributes, _ = element
        style = _DEFAULT_STYLES.get(tag, {})
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style = style | {"display": "none"}
        if not self.ancestors and "style" not in attributes:
            return style, self

        matched = list(self._reached_by(_get_simple_selectors(element)))
        cascade = [
            declaration for node in matched for declaration in node.declared.values()
        ]
        for order, (is_important, *name_and_value) in enumerate(
            _parse_declarations(attributes.get("style", ""))
        ):
            cascade.append((is_important, _INLINE_SPECIFICITY, order, *name_and_value))
        ancestors, parent = (
            frozenset(node for node in matched if node.onward[comb])
            for comb in (_DESCENDANT, _CHILD)
        )
        return style | {name: value for *_, name, value in sorted(cascade)}, Styles(
            self.ancestors | ancestors, parent
        )

    def _reached_by(self, simple_selectors: set[str]) -> Iterator[_Step]:
        for combinator, nodes in ((_DESCENDANT, self.ancestors), (_CHILD, self.parent)):
            for index in (node.onward[combinator] for node in nodes):
                for index_key in index.keys() & simple_selectors:
                    yield from (
                        node
                        for required, node in index[index_key].items()
                        if required <= simple_selectors
                    )


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all supported simple selectors that match the element."""
    tag, attributes, _ = element
    class_selectors = (f".{name}" for name in attributes.get("class", "").split())
    attribute_selectors = (
        f"[{name}{suffix}"
        for name, value in attributes.items()
        for suffix in ("", f"={value}")
    )
    return {
        "*",
        tag,
        f"#{attributes.get('id', '')}",
        *class_selectors,
        *attribute_selectors,
    }


def _specificity(trait: str) -> int:
    return _SPECIFICITY.get(trait[0], 1)


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each top-level rule, skipping at-rules."""
    parts = re.split("([{}])", _COMMENT.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1 and not selectors.lstrip().startswith("@"):
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _split_selector_list(selectors: str) -> Iterator[str]:
    """Split a selector list on commas, ignoring those inside brackets or parentheses, as in ``:not(a, b)``."""
    depth = start = 0
    for delimiter in re.finditer(r"[][(),]", selectors):
        depth += (delimiter[0] in "([") - (delimiter[0] in ")]")
        if delimiter[0] == "," and not depth:
            yield selectors[start : delimiter.start()].strip()
            start = delimiter.end()
    yield selectors[start:].strip()


def _parse_selector(selector: str) -> list[tuple[str, list[str]]] | None:
    """Parse a selector into ``(combinator, simple_selectors)`` pairs, or return None if it is unsupported."""
    path, position = [(_DESCENDANT, [])], 0
    while part := _SELECTOR_PART.match(selector, position):
        position, simple_selectors = part.end(), path[-1][1]
        if part["combinator"]:
            path.append((part[0].strip(), []))
        elif part["attribute"]:
            suffix = "=" + part["value"].strip("\"'") if part["value"] else ""
            simple_selectors.append(f"[{part['attribute'].lower()}{suffix}")
        else:
            simple_selectors.append(part["named"] or part["tag"].lower())
    return (
        path
        if position == len(selector)
        and all(simple_selectors for _, simple_selectors in path)
        else None
    )


def _parse_declarations(body: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(is_important, name, value)`` for each supported declaration."""
    for name, value, important in _DECLARATION.findall(body.lower()):
        yield bool(important), name, value
