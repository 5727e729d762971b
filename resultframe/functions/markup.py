"""Table extraction from malformed HTML pages, whose nesting neither XPath nor a single regex can handle."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape

PAGE_TYPE = "struct<ids:array<string>,grids:array<array<array<string>>>>"

# HTML elements that have no content and no end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?i:script)(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</(?i:script)(?=[\s/>])[^>]*+>|\Z)
      | (?i:style)(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</(?i:style)(?=[\s/>])[^>]*+>|\Z)
      | (/?[a-zA-Z] {_ATTRIBUTES})>    # a start or end tag, the only kind that is kept
      | !-- .*? (?:-->|\Z)             # a comment
      | !\[CDATA\[ .*? (?:\]\]>|\Z)    # character data
      | [!?/][^>]*+>?                  # a declaration
      | [a-zA-Z].*                     # a tag that the end of the page cut short
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG = re.compile(r"(/?)([^\s/]+)(.*)", re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z""", re.ASCII
)


@dataclass
class _Element:
    """An HTML element. ``texts`` and ``descendants`` are slices into the page's lists of text nodes and elements."""

    name: str
    id: str
    texts: slice
    descendants: slice


def page_reader(table_ids: Sequence[str]) -> Callable[[str], tuple]:
    """Build a parser that returns a page's element ids and, for each of ``table_ids``, its rows of cell text.

    A missing table is None. Comments, scripts and styles are skipped. Each text node is stripped, and a
    cell's nodes are joined without a separator. A site's pages use only a few distinct tag sequences, so the
    parser caches the cell positions for each sequence.
    """
    parse_tag = lru_cache(maxsize=512)(_parse_tag)
    parse_layout = lru_cache(maxsize=128)(partial(_parse_table_layout, table_ids))

    def parse_page(html: str) -> tuple:
        tokens = _MARKUP.split(html)
        ids, tables = parse_layout(tuple(map(parse_tag, tokens[1::2])))
        texts = [
            (unescape(text) if "&" in text else text).strip() for text in tokens[2::2]
        ]
        return ids, [
            rows and [["".join(texts[cell]) for cell in row] for row in rows]
            for rows in tables
        ]

    return parse_page


def _parse_tag(tag: str | None) -> tuple[str, str, bool, bool]:
    """Return a tag's name, its id, whether it opens an element and whether it closes one."""
    if tag is None:
        return "", "", False, False
    is_end_tag, name, attributes = _TAG.match(tag).groups()
    element_id, slash = "", ""
    for attribute, double_quoted, single_quoted, unquoted, slash in _ATTRIBUTE.findall(
        attributes
    ):
        if attribute.lower() == "id":
            element_id = unescape(double_quoted or single_quoted or unquoted)
    return (
        name.lower(),
        element_id,
        not is_end_tag,
        bool(is_end_tag or slash or name.lower() in _VOID),
    )


def _parse_table_layout(
    table_ids: Sequence[str], tags: tuple
) -> tuple[list[str], list]:
    """Return the element ids in a tag sequence and, for each table, its rows of cells as slices into the text nodes.

    An end tag closes the nearest open element of the same name and all its descendants; unmatched ones are ignored.
    As a result, unclosed cells nest, and a row also includes the cells of any nested table.
    """
    elements, stack, open_counts = [], [], Counter()
    for position, (name, element_id, opens, closes) in enumerate(tags):
        if opens:
            elements.append(
                _Element(
                    name,
                    element_id,
                    slice(position, None),
                    slice(len(elements) + 1, None),
                )
            )
            stack.append(elements[-1])
            open_counts[name] += 1
        while closes and open_counts[name]:
            innermost = stack.pop()
            open_counts[innermost.name] -= 1
            innermost.texts = slice(innermost.texts.start, position)
            innermost.descendants = slice(innermost.descendants.start, len(elements))
            closes = innermost.name != name

    def find_descendants(ancestor: _Element, name: str) -> list[_Element]:
        return [
            element
            for element in elements[ancestor.descendants]
            if element.name == name
        ]

    first_element_by_id = {element.id: element for element in reversed(elements)}
    tables = [
        table
        and [
            [cell.texts for cell in find_descendants(row, "td")]
            for row in find_descendants(table, "tr")
        ]
        for table in map(first_element_by_id.get, table_ids)
    ]
    return [element.id for element in elements if element.id], tables
