"""A small, lenient HTML parser that runs on executors.

Spark has no HTML functions and its XPath functions fail on the first unclosed tag, so this is the only
ingestion step that runs in Python. It only extracts strings from a page; type casting is left to Spark.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)\b.*?(?:</\1\s*>|\Z)
      | [!?][^>]*>?
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Void elements, which never have content, and the open elements that each start tag implicitly closes.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CELL_TAGS = ("td", "th")
_TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")
_DEFINITION_TAGS = ("dt", "dd")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (*_TABLE_SECTION_TAGS, "tr", *_CELL_TAGS)),
    **dict.fromkeys(_DEFINITION_TAGS, _DEFINITION_TAGS),
    "tr": ("tr", *_CELL_TAGS),
    "li": ("li",),
    "option": ("option",),
    "optgroup": ("optgroup", "option"),
    "a": ("a",),
    "p": ("p",),
}

# Scope boundaries: a tag cannot close an element outside its enclosing table, nor a list item one outside its list.
_LIST_CONTAINER_TAGS = {
    **dict.fromkeys(_DEFINITION_TAGS, ("dl",)),
    **dict.fromkeys(("option", "optgroup"), ("select", "datalist")),
    "li": ("ul", "ol", "menu"),
}


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def parse_page(page: str) -> Element:
    """Parse HTML into an element tree, dropping comments, scripts and styles. Unclosed tags close with their parent.

    Runs in time linear in the page length, regardless of nesting depth.
    """
    builder = TreeBuilder()
    root = builder.start("#page", {})
    open_tags: list[str] = []
    depths_by_tag: dict[str, list[int]] = defaultdict(lambda: [-1])

    def close_to_depth(depth: int) -> None:
        while len(open_tags) > depth:
            depths_by_tag[open_tags[-1]].pop()
            builder.end(open_tags.pop())

    def close_innermost(names: tuple[str, ...]) -> bool:
        depth = max([depths_by_tag[name][-1] for name in names])
        if depth < 0 or depth < max(
            [
                depths_by_tag[name][-1]
                for name in ("table", *_LIST_CONTAINER_TAGS.get(names[0], ()))
            ]
        ):
            return False
        close_to_depth(depth)
        return True

    leading_text, *tokens = _MARKUP.split(page)
    builder.data(unescape(leading_text))
    for is_end_tag, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if is_end_tag:
            close_innermost((tag.lower(),))
        elif tag:
            tag = tag.lower()
            while tag in _IMPLIED_END_TAGS and close_innermost(_IMPLIED_END_TAGS[tag]):
                pass
            builder.start(tag, _parse_attributes(attributes) if attributes else {})
            if tag in _VOID_TAGS:
                builder.end(tag)
            else:
                depths_by_tag[tag].append(len(open_tags))
                open_tags.append(tag)
        if text:
            builder.data(unescape(text))
    close_to_depth(0)
    builder.end(root.tag)
    return root


def text_of(element: Element | None) -> str | None:
    """Return the concatenated text of an element and its descendants."""
    return None if element is None else "".join(element.itertext())


def has_class(element: Element, class_name: str) -> bool:
    return class_name in element.get("class", "").split()


def find_by_class(
    root: Element, class_name: str, tag: str | None = None
) -> Iterator[Element]:
    """Yield the elements with the CSS class `class_name`, in document order."""
    return (element for element in root.iter(tag) if has_class(element, class_name))


def get_cells(row: Element) -> list[Element]:
    return [child for child in row if child.tag in _CELL_TAGS]


def find_outermost(container: Element, tag: str) -> Iterator[Element]:
    """Yield the `tag` descendants of `container` in document order, skipping those nested in another match."""
    stack = list(reversed(container))
    while stack:
        element = stack.pop()
        if element.tag == tag:
            yield element
        else:
            stack += reversed(element)


def rows_of(container: Element) -> list[Element]:
    """Return the table rows in `container`, excluding rows of tables nested in their cells."""
    return list(find_outermost(container, "tr"))


def find_containing_text(root: Element, substring: str) -> set[Element]:
    """Return the elements whose text contains `substring`, using a single pass over the page."""
    match_offsets = [
        match.start()
        for match in re.finditer(f"(?={re.escape(substring)})", text_of(root))
    ]
    found, offset = set(), 0
    stack: list[tuple[Element, int | None]] = [(root, None)] if match_offsets else []
    while stack:
        element, start = stack.pop()
        if start is not None:
            if (
                start <= match_offsets[-1]
                and match_offsets[bisect_left(match_offsets, start)] + len(substring)
                <= offset
            ):
                found.add(element)
            offset += len(element.tail or "")
        elif offset < match_offsets[-1] + len(substring):
            stack += [
                (element, offset),
                *((child, None) for child in reversed(element)),
            ]
            offset += len(element.text or "")
    return found


def find_first_link(element: Element) -> Element | None:
    """Return the first `a` descendant of an element, or None if there is none."""
    return next((link for link in element.iter("a") if link is not element), None)


def make_html_udf(
    extract_fn: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Wrap `extract_fn(parsed_page, *args)` in an Arrow UDF whose first input column holds the HTML."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def read_pages(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array(
            [extract_fn(parse_page(body), *args) for body, *args in rows], arrow_type
        )

    return F.arrow_udf(read_pages, spark_type)
