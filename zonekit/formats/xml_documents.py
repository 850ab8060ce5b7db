"""Parse an XML document into elements, JSON or field paths, without resolving namespaces."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from xml.parsers import expat

from zonekit.formats import UnreadableContentError

# Prefixes whose colon is replaced with an underscore so that SQL can reference the field.
FLATTENED_PREFIXES = ("xmlns:", "xsi:", "sdtc:")
TEXT_FIELD = "text"
ATTRIBUTE_SUFFIX = "_attr"

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*encoding\s*=\s*["']([\w.-]+)""")


class Element:
    """An XML element, including the text fragments between its children."""

    def __init__(self, name: str, attributes: dict[str, str]):
        self.name = name
        self.attributes = attributes
        self.children: list[Element] = []
        self.pieces: list[str] = []

    @property
    def text(self) -> str | None:
        """The element's direct text content, trimmed, or None if empty."""
        return "".join(self.pieces).strip() or None

    @property
    def is_struct(self) -> bool:
        return bool(self.attributes or self.children)

    def fields(self) -> dict[str, list[Element | str]]:
        """Group values by field name: attributes, then children in first-seen order, then text."""
        content = defaultdict(list)
        for child in self.children:
            content[field_name(child.name)].append(child)
        if text := self.text:
            content[TEXT_FIELD].append(text)
        fields = defaultdict(list)
        for name, value in self.attributes.items():
            name = field_name(name)
            fields[name + ATTRIBUTE_SUFFIX if name in content else name].append(value)
        for name, values in content.items():
            fields[name] += values
        return fields


def field_name(name: str) -> str:
    """Convert an element or attribute name to a JSON field name."""
    return name.replace(":", "_", 1) if name.startswith(FLATTENED_PREFIXES) else name


def elements(content: bytes) -> list[Element]:
    """Return all elements in document order. External entities are never fetched."""
    try:
        try:
            return _parse(content)
        except ValueError:
            # Expat doesn't support multi-byte encodings other than UTF-8 and UTF-16.
            encoding_match = _DECLARED_ENCODING.match(content)
            return _parse(
                content.decode(
                    encoding_match[1].decode() if encoding_match else "utf-8"
                )
            )
    except (expat.ExpatError, LookupError, ValueError) as error:
        raise UnreadableContentError(str(error)) from error


def _parse(content: bytes | str) -> list[Element]:
    parsed_elements, stack = [], [Element("", {})]

    def start_element(name: str, attributes: dict[str, str]) -> None:
        element = Element(name, attributes)
        stack[-1].children.append(element)
        stack.append(element)
        parsed_elements.append(element)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start_element
    parser.EndElementHandler = lambda _: stack.pop()
    parser.CharacterDataHandler = lambda text: stack[-1].pieces.append(text)
    parser.Parse(content, True)
    return parsed_elements


def to_json(content: bytes) -> tuple[str, int]:
    """Return the document as a JSON record keyed by the root's name, and a record count of 1."""
    document = elements(content)
    quote = json.encoder.encode_basestring_ascii
    encoded: dict[Element, str] = {}
    # Serialize children before their parents to handle any nesting depth without recursion.
    for element in reversed(document):
        if not element.is_struct:
            encoded[element] = quote(text) if (text := element.text) else "null"
            continue
        members = []
        for name, values in element.fields().items():
            items = [
                quote(item) if isinstance(item, str) else encoded.pop(item)
                for item in values
            ]
            value = items[0] if len(items) == 1 else "[" + ", ".join(items) + "]"
            members.append(f"{quote(name)}: {value}")
        encoded[element] = "{" + ", ".join(members) + "}"
    root = document[0]
    return f"{{{quote(field_name(root.name))}: {encoded[root]}}}", 1


def field_paths(content: bytes) -> list[tuple[str, int, bool, bool]]:
    """Return ``(path, count, is_array, is_struct)`` for each path in the converted document."""
    root = elements(content)[0]
    stats_by_path = defaultdict(lambda: [0, False, False])
    stack = [(field_name(root.name), [root])]
    while stack:
        path, values = stack.pop()
        children = [value for value in values if not isinstance(value, str)]
        stats = stats_by_path[path]
        stats[0] += len(values)
        stats[1] |= len(children) > 1
        for child in children:
            if child.is_struct:
                stats[2] = True
                stack += [
                    (f"{path}.{name}", nested)
                    for name, nested in child.fields().items()
                ]
    return [(path, *stats) for path, stats in stats_by_path.items()]


def row_elements(content: bytes, row_name: str) -> tuple:
    """Return the root's name and attributes, and each ``row_name`` element with its children."""
    document = elements(content)
    rows = [
        (
            row.attributes,
            [(child.name, child.attributes, child.text) for child in row.children],
        )
        for row in document
        if row.name == row_name
    ]
    return document[0].name, document[0].attributes, rows
