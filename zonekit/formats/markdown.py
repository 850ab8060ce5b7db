"""Convert a Markdown document to JSON Lines, with one record per section."""

import json
import re

from zonekit.formats import UnreadableContentError

_HEADING = re.compile(r" {0,3}(#{1,6})(?:[ \t](.*))?")
_CLOSING_MARKS = re.compile(r"(?:^|[ \t])#+$")
_FENCE = re.compile(r" {0,3}(`{3,}(?!.*`)|~{3,})(.*)")


def to_json_lines(content: bytes) -> tuple[str, int]:
    """Return the document's :func:`sections` as JSON Lines, along with the record count."""
    records = sections(content)
    return "".join(json.dumps(record) + "\n" for record in records), len(records)


def sections(content: bytes) -> list[dict]:
    """Return one record per ``#`` heading, with its parent headings and body text.

    Text before the first heading forms a level 0 section. A ``#`` in fenced code is plain text.
    """
    try:
        lines = re.split(r"\r?\n", content.decode("utf-8-sig"))
    except UnicodeDecodeError as error:
        raise UnreadableContentError(str(error)) from error
    records, parents = [], {}
    for level, heading, body in _split_at_headings(lines):
        parents = {
            depth: title for depth, title in parents.items() if 0 < depth < level
        }
        text = "\n".join(body).strip("\n")
        if level or text.strip(" \t\n"):
            records.append(
                {
                    "section_no": len(records) + 1,
                    "level": level,
                    "heading": heading,
                    "parents": list(parents.values()),
                    "text": text or None,
                }
            )
        parents[level] = heading
    return records


def _split_at_headings(lines: list[str]) -> list[tuple[int, str | None, list[str]]]:
    raw_sections, open_fence = [(0, None, [])], None
    for line in lines:
        if not open_fence and (heading := _HEADING.fullmatch(line)):
            title = _CLOSING_MARKS.sub("", (heading[2] or "").strip(" \t")).strip(" \t")
            raw_sections.append((len(heading[1]), title, []))
            continue
        raw_sections[-1][2].append(line)
        if fence := _FENCE.fullmatch(line):
            if not open_fence:
                open_fence = fence[1]
            elif fence[1].startswith(open_fence) and not fence[2].strip(" \t"):
                open_fence = None
    return raw_sections
