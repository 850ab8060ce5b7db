"""Tests for the file format decoders. All documents, including corrupt ones, are synthetic."""

import json

import pytest

from tests.support import sheet_row, workbook
from zonekit.formats import UnreadableContentError, markdown, workbooks, xml_documents


def converted(document: str | bytes) -> str:
    return xml_documents.to_json(
        document.encode() if isinstance(document, str) else document
    )[0]


def test_xml_conversion_normalizes_names_and_preserves_values():
    order_xml = """<order id="007" xmlns:xsi="urn:x"><total xsi:type="xsi:money">12.50</total>
        <item>bolt</item><id/><item> n\xfct </item><myxsi:to>a@b.example</myxsi:to>tail</order>"""
    assert converted(order_xml) == (
        '{"order": {"id_attr": "007", "xmlns_xsi": "urn:x", '
        '"total": {"xsi_type": "xsi:money", "text": "12.50"}, "item": ["bolt", "n\\u00fct"], '
        '"id": null, "myxsi:to": "a@b.example", "text": "tail"}}'
    )


def test_xml_name_collision_preserves_all_values():
    assert (
        converted("<a><text>child</text>own</a>") == '{"a": {"text": ["child", "own"]}}'
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "Shift_JIS", "KOI8-R"])
def test_xml_conversion_uses_declared_encoding(encoding):
    document = f'<?xml version="1.0" encoding="{encoding}"?><a>\u0436</a>'
    assert converted(document.encode(encoding)) == '{"a": "\\u0436"}'


def test_external_entities_are_not_resolved(tmp_path):
    (tmp_path / "outside.txt").write_text("must not be read")
    entity = f'<!ENTITY outside SYSTEM "{(tmp_path / "outside.txt").as_uri()}">'
    assert converted(f"<!DOCTYPE a [{entity}]><a>&outside;</a>") == '{"a": null}'


def test_deeply_nested_xml_is_converted():
    assert (
        converted("<a>" * 5_000 + "</a>" * 5_000)
        == '{"a": ' * 5_000 + "null" + "}" * 5_000
    )


@pytest.mark.parametrize(
    "text", ["", "<a>", "<a/><b/>", '<?xml version="1.0" encoding="no"?><a/>']
)
def test_malformed_xml_raises_unreadable_error(text):
    with pytest.raises(UnreadableContentError):
        converted(text)


def test_sheet_conversion_preserves_empty_cells_and_literal_values():
    content = workbook(
        sheet_row(
            2, None, ' a|"b" ', ("", "<v>1.50E-3</v>"), True, ('t="e"', "<v>#REF!</v>")
        ),
        sheet_row(
            3,
            ('s="1"', "<v>45292</v>"),
            ('s="2"', "<v>45292.75</v>"),
            ('s="3"', "<v>2</v>"),
        ),
        '<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v> x </v></c></row>',
        strings=["<si><r><t>ru</t></r><r><t>ns</t></r><rPh><t>guide</t></rPh></si>"],
    )
    expected = '|||\n|" a|""b"" "|1.50E-3|True\n2024-01-01|2024-01-01 18:00:00|2|\nruns| x ||\n'
    assert workbooks.to_delimited(content) == (expected, 3)


def test_handles_both_date_systems_and_out_of_range_serials():
    row = sheet_row(1, ('s="1"', "<v>1</v>"), ('s="1"', "<v>1e12</v>"))
    assert workbooks.to_delimited(workbook(row))[0] == "1900-01-01|1e12\n"
    workbook_1904 = workbook(row, settings='<workbookPr date1904="1"/>')
    assert workbooks.to_delimited(workbook_1904)[0] == "1904-01-02|1e12\n"


def test_empty_sheet_returns_empty_text():
    assert workbooks.to_delimited(workbook()) == ("", 0)


def test_corrupt_workbook_parses_correctly_or_raises_unreadable_error():
    content = workbook(sheet_row(1, "a", 1))
    for i in range(len(content)):
        try:
            cells = workbooks.cells(
                content[:i] + bytes([content[i] ^ 0xFF]) + content[i + 1 :]
            )
        except UnreadableContentError:
            continue
        assert cells == [(1, 1, "text", "a"), (1, 2, "number", "1")]


@pytest.mark.parametrize(
    "row",
    [
        '<row r="0"><c><v>1</v></c></row>',
        '<row><c t="s"><v>7</v></c></row>',
        "<row><c><v>one</v></c></row>",
        "<row>",
    ],
)
def test_malformed_sheet_raises_unreadable_error(row):
    with pytest.raises(UnreadableContentError):
        workbooks.to_delimited(workbook(row))


def test_markdown_sections_include_parent_headings_and_fenced_code():
    document = (
        "intro\r\n# One #\n\ntext\n```\n# code\n```\n### Deep\n## C#\n#tag\n# Two"
    )
    text, count = markdown.to_json_lines(document.encode())
    assert [list(json.loads(line).values()) for line in text.splitlines()] == [
        [1, 0, None, [], "intro"],
        [2, 1, "One", [], "text\n```\n# code\n```"],
        [3, 3, "Deep", ["One"], None],
        [4, 2, "C#", ["One"], "#tag"],
        [5, 1, "Two", [], None],
    ]
    assert count == 5


def test_oversized_sheet_is_not_treated_as_corrupt():
    content = workbook('<row r="1048576"><c r="XFD1048576"><v>1</v></c></row>')
    assert workbooks.to_delimited(content) == (None, 1_048_575)
    assert workbooks.cells(content) == [(1_048_576, 16_384, "number", "1")]
