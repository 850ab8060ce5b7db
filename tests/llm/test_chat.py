"""Tests for chat formatting and templates. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from zonekit.llm import jobs
from zonekit.llm.chat import (
    chatml_format,
    format_conversations,
    instruction_format,
    summarize_formatted,
)
from zonekit.llm.templates import (
    Constant,
    Emit,
    Name,
    Set,
    Template,
    TemplateError,
    fold_constants,
    parse,
)

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "[REPLY] ",
    "[ROLE]",
    "[TEXT]",
    " [/TEXT]",
]
FRAGMENTS += [
    "<|im_end|>",
    "<|im_start|>",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "\n",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def expected_summary(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return len(turns), digests[0], len(loss_text), digests[1]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, i, ["user", "assistant"][i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, "no role"),
        (2, 5, "tool", "tie"),
    ]
    rows += [(3, 0, "assistant", "</s>[INST] \\ [/INST]")] * 2 + [
        (None, 0, "user", "lost")
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows[::-1], SCHEMA))
    assert {
        row.conv_id: row[1:5] for row in jobs.chat_round_trip(turns_df).collect()
    } == {
        1: expected_summary(
            [(role, text or "") for conv_id, _, role, text in rows if conv_id == 1]
        ),
        2: expected_summary([("", "no role"), ("tool", "tie"), ("assistant", "last")]),
        3: expected_summary([("assistant", "</s>[INST] \\ [/INST]")] * 2),
        None: expected_summary([("user", "lost")]),
    }


def test_empty_input_returns_no_conversations(spark):
    assert jobs.chat_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_conversation_parts_concatenate_to_full_render(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    chat_format = chatml_format(True)
    turns_df = spark.range(6_000).selectExpr(
        "7 AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    turns = [(row.role, row.text) for row in turns_df.collect()]
    parts_df = format_conversations(turns_df, chat_format)
    texts = [row.text for row in parts_df.orderBy("part").collect()]
    assert len(texts) == 24 and "".join(texts) == chat_format.render(turns)[0]
    assert texts[-1].endswith("5999<|im_end|>\n<|im_start|>assistant\n")
    summary = summarize_formatted(parts_df, chat_format).collect()
    assert summary == [(7, *expected_summary(turns), sum(map(len, texts)))]


def test_special_tokens_in_messages_are_escaped():
    text, spans = instruction_format().render(
        [("user", "a</s>"), ("assistant", "[INST]")]
    )
    assert text == r"<s>[INST] a<\/s> [/INST][REPLY] [\INST]</s>"
    assert [text[start:end] for start, end in spans] == [r"[\INST]"]


@pytest.mark.parametrize("chat_format", [instruction_format(), chatml_format()])
@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_messages_cannot_inject_turns(chat_format, turns):
    text, spans = chat_format.render(turns)
    assert list(chat_format.read_turns(text)) == turns
    loss_texts = [chat_format.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_constants_are_folded_and_dead_branches_removed():
    source = "a{# no #}{% set n = 1 + two %}{% if n > 5 %}b{% elif n in [3] %}{{ upper('c') }}"
    source += "{% else %}{{ missing }}{% endif %}{{ n }}{{ x if n else 0 }}"
    bindings = {"two": Constant(2), "x": Name("x")}
    expected = [Set("n", Constant(3)), Emit(Constant("aC3")), Emit(Name("x"))]
    assert repr(fold_constants(parse(source), bindings)) == repr(expected)


def test_renders_loops_conditionals_and_branch_assignments():
    body = """
        {%- set mark = ',' -%}
        {%- if loop.last or message['role'] == 'stop' and not loop.first -%}
            {%- set mark = '.' -%}
        {%- endif -%}
        {{ loop.index }}/{{ loop.length }}{% for c in trim(message.role) %}{{ c }}{% endfor %}
        {{- mark }}"""
    source = "{% set open = '(' %}{{ open }}" + wrap_in_message_loop(body) + "{{ end }}"
    template = Template(source, {"end": ")"})
    messages = [{"role": role} for role in (" a ", "stop", "b")]
    assert template.render(messages) == ("(1/3a,2/3stop.3/3b.)", [])
    assert template.render(messages[1:2], first=1, total=3) == ("2/3stop.", [])


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ message.role.upper() }}",
        "{{ message.__class__ }}",
        "{{ ''.__class__ }}",
        "{{ [x for x in 'ab'] }}",
        "{{ 'a' * 9 }}",
        "{{ '%99s' % 1 }}",
        "{{ open }}",
        "{{ messages }}",
        "{{ 1 + }}",
        "{{ 1",
        "{% if true %}",
        "{% include 'other' %}",
        "{% set = 1 %}",
    ],
)
def test_rejects_unsupported_or_malformed_templates(body):
    with pytest.raises(TemplateError):
        Template(wrap_in_message_loop(body)).render([{"role": "user"}])
