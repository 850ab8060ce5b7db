"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonekit.frames import join_spread
from zonekit.llm.arrays import slice_batches
from zonekit.llm.documents import text_hash, text_or_empty
from zonekit.llm.templates import Template
from zonekit.operators.sequences import Sequences, count_before
from zonekit.storage import materialize

TURNS_PER_PART = 256

_BATCH_ROWS = 4_096
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormat:
    """A chat template with its reserved control strings and the patterns that parse its turns.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every control string (case-insensitive). Roles also get one before each newline.
    This stops a message from opening or closing a turn, and is reversed by removing the inserted
    backslashes. ``turn_patterns`` maps each role to a regex with a ``text`` group; a regex with a
    ``role`` group matches any role.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        turn_patterns: Mapping[str, str],
        **constants: Any,
    ):
        if not control_strings or any(len(s) < 2 or "\\" in s for s in control_strings):
            raise ValueError(
                "control strings need two or more characters, and no backslash"
            )
        self._template = Template(source, constants)
        self._unsafe = re.compile(
            rf"(?is)\\|(?={'|'.join(map(re.escape, control_strings))})."
        )
        self._turns = {
            role: re.compile(pattern, re.DOTALL)
            for role, pattern in turn_patterns.items()
        }

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Sequence[tuple[str, str]], first: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs as text and loss spans. ``first`` is the first turn's index."""
        messages = [
            {
                "role": self.escape(role).replace("\n", "\\\n"),
                "content": self.escape(text),
            }
            for role, text in turns
        ]
        return self._template.render(messages, first, total)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into (role, text) pairs using only the turn markers."""
        matches = [
            (match, role)
            for role, pattern in self._turns.items()
            for match in pattern.finditer(formatted)
        ]
        for match, role in sorted(matches, key=lambda pair: pair[0].start()):
            yield self.unescape(match.groupdict().get("role", role)), self.unescape(
                match["text"]
            )


def instruction_format(bos: str = "<s>", eos: str = "</s>") -> ChatFormat:
    """Build an ``[INST]``-style format with loss computed only on assistant messages."""
    source = """{{ bos }}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST] {{ message.content }} [/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY] {% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT] {{ message.content }} [/TEXT]
            {%- endif -%}
        {%- endfor %}"""
    control_strings = [
        bos,
        eos,
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ]
    turn_patterns = {
        "user": r"\[INST] (?P<text>.*?) \[/INST]",
        "assistant": rf"\[REPLY] (?P<text>.*?){re.escape(eos)}",
        "other": r"\[ROLE](?P<role>.*?)\[TEXT] (?P<text>.*?) \[/TEXT]",
    }
    return ChatFormat(source, control_strings, turn_patterns, bos=bos, eos=eos)


def chatml_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Build the ChatML format, optionally ending with an open assistant turn for generation."""
    source = r"""
        {%- for message in messages -%}
            {{ '<|im_start|>' + message.role + '\n' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ '<|im_end|>\n' }}
        {%- endfor -%}
        {% if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif %}"""
    turn_patterns = {
        "any": r"<\|im_start\|>(?P<role>(?:\\.|[^\\\n])*)\n(?P<text>.*?)<\|im_end\|>"
    }
    control_strings = ["<|im_start|>", "<|im_end|>"]
    return ChatFormat(
        source,
        control_strings,
        turn_patterns,
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, the code point ranges of the text
    that contribute to the loss. Conversations longer than ``turns_per_part`` turns are split into
    parts that are rendered by separate tasks. Concatenating the parts in order gives the full text.

    Every row is a turn, including duplicates. Null roles and texts become empty strings, and rows
    with a null ``conv_id`` form one conversation. Rows with a null ``turn`` sort last, and ties are
    broken by role, then text hash.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_hash(),
        text_or_empty().alias("text"),
    )
    sequences = Sequences(
        normalized_df, ["conv_id"], ["is_unnumbered", "turn", "role", "text_hash"]
    )
    join_key = F.struct("conv_id").alias("conversation")
    parts_df = (
        sequences.scan(normalized_df, position=count_before(F.lit(True)))
        .groupBy("conv_id", F.expr(f"position div {turns_per_part:d}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )
    )
    # Only multi-part conversations need their total turn count joined in, and they're usually rare.
    totals_df = normalized_df.groupBy(join_key).agg(F.count("*").alias("total"))
    multipart_df = materialize(totals_df.where(F.col("total") > turns_per_part))
    joined_df = join_spread(
        parts_df.select("*", join_key), multipart_df, ["conversation"], ["part"], "left"
    )

    def render_part(row: dict) -> dict:
        turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
        text, spans = chat_format.render(
            turns, row["part"] * turns_per_part, row["total"]
        )
        return row | {"text": text, "loss_spans": spans}

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "turns", _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(
                list(map(render_part, batch.to_pylist())), _PARTS_SCHEMA
            )

    joined_df = joined_df.selectExpr(
        "conv_id", "part", "turns", "coalesce(total, size(turns)) AS total"
    )
    return joined_df.mapInArrow(render_batches, from_arrow_schema(_PARTS_SCHEMA))


def summarize_formatted(parts_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Parse each formatted conversation and compute checksums for auditing a template.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 is sequential, so all
    parts of a conversation stream through a single task, with one batch in memory at a time.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
        )
        summaries = (
            {"conv_id": conv_id, **_summarize_conversation(parts, chat_format)}
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(summary_batch), _SUMMARY_SCHEMA)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA))


def _summarize_conversation(parts: Iterable[dict], chat_format: ChatFormat) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in chat_format.read_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
