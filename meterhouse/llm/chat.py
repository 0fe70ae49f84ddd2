"""Format conversation turns as training text with a loss mask, using only built-in Spark expressions.

Each message has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>``. Every ``<|`` in a role or text is escaped with a trailing
backslash, so content cannot be mistaken for a special token and can be parsed back losslessly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.frames import column, let, sanitize_text

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"

_OPENER = "<|"
_ESCAPED_OPENER = "<|\\"
_ESCAPED_NEWLINE = "<|n"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def format_conversations(
    turns_df: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trainable_roles: Sequence[str] = ("assistant",),
    turns_per_record: int | None = None,
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, ``record``, ``formatted`` and ``loss_spans``.

    Loss spans (code point offsets, end exclusive) cover the text of ``trainable_roles`` in ``formatted``,
    excluding special tokens. Each record is a single string, so set ``turns_per_record`` if conversation
    length is unbounded: each range of that many turn numbers is then grouped into a separate record.
    Otherwise ``record`` is 0.

    Null roles and texts are treated as empty, null turn numbers sort last, and null ids are grouped into one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Text is never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    turn_number = column(turn_col)
    record = (
        F.floor(turn_number / turns_per_record)
        if turns_per_record
        else F.lit(0).cast("long")
    )
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    parts = F.flatten(
        F.transform(
            "messages", lambda message: _build_message_parts(message, trainable_roles)
        )
    )
    formatted = F.array_join(
        F.transform("parts", lambda part: F.concat(part.before, part.text, part.after)),
        "",
    )
    return (
        turns_df.select(
            column(id_col).alias("conv_id"), record.alias("record"), turn.alias("turn")
        )
        .groupBy("conv_id", "record")
        .agg(
            _merge_adjacent_turns(F.sort_array(F.collect_list("turn"))).alias(
                "messages"
            )
        )
        .select("conv_id", "record", parts.alias("parts"))
        .select(
            "conv_id",
            "record",
            formatted.alias("formatted"),
            _loss_spans(F.col("parts")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_message(role_and_body: Column) -> Column:
        role = _unescape(
            F.replace(role_and_body[0], F.lit(_ESCAPED_NEWLINE), F.lit("\n"))
        )
        texts = F.split(
            F.replace(role_and_body[1], F.lit(MESSAGE_END)), re.escape(TURN_SEPARATOR)
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(MESSAGE_START)), "")
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        # Start one character early; otherwise decoding would strip a leading byte order mark from the text.
        content = F.substring(
            utf32_bytes, 4 * (span.start - 1) + 1, 4 * (span.end - span.start + 1)
        )
        return _unescape(F.substr(F.decode(content, "UTF-32"), F.lit(2)))

    # Use fixed-width UTF-32: slicing UTF-8 by code point would rescan the conversation for every span.
    texts = let(
        F.encode(formatted, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )
    return F.array_join(texts, "")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding a ``role`` and its consecutive ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message.role == turn.role
        previous_messages = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(
            is_same_role, F.concat(last_message.texts, F.array(turn.text))
        ).otherwise(F.array(turn.text))
        return F.concat(
            previous_messages,
            F.array(F.struct(turn.role.alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_message_parts(message: Column, trainable_roles: Sequence[str]) -> Column:
    """Return each escaped text in a message with its prefix, its suffix and whether it counts toward the loss."""
    role = F.replace(_escape(message.role), F.lit("\n"), F.lit(_ESCAPED_NEWLINE))
    header = F.concat(F.lit(MESSAGE_START), role, F.lit("\n"))
    return F.transform(
        message.texts,
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(TURN_SEPARATOR).alias("before"),
            _escape(text).alias("text"),
            F.when(index == F.size(message.texts) - 1, MESSAGE_END)
            .otherwise("")
            .alias("after"),
            message.role.isin(*trainable_roles).alias("learned"),
        ),
    )


def _loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc.offset + F.length(part.before)
        end = start + F.length(part.text)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(part.learned, F.concat(acc.spans, F.array(span))).otherwise(
            acc.spans
        )
        return F.struct(
            (end + F.length(part.after)).alias("offset"), spans.alias("spans")
        )

    initial_state = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(parts, initial_state, accumulate_spans, lambda acc: acc.spans)


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit(_OPENER), F.lit(_ESCAPED_OPENER))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_OPENER), F.lit(_OPENER))
