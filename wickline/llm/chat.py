"""Render conversations in the ChatML template such that they provably parse back, with built-in functions only.

The grammar is ``(START role "\\n" text END "\\n")+``, where neither role nor text holds ``<|``, the beginning of every
control string. A turn is rendered, parsed and compared with its source. While they differ, it is rendered again with
more of it escaped. So ordinary text stays verbatim, and no content can forge a turn.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    octet_length,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from wickline.functions.columns import as_column
from wickline.llm.corpus import coalesce_empty

START = "<|im_start|>"
END = "<|im_end|>"

_CONTROL_TOKEN_PREFIX = "<|"
# Each string that may need escaping, with its escape, in the order in which they are undone.
_ESCAPES = {_CONTROL_TOKEN_PREFIX: "&lt;|", "\n": "&#10;", "&": "&amp;"}
# What successive attempts escape. Line feeds matter only in roles. The last attempt can be undone for any content.
_ESCAPE_LEVELS = ((), (_CONTROL_TOKEN_PREFIX, "\n"), ("&", _CONTROL_TOKEN_PREFIX, "\n"))


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = 4096
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per part of a conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``escaped_turns``, and ``loss_spans``: the ``start`` and ``length``,
    in UTF-8 bytes, of each text of the trained role. A part covers ``turns_per_part`` turn numbers, so that a huge
    conversation is spread over tasks; its parts, joined in order with null last, are its rendering. With ``None``,
    each conversation is one part and must fit a row.

    Null roles and texts are empty. Null turn numbers come last, equal ones are ordered by role and text, and repeated
    rows are repeated turns. Rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    role = col("role")
    text = col("text")
    rendered = col("rendered")
    source = struct("role", "text")
    attempts = [_render_turn(role, text, escaped) for escaped in _ESCAPE_LEVELS]
    first_faithful = coalesce(
        *(when(parse_turns(attempt) == array(source), attempt) for attempt in attempts)
    )

    in_order = Window.partitionBy("conv_id", "part").orderBy(
        col("turn").asc_nulls_last(), role, text
    )
    end = F.sum(octet_length(rendered)).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    closing = len(f"{END}\n".encode())
    length = (
        octet_length(rendered)
        - octet_length(substring_index(rendered, "\n", 1))
        - 1
        - closing
    )
    span = struct(
        (end - closing - length).alias("start"), length.cast("long").alias("length")
    )
    parts = (
        turns.select(
            "conv_id",
            part.alias("part"),
            "turn",
            coalesce_empty(role).alias("role"),
            coalesce_empty(text).alias("text"),
        )
        .repartition("conv_id", "part")
        .withColumn("rendered", first_faithful)
        .withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct("span", "rendered", source.alias("source")))
            ).alias("turns"),
            count_if(rendered != attempts[0]).alias("escaped_turns"),
        )
    )
    formatted = array_join("turns.rendered", "")
    verified = when(parse_turns(formatted) == col("turns.source"), formatted)
    return parts.select(
        "conv_id",
        "part",
        verified.otherwise(
            raise_error("A rendered conversation does not parse back.")
        ).alias("formatted"),
        F.filter("turns", lambda turn: turn["source"]["role"] == trained_role)[
            "span"
        ].alias("loss_spans"),
        "escaped_turns",
    )


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn, unescaped. A malformed turn is null, and so is a text without a start."""

    def parse(segment: Column) -> Column:
        content = substring_index(segment, _CONTROL_TOKEN_PREFIX, 1)
        role = substring_index(segment, "\n", 1)
        text = substr(content, F.length(role) + 2)
        well_formed = content.contains("\n") & (
            segment == concat(content, lit(f"{END}\n"))
        )
        return when(
            well_formed,
            struct(_unescape(role).alias("role"), _unescape(text).alias("text")),
        )

    formatted = as_column(formatted)
    segments = split(substr(formatted, lit(len(START) + 1)), re.escape(START))
    return when(formatted.startswith(START), transform(segments, parse))


def extract_masked_texts(formatted: Column | str, spans: Column | str) -> Column:
    """The unescaped text under each span of the loss mask."""

    def cut(data: Column) -> Column:
        return transform(
            spans,
            lambda at: _unescape(
                substring(data, at["start"] + 1, at["length"]).cast("string")
            ),
        )

    # As a lambda's argument, the text is turned into bytes once and not for every span.
    return transform(array(as_column(formatted).cast("binary")), cut)[0]


def _render_turn(role: Column, text: Column, escaped: tuple[str, ...]) -> Column:
    def escape(content: Column, plain: str) -> Column:
        return replace(content, lit(plain), lit(_ESCAPES[plain]))

    role = reduce(escape, escaped, role)
    text = reduce(escape, [plain for plain in escaped if plain != "\n"], text)
    return concat(lit(START), role, lit("\n"), text, lit(f"{END}\n"))


def _unescape(content: Column) -> Column:
    for plain, escape in _ESCAPES.items():
        content = replace(content, lit(escape), lit(plain))
    return content
