r"""Format chat turns as a single training text with a loss mask, and parse that text back.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Every special token starts with ``<|``. Roles and
texts are escaped by inserting an extra backslash between those two characters, which is reversible
and prevents content from injecting a turn. In roles, ``%`` and line feeds are also percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import from_keyed_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(chats_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``turns`` (role, text) into a ``formatted`` text column and its ``loss_spans``.

    Spans (start, stop) are zero-based code point offsets and cover only the texts of
    ``trained_role``. Null roles and texts are treated as empty, and texts are never truncated.
    Empty ``turns`` produce an empty string, and null ``turns`` produce null. All rows (including
    duplicates) and columns are preserved; output columns overwrite those of the same name.
    """

    def escape_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[field], F.lit("")) for field in ("role", "text"))
        encoded_role = _replace(_replace(role, "%", "%25"), "\n", "%0A")
        return F.struct(
            F.concat(F.lit(TURN_START), _escape(encoded_role), F.lit("\n")).alias(
                "head"
            ),
            _escape(text).alias("body"),
            (role == trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
        return F.struct((stop + len(TURN_END)).alias("length"), spans.alias("spans"))

    escaped = F.transform("turns", escape_turn)
    escaped_df = chats_df.select(F.struct("*").alias("row"), escaped.alias("safe"))
    rendered = F.transform(
        "safe", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, stop: int>>>"
    )
    spans = F.aggregate("safe", initial_acc, accumulate_spans)["spans"]
    return from_keyed_rows(
        escaped_df, formatted=F.array_join(rendered, ""), loss_spans=spans
    )


def parse_turns(formatted: Column) -> Column:
    """Parse the ``formatted`` output of ``format_chats`` back into turns (role, text)."""

    def parse_turn(rendered: Column) -> Column:
        parts = F.split(F.substring_index(rendered, TURN_END, 1), "\n", 2)
        role = _replace(_replace(_unescape(parts[0]), "%0A", "\n"), "%25", "%")
        return F.struct(role.alias("role"), _unescape(parts[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated in order with no separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
