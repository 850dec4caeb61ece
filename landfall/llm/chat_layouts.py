"""Normalize chat records from different JSON layouts into a common list of turns.

The nested field paths of a record, such as ``messages[].role``, are hashed into a fingerprint,
which selects a ``Layout``. A layout only declares where the turns are; SQL functions read them.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import from_keyed_rows, whole_text


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text is the ``fields`` joined by blank lines."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def read(self, record: Column) -> Column:
        """Return the turn as a one-element array, or an empty array if optional and empty."""
        parts = (
            F.nullif(_get_variant_field(record, name), F.lit(""))
            for name in self.fields
        )
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """An array field with one turn per item. Text may be a list of parts, each with a ``text``."""

    name: str
    role_field: str
    text_field: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        """Return the turns in order, with roles mapped through ``role_names``."""

        def parse_turn(item: Column) -> Column:
            raw_role = role = _get_variant_field(item, self.role_field)
            for source_role, target_role in self.role_names.items():
                role = F.when(raw_role == source_role, target_role).otherwise(role)
            parts = _get_variant_field(
                item, self.text_field, "array<struct<text: string>>"
            )["text"]
            return _make_turn(
                role,
                F.coalesce(
                    F.array_join(parts, ""), _get_variant_field(item, self.text_field)
                ),
            )

        return F.transform(
            _get_variant_field(record, self.name, "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """The mapping for records with all ``required`` field paths and any ``optional`` ones."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[Turn | TurnList, ...]

    def shapes(self) -> Iterator[list[str]]:
        """Yield every set of field paths that matches this layout, as a sorted list."""
        for size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, size):
                yield sorted([*self.required, *optional_paths])


_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_MESSAGE_TURNS = TurnList("messages", "role", "content")
_SHAREGPT_TURNS = TurnList(
    "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
)

# Layouts commonly used by public chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        ("system", "prompt"),
        (_SYSTEM_TURN, _MESSAGE_TURNS),
    ),
    Layout(
        "content_parts",
        ("messages[].role", "messages[].content[].text"),
        ("system", "messages[].content"),
        (_SYSTEM_TURN, _MESSAGE_TURNS),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        ("system",),
        (_SYSTEM_TURN, _SHAREGPT_TURNS),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        ("system", "input"),
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        ("system",),
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from the JSON ``record``.

    Turns are (role, text) structs, with nulls replaced by empty strings. The fingerprint ignores
    field order and fields that no layout declares; if several layouts match, the first is used.
    Null records, invalid JSON and unknown layouts are kept, with a null layout and null turns.
    Rows are converted independently. A record that matches a layout but that Spark can't parse
    raises an error. This includes records over 128 MiB, which must be split into several. All rows
    and columns are preserved, except that output columns overwrite those of the same name.
    """
    known_paths = sorted(
        {path for layout in layouts for path in layout.required + layout.optional}
    )
    matched_paths = F.array_intersect(F.lit(known_paths), _field_paths_column())
    parsed_df = records_df.select(
        F.struct("*").alias("row"),
        F.try_parse_json(whole_text("record")).alias("parsed"),
        F.xxhash64(matched_paths).alias("fingerprint"),
    )
    layout_name, turns = F.lit(None), F.lit(None)
    for layout in reversed(layouts):
        is_match = F.col("fingerprint").isin(
            [F.xxhash64(F.lit(s)) for s in layout.shapes()]
        )
        layout_turns = F.concat(*(spec.read(F.col("parsed")) for spec in layout.turns))
        layout_name = F.when(is_match, layout.name).otherwise(layout_name)
        turns = F.when(is_match, layout_turns).otherwise(turns)
    error_msg = F.format_string(
        "A record in layout %s is too large or not strict JSON", layout_name
    )
    turns = F.when(
        F.isnull("parsed") & layout_name.isNotNull(), F.raise_error(error_msg)
    ).otherwise(turns)
    return from_keyed_rows(
        parsed_df, fingerprint=F.col("fingerprint"), layout=layout_name, turns=turns
    )


def find_unknown_layouts(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count unmatched records by their field ``paths``, to show which layouts are missing."""
    unmatched_df = normalize_turns(records_df.select("record"), layouts).where(
        "layout IS NULL"
    )
    return unmatched_df.groupBy(_field_paths_column().alias("paths")).count()


def extract_field_paths(record: str) -> list[str]:
    """Return the sorted, distinct leaf paths of a JSON string, or an empty list if unparseable."""

    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            return chain(
                *(
                    iter_leaf_paths(child, f"{path}.{name}")
                    for name, child in value.items()
                )
            )
        if isinstance(value, list):
            return chain(*(iter_leaf_paths(item, f"{path}[]") for item in value))
        return iter([path.removeprefix(".")])

    try:
        return sorted(set(iter_leaf_paths(json.loads(record), "")))
    except (ValueError, RecursionError):
        return []


def _field_paths_column() -> Column:
    @F.arrow_udf("array<string>")
    def extract_paths(records: pa.Array) -> pa.Array:
        return pa.array(
            [extract_field_paths(record.as_py()) for record in records],
            pa.list_(pa.string()),
        )

    return extract_paths(whole_text("record"))


def _get_variant_field(variant: Column, name: str, data_type: str = "string") -> Column:
    return F.try_variant_get(variant, f"$.{name}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))
