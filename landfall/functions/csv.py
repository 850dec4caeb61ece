"""Strict parsing and formatting of single CSV lines.

As in RFC 4180, a field may be enclosed in double quotes, and embedded quotes are doubled. Spark's
CSV parser is permissive: it repairs malformed quoting, which would hide truncated lines, and
accepts ``12d`` as a number. Each line is therefore validated against a regex before parsing.

Quotes that don't enclose the whole field, as in ``The "Old" Town``, are literal text if balanced.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from landfall.functions.columns import ColumnOrName, as_column
from landfall.functions.dates import ISO_DATE_PATTERN
from landfall.functions.numbers import INTEGER, NUMBER

# Spark options for RFC 4180 quoting. Without the second, Spark treats NUL as an escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# from_csv strips a leading byte order mark and treats U+FFFF as the end of the line.
_BYTE_ORDER_MARK, _END_MARK = "\ufeff", "\uffff"

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# Literals that represent a missing number, in addition to an empty field.
_NAN_LITERALS = ("NaN", "nan")


def _padded_number_pattern(number_pattern: str) -> str:
    return f" *+(?:{number_pattern}|{'|'.join(_NAN_LITERALS)})? *+"


# Valid field contents for each declared type. IDs exported from SAS end in ".0".
_PATTERNS_BY_TYPE = {
    "double": _padded_number_pattern(NUMBER),
    "int": _padded_number_pattern(INTEGER),
    "bigint": _padded_number_pattern(rf"{INTEGER}(?:\.0++)?"),
    "date": f"(?:{ISO_DATE_PATTERN})?",
}


def _field_pattern(
    separator: str, type_name: str = "string", inner_quotes: bool = True
) -> str:
    if type_name != "string":
        return f'(?>"{_PATTERNS_BY_TYPE[type_name]}"|{_PATTERNS_BY_TYPE[type_name]})'
    sep_pattern = re.escape(separator)
    unquoted = f'[^"{sep_pattern}]*+'
    if not inner_quotes:
        return f"(?:{_QUOTED_FIELD_PATTERN}|{unquoted})"
    return rf'(?>{_QUOTED_FIELD_PATTERN}(?={sep_pattern}|\z)|{unquoted}(?:"{unquoted}"{unquoted})*+)'


def _field_patterns(
    schema: StructType, separator: str, inner_quotes: bool = True
) -> list[str]:
    return [
        _field_pattern(separator, f.dataType.simpleString(), inner_quotes)
        for f in schema
    ]


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into any number of fields, preserving quotes; null if quoting is malformed."""
    line = as_column(line)
    sep_pattern = re.escape(separator)
    field = _field_pattern(separator)
    has_valid_quotes = line.rlike(rf"\A{field}(?:{sep_pattern}{field})*+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){sep_pattern}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern)).when(
        has_valid_quotes, raw_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields`` if it is enclosed in quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_record(line: ColumnOrName, schema: StructType, separator: str) -> Column:
    """Parse a line into a struct for ``cast_field``; null if it doesn't match ``schema``."""
    line = as_column(line)
    read_schema = StructType(
        [StructField(f.name, StringType()) if needs_cast(f) else f for f in schema]
    )

    def fields_to_struct(fields: Column) -> Column:
        """Build the same struct without ``from_csv``, using JSON to keep the expression small."""
        values = F.transform(
            fields, lambda field: F.when(~field.isin("", '""'), unquote(field))
        )
        record_json = F.to_json(F.map_from_arrays(F.lit(schema.names), values))
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        return F.from_json(record_json, string_schema).try_cast(read_schema)

    def matches_schema(inner_quotes: bool) -> Column:
        pattern = re.escape(separator).join(
            _field_patterns(schema, separator, inner_quotes)
        )
        return line.rlike(rf"\A{pattern}\z")

    has_special_chars = line.startswith(_BYTE_ORDER_MARK) | line.contains(_END_MARK)
    parsed = F.from_csv(line, read_schema.toDDL(), {"sep": separator, **QUOTE_OPTIONS})
    return F.when(matches_schema(inner_quotes=False) & ~has_special_chars, parsed).when(
        matches_schema(inner_quotes=True),
        fields_to_struct(split_fields(line, separator)),
    )


def needs_cast(field: StructField) -> bool:
    """Check whether the field is read as a string because Spark can't parse all its formats."""
    return not isinstance(field.dataType, StringType | DoubleType)


def cast_field(record: Column, field: StructField) -> Column:
    """Cast a field of a parsed record to its declared type; empty fields and NaN become null."""
    if needs_cast(field):
        return _text_to_cast(record, field).try_cast(field.dataType)
    if isinstance(field.dataType, StringType):
        return record[field.name]
    return F.nanvl(record[field.name].try_cast("double"), F.lit(None))


def is_unparseable(record: Column, field: StructField) -> Column:
    """Check whether a numeric or date string in ``record`` is invalid for its declared type."""
    is_malformed = ~record[field.name].rlike(
        rf"\A{_PATTERNS_BY_TYPE[field.dataType.simpleString()]}\z"
    )
    return is_malformed | is_out_of_range(record, field)


def is_out_of_range(record: Column, field: StructField) -> Column:
    """Check whether a well-formed value is out of range for its type, such as 2016-02-30."""
    return _text_to_cast(record, field).isNotNull() & cast_field(record, field).isNull()


def first_malformed_field(
    line: ColumnOrName, schema: StructType, separator: str
) -> Column:
    """Return the name of the first field malformed for its type. Slow; use on rejected lines."""
    patterns = F.lit(
        [rf"\A{pattern}\z" for pattern in _field_patterns(schema, separator)]
    )
    matches = F.zip_with(split_fields(line, separator), patterns, F.regexp_like)
    return F.get(F.lit(schema.names), F.array_position(matches, False).cast("int") - 1)


def format_line(schema: StructType) -> Column:
    """Format a row as a CSV line in which all strings are quoted and only nulls are empty."""

    def format_field(field: StructField) -> Column:
        if not isinstance(field.dataType, StringType):
            return F.col(field.name).cast("string")
        return F.concat(
            F.lit('"'), F.replace(field.name, F.lit('"'), F.lit('""')), F.lit('"')
        )

    return F.array_join(F.array(*map(format_field, schema)), ",", null_replacement="")


def _text_to_cast(record: Column, field: StructField) -> Column:
    text = F.trim(record[field.name])
    return F.when(~text.isin("", *_NAN_LITERALS), F.substring_index(text, ".", 1))
