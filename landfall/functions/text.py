"""Name normalization and JSON Lines parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from landfall.functions.columns import ColumnOrName, as_column

# Matches members whose number has a fraction or exponent, or is -0. The parser would reformat them.
_JSON_NUMBER_MEMBER_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)'
    r"(-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)"
    r"(?=\s*[,}])"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_LINE = "_end_of_line"


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a name, preserving accents and inner spaces."""
    return F.upper(F.trim(name))


def parse_json_object(line: ColumnOrName, keys: list[str]) -> Column:
    """Extract ``keys`` as a struct of strings; null unless the line is one complete JSON object.

    Numbers are quoted first to preserve their formatting. ``from_json`` stops after the first
    value and would accept trailing garbage, so the line is parsed as the first element of an
    array and is only valid if the second element is the end-of-line sentinel.
    """
    schema = StructType(
        [StructField(key, StringType()) for key in [*keys, _END_OF_LINE]]
    )
    json_text = (
        F.regexp_replace(line, _JSON_NUMBER_MEMBER_PATTERN, '$1"$2"')
        if keys
        else as_column(line)
    )
    json_array = F.concat(F.lit("["), json_text, F.lit(f',{{"{_END_OF_LINE}":""}}]'))
    parsed = F.from_json(json_array, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def get_first_if_complete(elements: Column) -> Column:
        is_complete = (F.size(elements) == 2) & F.get(elements, 1)[
            _END_OF_LINE
        ].isNotNull()
        return F.when(is_complete, F.get(elements, 0))

    return F.transform(F.array(parsed), get_first_if_complete)[0]
