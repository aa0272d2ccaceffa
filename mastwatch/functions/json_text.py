"""Strict parsing of JSON from external sources: towers and the weather service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from mastwatch.functions.values import map_values
from mastwatch.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_flawed"
_GENERIC_OBJECT_SCHEMA = "map<string, string>"
_JSON_TYPE_BY_CODE = {
    " ": "string",
    "0": "number",
    "t": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def parse_object(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON string into a struct, returning null unless the input is exactly one JSON object.

    A field is null if it is missing or has the wrong type. Spark flags both type mismatches and syntax errors
    as corrupt records, so those few records are parsed again as a string map to distinguish the two.
    """

    def null_if_malformed(parsed: Column) -> Column:
        is_well_formed = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | from_json(
                json_col, _GENERIC_OBJECT_SCHEMA, _STRICT_JSON_OPTIONS
            ).isNotNull()
        )
        return when(
            is_well_formed & _has_no_trailing_content(json_col),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        )

    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    # Bind the parsed struct to a lambda variable so it can be reused without re-evaluating from_json.
    return transform(
        array(
            from_json(
                json_col,
                build_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
                options,
            )
        ),
        null_if_malformed,
    )[0]


def _has_no_trailing_content(json_col: Column) -> Column:
    """Check that nothing follows a leading well-formed JSON object. Spark's parsers ignore trailing content.

    This trivially holds if the first closing brace is the last character. Otherwise the input must parse as the
    only element of an array and, because a stray ``]`` could cause a false positive, as a value in an object.
    """
    is_flat = octet_length(substring_index(json_col, "}", 1)) + 1 == octet_length(
        json_col
    )
    is_valid_in_array = json_array_length(concat(lit("["), json_col, lit("]"))) == 1
    is_valid_in_object = from_json(
        concat(lit('{"":'), json_col, lit("}")),
        _GENERIC_OBJECT_SCHEMA,
        _STRICT_JSON_OPTIONS,
    ).isNotNull()
    return is_flat | (
        is_valid_in_array & (~json_col.contains("]") | is_valid_in_object)
    )


def json_type_codes(json_col: Column) -> Column:
    """Return a one-character type code for each value of a JSON object, in order, or null for any other input.

    A value's first character identifies its type, except that ``1`` and ``"1"`` are identical when read as strings.
    Inserting a space after every quote keeps the JSON well-formed and makes only string values start with a space.
    A number that overflows a double is parsed as the quoted string "Infinity".
    """
    values = F.map_values(
        from_json(
            replace(json_col, lit('"'), lit('" ')),
            _GENERIC_OBJECT_SCHEMA,
            _STRICT_JSON_OPTIONS,
        )
    )
    first_characters = array_join(
        transform(values, lambda value: substring(value, 1, 1)), "", "n"
    )
    return when(
        _has_no_trailing_content(json_col),
        translate(first_characters, 'f"-123456789', "t00000000000"),
    )


def json_type(type_code: Column) -> Column:
    """Return the JSON type name for a code from ``json_type_codes``."""
    return map_values(type_code, _JSON_TYPE_BY_CODE)
