"""Strict JSON parsing in a single ``from_json`` call.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content, accepts an
object where an array is expected, and returns partial results for malformed input. A landing zone
must reject all of these, because they would turn corrupt input into valid-looking rows.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# The input is wrapped between two sentinel keys, which are random to avoid payload collisions.
# The parsed map has exactly these keys only if the input is a single JSON value.
_OPENING, _CLOSING = uuid4().hex, uuid4().hex

# The parser converts any number with a fraction or exponent to a double. To preserve the original
# digits, such numbers are escaped as strings between these markers and unescaped after parsing.
_NUMBER_START = uuid4().hex
_NUMBER_END = uuid4().hex
_DECIMAL_HINT_PATTERN = r"[.eE][-+]?\d++\s*+[,\]}]"
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}])"
)


def escape_decimals(col_name: str) -> Column:
    """Escape non-integer JSON numbers as strings. Call :func:`unescape_decimals` after parsing."""
    escaped = F.regexp_replace(
        col_name, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_START}$2\\{_NUMBER_END}"'
    )
    return F.when(F.col(col_name).rlike(_DECIMAL_HINT_PATTERN), escaped).otherwise(
        F.col(col_name)
    )


def unescape_decimals(value: Column) -> Column:
    """Restore the numbers in a parsed string that were escaped by :func:`escape_decimals`."""
    unescaped = F.regexp_replace(value, f'"?{_NUMBER_START}|{_NUMBER_END}"?', "")
    return F.when(value.contains(_NUMBER_START), unescaped).otherwise(value)


def parse_as_array(text: Column | str, data_type: str) -> Column:
    """Strictly parse ``text`` as ``data_type`` into a one-element array, empty if it is invalid.

    Explode the array to get the value. Filters are not pushed down below a generator, so the text
    is parsed only once regardless of how many fields are read downstream.
    """
    wrapped = F.concat(
        F.lit(f'{{"frame":{{"{_OPENING}":'), text, F.lit(f',"{_CLOSING}":null}}}}')
    )
    parsed = F.from_json(
        wrapped, f"frame map<string, {data_type}>, damaged string", _OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        has_expected_keys = F.map_keys(result["frame"]) == F.lit([_OPENING, _CLOSING])
        return F.when(
            result["damaged"].isNull() & has_expected_keys, result["frame"][_OPENING]
        )

    return F.array_compact(F.transform(F.array(parsed), extract_if_valid))


def parse_or_null(text: Column | str, data_type: str) -> Column:
    """Return a generator for ``select`` that yields the parsed value, or null if it is invalid.

    See :func:`parse_as_array`.
    """
    return F.explode_outer(parse_as_array(text, data_type))


def record_type(fields: Mapping[str, str]) -> str:
    """Build the DDL struct type for parsing an object with ``string`` and ``int`` fields.

    Integer fields are parsed as variants, so a type mismatch can be distinguished from a missing
    value and does not invalidate the rest of the record.
    """
    field_ddls = (
        f"{name}: {'variant' if dtype == 'int' else dtype}"
        for name, dtype in fields.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def field_value(record: Column, name: str, dtype: str) -> Column:
    """Extract a :func:`record_type` field. An ``int`` is null unless an unquoted 32-bit integer."""
    if dtype != "int":
        return unescape_decimals(record[name])
    is_integer = F.schema_of_variant(record[name]) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(record[name], "$", "int"))


def has_type_mismatch(record: Column, fields: Mapping[str, str]) -> Column:
    """Check whether any ``int`` field of a :func:`record_type` value is non-null but invalid."""
    has_mismatch = F.lit(False)
    for name, dtype in fields.items():
        if dtype == "int":
            is_present = record[name].isNotNull() & ~F.is_variant_null(record[name])
            has_mismatch |= is_present & field_value(record, name, dtype).isNull()
    return has_mismatch


def holds_only_objects(records: Column) -> Column:
    """Check that a parsed array of records is non-null and has no null elements."""
    return records.isNotNull() & F.forall(records, F.isnotnull)


def is_blank(col_name: str) -> Column:
    """Check whether the string is empty or contains only spaces, tabs and line breaks."""
    return F.col(col_name).rlike(r"^[ \t\r\n]*\z")


def json_type(variant_schema: Column) -> Column:
    """Map ``schema_of_variant`` to a JSON type: string, number, boolean, object, array or null."""
    sql_type = F.lower(F.substring_index(variant_schema, "<", 1))
    type_map = F.str_to_map(
        F.lit("string:string,boolean:boolean,object:object,array:array,void:null")
    )
    return F.coalesce(type_map[sql_type], F.lit("number"))
