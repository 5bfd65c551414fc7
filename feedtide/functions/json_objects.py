"""Strict parsing of JSON objects from untrusted input.

``from_json`` is lenient: it ignores trailing content after the first value and cannot distinguish ``{}`` from
malformed input. This module wraps the input in an envelope, as the first element of a two-element array.
The array's key and its second element use a random sentinel, so the input cannot terminate or replace the
array, and only a single complete object is accepted.
"""

import operator
import re
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from feedtide.functions.columns import as_column, with_value
from feedtide.schemas import TEXT, build_struct

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL = f"seal{secrets.token_hex(12)}"
_LANGUAGE_CODE = re.compile(r"[A-Za-z]{2,3}(-[A-Za-z]+)*")
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARK: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def utf8_text(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if invalid."""
    return try_validate_utf8(as_column(payload).cast("string"))


def decode_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct matching ``schema``, returning null unless the input is one complete object.

    A non-string value in a string field is returned as compact JSON. Any other type mismatch sets that
    field to null without affecting the others. For duplicate keys, the last value is used.
    """
    string_schema = _to_string_schema(schema)
    if string_schema == schema:
        return _parse_single_value(text, schema)

    def parse_per_field(raw_fields: Column) -> Column:
        return when(
            raw_fields.isNotNull(),
            _cast_json_value(text, _with_marked_strings(text), schema),
        )

    # A type mismatch fails the fast path; only those rows fall back to per-field parsing.
    return coalesce(
        _parse_single_value(text, schema),
        with_value(_parse_single_value(text, string_schema), parse_per_field),
    )


def may_contain_string(payload: Column | str, value: str) -> Column:
    """Build a prefilter, much cheaper than parsing, that matches all JSON containing the string ``value``.

    Such JSON contains either the quoted value or a Unicode escape for one of its characters. The prefilter only
    applies to values shaped like language codes, which have no other encoding; otherwise every row passes.
    """
    if not _LANGUAGE_CODE.fullmatch(value):
        return lit(True)
    escape_prefixes = sorted({f"\\u00{ord(character) // 16}" for character in value})
    text = as_column(payload).cast("string")
    return reduce(operator.or_, map(text.contains, [f'"{value}"', *escape_prefixes]))


def encode_object(*fields: Column | str) -> Column:
    """Serialize fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def member_types(text: Column) -> Column:
    """Return ``(field, json_type)`` per top-level key, or null unless the input is one complete JSON object.

    For duplicate keys, the last value is used.
    """
    return with_value(
        _parse_single_value(_with_marked_strings(text), MapType(TEXT, TEXT)),
        _describe_members,
    )


def _with_marked_strings(text: Column) -> Column:
    """Prefix each JSON string with a type marker so ``7`` and ``"7"`` stay distinct when parsed as strings."""
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARK}$1')


def _parse_single_value(text: Column, data_type: StructType | MapType) -> Column:
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, *build_struct(**{_SENTINEL: TEXT})])
        if is_struct
        else data_type
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')),
        build_struct(**{_SENTINEL: ArrayType(element_type)}, broken=TEXT),
        _STANDARD_JSON,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = parsed["broken"].isNull() & get(items, 1)[_SENTINEL].isNotNull()
        return when(is_valid, items[0].dropFields(_SENTINEL) if is_struct else items[0])

    return with_value(envelope, unwrap_if_valid)


def _cast_json_value(
    value: Column, marked_value: Column, data_type: DataType
) -> Column:
    """Cast valid JSON, given in both plain and string-marked form, to ``data_type``. Return null on a mismatch."""
    if data_type == TEXT:
        return value
    if isinstance(data_type, ArrayType):
        arrays = [from_json(text, ArrayType(TEXT)) for text in (value, marked_value)]
        elements = zip_with(
            *arrays,
            lambda x, marked_x: _cast_json_value(x, marked_x, data_type.elementType),
        )
        return when(marked_value.startswith("["), elements)

    def cast_struct(pair: Column) -> Column:
        def cast_field(name: str) -> Column:
            return _cast_json_value(
                pair["plain"][name],
                pair["marked"][_STRING_MARK + name],
                data_type[name].dataType,
            )

        return struct(*(cast_field(name).alias(name) for name in data_type.names))

    plain_fields = from_json(value, _to_string_schema(data_type)).alias("plain")
    marked_fields = from_json(
        marked_value, _to_string_schema(data_type, _STRING_MARK)
    ).alias("marked")
    return when(
        marked_value.rlike(r"\A\s*\{"),
        with_value(struct(plain_fields, marked_fields), cast_struct),
    )


def _to_string_schema(schema: StructType, prefix: str = "") -> StructType:
    return build_struct(**{prefix + name: TEXT for name in schema.names})


def _describe_members(members: Column) -> Column:
    keys = map_keys(members)
    entries = map_entries(members)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    return transform(
        when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated_entries
        ),
        lambda entry: struct(
            substr(entry["key"], lit(len(_STRING_MARK) + 1)).alias("field"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _json_type(marked_value: Column) -> Column:
    json_type = when(marked_value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_value.startswith(prefix), type_name)
    return json_type.otherwise("number")
