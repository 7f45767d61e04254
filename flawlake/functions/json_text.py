"""Strict JSON parsing on top of Spark's lenient parser, without leaving the JVM.

``from_json`` stops at the end of the first value, so it accepts any trailing text. This module wraps the
input in an envelope between two random sentinel keys, similar to a MIME boundary. The envelope
parses cleanly, with exactly those two keys, only if the input is exactly one JSON value.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from flawlake.functions.basics import let

# Lift the parser's default limits: 20 million characters per string, 1,000 digits and 1,000 nesting levels.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_BOUNDARY_SENTINELS = [uuid.uuid4().hex, uuid.uuid4().hex]

# Matches any JSON object and no other value; members are validated but discarded.
_ANY_OBJECT_SCHEMA = "struct<unused: string>"

# Matches Spark's output when it coerces an array, object, boolean or number to a string.
_MAYBE_NON_STRING_PATTERN = r'\A[\[{"]|\A(?:true|false|[-\d.E]+)\z'
# Matches the end of a number that Spark would reformat, such as 1.10. A false positive in a string only costs time.
_FRACTION_PATTERN = r"[.eE+-]\d++\s*+[,}\]]"

# Random, like the boundary sentinels, to avoid collisions with document content.
_MARKER = f"@{uuid.uuid4().hex}@"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value, ignoring surrounding whitespace."""
    return _parse_strict(text, "string").isNotNull()


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON object."""
    return _parse_strict(text, _ANY_OBJECT_SCHEMA)["value"].isNotNull()


def missing_keys(text: Column, required_keys: Sequence[str]) -> Column:
    """Return the required top-level keys missing from a JSON object, in alphabetical order.

    Spark cannot list the keys of a document that exceeds its default parser limits, so the fallback checks each key.
    """
    fallback = F.array_compact(
        F.array(
            *[F.when(_is_key_missing(text, key), key) for key in sorted(required_keys)]
        )
    )
    return F.coalesce(
        F.array_except(
            F.lit(sorted(required_keys)).cast("array<string>"), F.json_object_keys(text)
        ),
        fallback,
    )


def extract_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract top-level fields into a struct, with null for non-string values. Return null for a non-object."""

    def nullify_non_strings(members: Column) -> Column:
        def extract_field(key: str) -> Column:
            is_json_string = (
                _variant_string_or_null(F.from_json(text, f"`{key}` variant")[key])
                == members[key]
            )
            return F.when(
                ~members[key].rlike(_MAYBE_NON_STRING_PATTERN) | is_json_string,
                members[key],
            ).alias(key)

        return F.when(members.isNotNull(), F.struct(*map(extract_field, keys)))

    return let(
        _parse_strict(text, _string_struct_ddl(keys))["value"], nullify_non_strings
    )


def parse_string_array(text: Column) -> Column:
    """Parse a strict JSON array, with null for non-string elements. Return null for any other input."""
    return F.transform(
        _parse_strict(text, "array<variant>")["value"], _variant_string_or_null
    )


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse one strict JSON object into a struct with string leaf fields. Return null for any other input.

    At any depth, values of the wrong shape become null, numbers keep their original text, and duplicate
    keys resolve to the last value. Spark's parser differs in all three cases, so the rare documents
    affected are reparsed level by level. All others are parsed in a single pass.
    """
    schema = StructType.fromDDL(schema_ddl)
    fast_path_result = let(
        F.when(
            ~text.rlike(_FRACTION_PATTERN), _parse_strict(text, schema_ddl)["value"]
        ),
        lambda value: F.when(_has_duplicate_map_key(value, schema), None).otherwise(
            value
        ),
    )
    return F.coalesce(
        fast_path_result,
        F.when(is_object(text), _parse_fields(_add_markers(text), schema)),
    )


def parse_shallow_object(text: Column) -> Column:
    """Parse the top-level members of one strict JSON object, leaving values as text for ``extract_nested_objects``.

    Return null for any other input, or if a value is nested over 1,000 levels deep, which Spark cannot serialize.
    """
    return F.map_entries(
        _parse_strict(_add_string_markers(text), "map<string, string>")["value"]
    )


def keys_of(members: Column) -> Column:
    """Return the keys of a ``parse_shallow_object`` result, including duplicates."""
    return F.transform(members, lambda member: F.replace(member["key"], F.lit(_MARKER)))


def extract_nested_objects(members: Column, key: str) -> Column:
    """Shallow-parse the objects in the array under ``key`` in a ``parse_shallow_object`` result.

    A duplicate key resolves to its last value. Return null if that value is not an array.
    """

    def parse_object_array(marked_json: Column) -> Column:
        elements = F.when(
            marked_json.startswith("["),
            F.from_json(marked_json, "array<string>", _UNLIMITED_PARSER_OPTIONS),
        )
        objects = F.filter(elements, lambda element: element.startswith("{"))
        return F.transform(
            objects,
            lambda text: F.map_entries(
                F.from_json(text, "map<string, string>", _UNLIMITED_PARSER_OPTIONS)
            ),
        )

    return let(
        F.try_element_at(
            F.filter(members, lambda member: member["key"] == key), F.lit(-1)
        )["value"],
        parse_object_array,
    )


def _parse_strict(text: Column, data_type: str) -> Column:
    """Return ``struct<value>`` if the text is one strict JSON value matching ``data_type``, otherwise null."""
    start_sentinel, end_sentinel = _BOUNDARY_SENTINELS
    envelope = F.concat(
        F.lit(f'{{"sealed":{{"{start_sentinel}":'),
        text,
        F.lit(f',"{end_sentinel}":null}}}}'),
    )
    return let(
        F.from_json(
            envelope,
            f"sealed map<string, {data_type}>, damage string",
            _STRICT_PARSER_OPTIONS | _UNLIMITED_PARSER_OPTIONS,
        ),
        lambda parsed: F.when(
            parsed["damage"].isNull()
            & (F.map_keys(parsed["sealed"]) == F.lit(_BOUNDARY_SENTINELS)),
            F.struct(F.map_values(parsed["sealed"])[0].alias("value")),
        ),
    )


def _is_key_missing(text: Column, key: str) -> Column:
    """Check whether a top-level key is absent, as opposed to present with a null value.

    After replacing ``null`` with ``true``, an existing member either parses as a boolean or causes a type mismatch.
    """
    field_name = key.replace("null", "true")
    parsed = _parse_strict(
        F.replace(text, F.lit("null"), F.lit("true")),
        f"struct<`{field_name}`: boolean>",
    )
    return F.to_json(parsed["value"], {"ignoreNullFields": "true"}) == "{}"


def _string_struct_ddl(names: Iterable[str]) -> str:
    fields = ", ".join(f"`{name}`: string" for name in names)
    return f"struct<{fields}>"


def _variant_string_or_null(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _has_duplicate_map_key(value: Column, data_type: DataType) -> Column:
    """Check whether any map in a parsed value has duplicate keys, which ``from_json`` allows."""
    if isinstance(data_type, MapType):
        return (F.size(value) > 1) & (
            F.size(F.array_distinct(F.map_keys(value))) < F.size(value)
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda element: _has_duplicate_map_key(element, data_type.elementType),
        )
    fields_with_maps = [
        field for field in data_type if "map<" in field.dataType.simpleString()
    ]
    return reduce(
        operator.or_,
        (_has_duplicate_map_key(value[f.name], f.dataType) for f in fields_with_maps),
        F.lit(False),
    )


def _add_markers(text: Column) -> Column:
    """Convert numbers to marked strings, and mark strings that could be mistaken for an array or object."""
    return _add_string_markers(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_MARKER}$2"')
    )


def _add_string_markers(text: Column) -> Column:
    return F.regexp_replace(text, r'"(?=[\[{]|\\u00[57][bB])', f'"{_MARKER}')


def _strip_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf'"{_MARKER}([-+.\deE]+)"|{_MARKER}', "$1")


def _parse_fields(marked_json: Column, schema: StructType) -> Column:
    return let(
        F.from_json(
            marked_json, _string_struct_ddl(schema.names), _UNLIMITED_PARSER_OPTIONS
        ),
        lambda members: F.struct(
            *[_parse_value(members[f.name], f.dataType).alias(f.name) for f in schema]
        ),
    )


def _parse_value(marked_json: Column, data_type: DataType) -> Column:
    """Parse one nesting level as strings, which cannot fail, then recursively parse each string."""
    if isinstance(data_type, StructType):
        return F.when(
            marked_json.startswith("{"), _parse_fields(marked_json, data_type)
        )
    if isinstance(data_type, ArrayType):
        elements = F.when(
            marked_json.startswith("["),
            F.from_json(marked_json, "array<string>", _UNLIMITED_PARSER_OPTIONS),
        )
        return F.transform(
            elements, lambda element: _parse_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        pairs = F.map_entries(
            F.from_json(marked_json, "map<string, string>", _UNLIMITED_PARSER_OPTIONS)
        )
        return F.when(marked_json.startswith("{"), let(pairs, _last_value_per_key))
    return _strip_markers(marked_json)


def _last_value_per_key(pairs: Column) -> Column:
    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(pairs["key"], index + 2, F.size(pairs)), pair["key"]
        )

    def strip_pair_markers(pair: Column) -> Column:
        return F.struct(_strip_markers(pair["key"]), _strip_markers(pair["value"]))

    return F.map_from_entries(
        F.transform(F.filter(pairs, is_last_occurrence), strip_pair_markers)
    )
