"""Compare strict JSON parsing with Python's built-in parser. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import zlib
from random import Random
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from flawlake.functions.json_text import (
    is_json,
    is_object,
    keys_of,
    missing_keys,
    extract_nested_objects,
    parse_shallow_object,
    parse_object,
    parse_string_array,
    extract_string_fields,
)
from flawlake.schema import DOCUMENT_SCHEMA
from tests.awkward import DOCUMENTS, make_document
from tests.brute_force.documents import INVALID_JSON, as_text, parse_strict_json
from tests.rows import evaluate

SCALARS = [
    "null",
    "true",
    "7",
    "-1.10",
    "2E+3",
    '""',
    '"1.5, 2]"',
    '"[1]"',
    '"{}"',
    r'"a\"[b\\"',
    '"é\U0001f600"',
]


def generate_corrupted_json(rng: Random) -> str:
    chars = list(make_document(summary=rng.choice(["a", 1.5, [], {"b": None}])))
    for _ in range(rng.randint(1, 2)):
        position = rng.choice([0, len(chars), rng.randrange(len(chars))])
        chars[position : position + rng.randint(0, 1)] = rng.choice(
            [*"{}[],:\"'\\ \n0-ex", ""]
        )
    return "".join(chars)


def generate_noisy_json(data_type: DataType, rng: Random) -> str:
    """Generate JSON that mostly conforms to ``data_type``, with some type mismatches and duplicate keys."""
    if rng.random() < 0.12 or not isinstance(
        data_type, ArrayType | MapType | StructType
    ):
        return rng.choice([*SCALARS, "[]", '[1.0,"x"]', '{"k":{"n":5}}'])
    if isinstance(data_type, ArrayType):
        return (
            "["
            + ", ".join(
                generate_noisy_json(data_type.elementType, rng)
                for _ in range(rng.randint(0, 2))
            )
            + "]"
        )
    if isinstance(data_type, MapType):
        members = [
            (rng.choice("abc"), data_type.valueType) for _ in range(rng.randint(0, 2))
        ]
    else:
        members = [
            (field.name, field.dataType)
            for field in rng.choices(data_type.fields, k=len(data_type))
        ]
    return (
        "{"
        + ", ".join(
            f'"{key}": {generate_noisy_json(member_type, rng)}'
            for key, member_type in members
        )
        + "}"
    )


def coerce_to_type(value: Any, data_type: DataType) -> Any:
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if not isinstance(data_type, MapType | StructType):
        return as_text(value)
    if not isinstance(value, dict):
        return None
    if isinstance(data_type, MapType):
        return {key: as_text(member) for key, member in value.items()}
    return tuple(
        coerce_to_type(value.get(field.name), field.dataType) for field in data_type
    )


def test_json_validation_matches_strict_parser(spark):
    rng = Random(1)
    texts = [*DOCUMENTS, *(generate_corrupted_json(rng) for _ in range(3000))]
    actual = evaluate(spark, F.array(is_json(F.col("x")), is_object(F.col("x"))), texts)
    for text, flags in zip(texts, actual, strict=True):
        assert flags == [
            parse_strict_json(text) is not INVALID_JSON,
            isinstance(parse_strict_json(text), dict),
        ], text


def test_parse_object_handles_type_mismatches_numbers_and_duplicate_keys_at_any_depth(
    spark,
):
    rng = Random(2)
    data_type = StructType.fromDDL(DOCUMENT_SCHEMA)
    texts = [*DOCUMENTS, *(generate_noisy_json(data_type, rng) for _ in range(3000))]
    for text, record in zip(
        texts,
        evaluate(spark, parse_object(F.col("x"), DOCUMENT_SCHEMA), texts),
        strict=True,
    ):
        assert record == coerce_to_type(parse_strict_json(text), data_type), text


def test_shallow_parse_returns_top_level_and_nested_object_keys(spark):
    def get_expected_keys(value: Any) -> tuple:
        if not isinstance(value, dict):
            return None, []
        affected = value["affected"] if isinstance(value.get("affected"), list) else []
        return set(value), [set(entry) for entry in affected if isinstance(entry, dict)]

    rng = Random(3)
    data_type = StructType.fromDDL(DOCUMENT_SCHEMA)
    embedded_json_cases = [
        json.dumps({"[a": 1, "affected": value})
        for value in ('[{"b": 1}]', ['{"b": 1}', {'{"[': None}])
    ]
    texts = [*DOCUMENTS, *embedded_json_cases]
    texts += [
        text
        for _ in range(1000)
        for text in (generate_corrupted_json(rng), generate_noisy_json(data_type, rng))
    ]
    members = parse_shallow_object(F.col("x"))
    actual = evaluate(
        spark,
        F.struct(
            keys_of(members),
            F.transform(extract_nested_objects(members, "affected"), keys_of),
        ),
        texts,
    )
    for text, (keys, nested_keys) in zip(texts, actual, strict=True):
        assert (
            None if keys is None else set(keys),
            list(map(set, nested_keys or [])),
        ) == get_expected_keys(parse_strict_json(text)), text


def test_shallow_parse_handles_deep_nesting_and_long_numbers(spark):
    text = f'{{"deep": {"[" * 900}{"]" * 900}, "long": {"9" * 1500}}}'
    assert evaluate(spark, keys_of(parse_shallow_object(F.col("x"))), [text]) == [
        ["deep", "long"]
    ]


def test_large_document_is_not_truncated(spark):
    details = ('line "1.5",\n' + "x" * 100) * 200_000
    checksum = zlib.crc32(details.encode())
    texts = [
        make_document(details=details),
        make_document(details=details, aliases="mistyped"),
    ]
    assert evaluate(
        spark, F.crc32(parse_object(F.col("x"), DOCUMENT_SCHEMA)["details"]), texts
    ) == [checksum, checksum]


def test_string_extraction_returns_null_for_non_strings(spark):
    texts = [f'{{"a": {value}}}' for value in [*SCALARS, "[1]", "{}", '"7"', '"true"']]
    expected = [
        value if isinstance(value := json.loads(text)["a"], str) else None
        for text in texts
    ]
    assert (
        evaluate(spark, extract_string_fields(F.col("x"), ["a"])["a"], texts)
        == expected
    )
    arrays = ['["1", 1, null]', '"a"', "[] x"]
    assert evaluate(spark, parse_string_array(F.col("x")), arrays) == [
        ["1", None, None],
        None,
        None,
    ]


def test_missing_keys_treats_null_values_as_present_and_ignores_nested_keys(spark):
    texts = ['{"b": null, "a": 1}', '{"A": 1, "c": {"b": 1}}']
    assert evaluate(spark, missing_keys(F.col("x"), ["b", "a"]), texts) == [
        [],
        ["a", "b"],
    ]


def test_reparsing_does_not_treat_strings_as_sentinels_or_arrays(spark):
    text = '{"id": "\uffff1", "aliases": "\\u005b1,2]", "summary": 1.50}'
    (record,) = evaluate(spark, parse_object(F.col("x"), DOCUMENT_SCHEMA), [text])
    assert (record.id, record.aliases, record.summary) == ("\uffff1", None, "1.50")
