"""Strictly typed JSON parsing with Spark's ``VARIANT`` type.

``from_json`` coerces numbers to strings and accepts single quotes, NaN and trailing content, which is
too lenient for message validation. These functions return null on a type mismatch and never coerce.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from modelyard.functions.binding import bind

# Matches a string (including the colon after an object key), a brace, or the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+(?:"(?:\s*+:)?)?|[{}]|[^"{}]++'
# Prefix for a key that is overridden by a later duplicate in the same object.
_DUPLICATE_KEY_MARKER = "\0replaced "


def parse_document(text: Column) -> Column:
    """Parse text as a variant. Return null unless the entire text is a single valid JSON value.

    For duplicate keys, the last value is used. Whether Spark accepts duplicate keys depends on the session
    configuration, so a failed parse is retried with the earlier duplicates renamed.
    """
    return bind(
        text,
        lambda document: F.coalesce(
            _parse_strict(document),
            bind(_rename_duplicate_keys(document), _parse_strict),
        ),
    )


def member_names(member_map: Column) -> Column:
    """Return the keys of a :func:`members` map, excluding overridden duplicates."""
    return F.filter(
        F.map_keys(member_map), lambda key: ~key.startswith(_DUPLICATE_KEY_MARKER)
    )


def members(value: Column) -> Column:
    """Convert a JSON object to a map, preserving its keys exactly. Return null for other types."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants. Return null for other types."""
    return value.try_cast("array<variant>")


def is_absent(value: Column) -> Column:
    """Return whether a member is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return a JSON string with its escapes decoded, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Recursively convert a JSON value to ``data_type``, replacing values of the wrong type with null.

    Where an array of objects is expected, a single object is wrapped in a one-element array.
    """
    if isinstance(data_type, StructType):
        return bind(
            members(value),
            lambda member_map: F.when(
                member_map.isNotNull(), F.struct(*fields(member_map, data_type))
            ),
        )
    if isinstance(data_type, ArrayType):
        items = elements(value)
        if isinstance(data_type.elementType, StructType):
            items = F.coalesce(
                items, F.when(members(value).isNotNull(), F.array(value))
            )
        return F.transform(items, lambda item: as_type(item, data_type.elementType))
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StringType):
        return as_text(value)
    if isinstance(data_type, FractionalType):
        return F.when(as_number(value).isNotNull(), value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(
            F.schema_of_variant(value) == "BOOLEAN", value.try_cast(data_type)
        )
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def fields(member_map: Column, schema: StructType) -> list[Column]:
    """Extract one named, typed column per field of ``schema`` from a :func:`members` map."""
    return [
        as_type(member_map[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _parse_strict(document: Column) -> Column:
    """Parse a single JSON value, returning null if it is malformed or has trailing content.

    Spark stops parsing after the first value. To detect trailing content, the document is wrapped in an
    array with its own hash as a sentinel, which must be parsed as the second and last element.
    """
    sentinel = F.xxhash64(document).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), document, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return bind(
        elements(wrapped),
        lambda pair: F.when(
            (F.size(pair) == 2) & (F.get(pair, 1).try_cast("string") == sentinel),
            pair[0],
        ),
    )


def _rename_duplicate_keys(document: Column) -> Column:
    """Prefix each overridden key with a marker and its token index. Return null if there are no duplicate keys."""

    def make_state(
        index: Column, key_stack: Column, duplicate_indices: Column
    ) -> Column:
        return F.struct(
            index.alias("place"),
            key_stack.alias("later"),
            duplicate_indices.alias("replaced"),
        )

    # Tokens are scanned in reverse. ``key_stack`` holds the keys seen so far in each open object.
    def scan_token(acc: Column, token: Column) -> Column:
        index = acc["place"] - 1
        key_stack = acc["later"]
        duplicate_indices = acc["replaced"]
        seen_keys = F.get(key_stack, 0)
        outer_stack = F.slice(key_stack, 2, F.size(key_stack))

        def record_key(key: Column) -> Column:
            updated_indices = F.when(
                F.array_contains(seen_keys, key),
                F.array_append(duplicate_indices, index),
            ).otherwise(duplicate_indices)
            return make_state(
                index,
                F.concat(F.array(F.array_append(seen_keys, key)), outer_stack),
                updated_indices,
            )

        key = F.try_parse_json(F.left(token, F.length(token) - 1)).try_cast("string")
        next_stack = (
            F.when(token == "}", F.concat(F.array(F.array()), key_stack))
            .when(token == "{", outer_stack)
            .otherwise(key_stack)
        )
        is_key = token.startswith('"') & token.endswith(":")
        return F.when(is_key, bind(key, record_key)).otherwise(
            make_state(index, next_stack, duplicate_indices)
        )

    def rename_keys(tokens: Column) -> Column:
        def rebuild_document(duplicate_indices: Column) -> Column:
            def mark_if_duplicate(token: Column, index: Column) -> Column:
                renamed = F.concat(
                    F.lit(json.dumps(_DUPLICATE_KEY_MARKER)[:-1]),
                    index,
                    F.lit(" "),
                    F.substr(token, F.lit(2)),
                )
                return F.when(
                    F.array_contains(duplicate_indices, index), renamed
                ).otherwise(token)

            return F.when(
                F.size(duplicate_indices) > 0,
                F.array_join(F.transform(tokens, mark_if_duplicate), ""),
            )

        initial_state = make_state(
            F.size(tokens),
            F.array().cast("array<array<string>>"),
            F.array().cast("array<int>"),
        )
        return F.aggregate(
            F.reverse(tokens),
            initial_state,
            scan_token,
            lambda acc: rebuild_document(acc["replaced"]),
        )

    return bind(F.regexp_extract_all(document, F.lit(_TOKEN_PATTERN), 0), rename_keys)
