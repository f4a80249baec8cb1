"""Tests for duplicate JSON keys and schema inference. The malformed JSON inputs are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.json_values import (
    as_type,
    member_names,
    members,
    parse_document,
)
from modelyard.operators.bounded import create_local_dataframe
from modelyard.plans.bank_projects import describe_export
from modelyard.session import temporary_settings
from tests.support import assert_same_rows


def make_random_object(rng, depth):
    """Return a JSON object string with frequent duplicates of keys ``n`` (sometimes Unicode-escaped), ``s`` and ``o``."""
    pairs = []
    for _ in range(rng.randint(0, 5)):
        nested_json = make_random_object(rng, depth - 1) if depth else "null"
        string_literal = json.dumps(rng.choice(['"n":', "{", "}", "\\", "o"]))
        pairs.append(
            rng.choice(
                [
                    f'"n" : {rng.randrange(99)}',
                    r'"\u' + '006e":7',
                    f'"s":{string_literal}',
                    f'"o":{nested_json}',
                ]
            )
        )
    return "{" + ", ".join(pairs) + "}"


@pytest.mark.parametrize("lenient", ["false", "true"])
def test_duplicate_keys_keep_last_value_regardless_of_session_config(spark, lenient):
    rng = random.Random(0)
    schema = StructType.fromDDL("n long, s string, o struct<n: long, s: string>")
    valid_docs = [make_random_object(rng, 2) for _ in range(300)]
    malformed_docs = [
        '{"n":1,"n":2',
        '{"n":1,"n":2} x',
        '{"n":01,"n":2}',
        r'{"\q":1,"\q":2}',
        '}{"n":1,"n":2}',
        None,
    ]
    df = create_local_dataframe(
        spark, zip(valid_docs + malformed_docs), "text string"
    ).select(parse_document(F.col("text")).alias("v"))
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": lenient}):
        actual = df.select(
            as_type(F.col("v"), schema), F.sort_array(member_names(members(F.col("v"))))
        ).collect()
    expected = []
    for outer in map(json.loads, valid_docs):
        inner = (
            None
            if outer.get("o") is None
            else (outer["o"].get("n"), outer["o"].get("s"))
        )
        expected.append(((outer.get("n"), outer.get("s"), inner), sorted(outer)))
    assert actual == expected + [(None, None)] * len(malformed_docs)


def test_describe_export_infers_schema(spark, tmp_path):
    lines = [
        '{"n":1, "x":1, "q":"1", "flag":true, "mixed":[{"a":1}], "deep":[[{"a":{"b":[2, null]}}]], "none":null}',
        '{"n": "", "x": 1e2, "q": 1, "big": 9223372036854775808, "mixed": {"a": 1}, "deep": [], "blank": ""}',
        '{"n": 0.5',
        "[1]",
    ]
    (tmp_path / "export.json").write_text("\n".join(lines))
    expected = [
        ("n", "integer", 2),
        ("x", "double", 2),
        ("q", "string", 2),
        ("flag", "boolean", 1),
    ]
    expected += [("big", "double", 1)]
    expected += [
        ("mixed", "string", 2),
        ("none", "string", 0),
        ("blank", "string", 1),
        ("deep", "list", 2),
    ]
    expected += [
        ("deep[]", "list", 1),
        ("deep[][]", "object", 1),
        ("deep[][].a", "object", 1),
    ]
    expected += [("deep[][].a.b", "list", 1), ("deep[][].a.b[]", "integer", 1)]
    assert_same_rows(describe_export(spark, str(tmp_path), "export"), expected)
    export_df = spark.sql("SELECT n, x, q, mixed, get(deep, 0)[0].a.b FROM export")
    assert_same_rows(
        export_df,
        [(1, 1.0, "1", '[{"a":1}]', [2, None]), (None, 100.0, "1", '{"a":1}', None)],
    )


def test_describe_export_is_empty_without_json_objects(spark, tmp_path):
    (tmp_path / "export.json").write_text("junk\n")
    assert describe_export(spark, str(tmp_path), "export").isEmpty()
