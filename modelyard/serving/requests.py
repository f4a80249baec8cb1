"""JSON scoring requests: a non-empty array of records, either at the top level or under ``args.input_json``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.features.signature import Signature
from modelyard.functions.binding import bind
from modelyard.functions.json_values import (
    as_number,
    as_text,
    elements,
    is_absent,
    member_names,
    members,
    parse_document,
)
from modelyard.functions.numbers import finite_or_null_sql, is_finite_sql
from modelyard.functions.sql_text import quoted, text_sql
from modelyard.operators.validation import Rules


def encode_requests(df: DataFrame, signature: Signature) -> DataFrame:
    """Serialise each row's inputs as a single-record ``request_body`` and add its ``field_count``.

    JSON cannot represent NaN or infinity, so these values are omitted along with nulls.
    """
    signature.check(df)
    input_exprs = {name: quoted(name) for name in signature.inputs}
    input_exprs |= {
        name: finite_or_null_sql(quoted(name)) for name in signature.numbers
    }
    fields_sql = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in input_exprs.items()
    )
    body = F.expr(f"struct(struct(array(struct({fields_sql})) AS input_json) AS args)")
    return df.withColumns(
        {
            "field_count": F.expr(
                " + ".join(f"int({expr} IS NOT NULL)" for expr in input_exprs.values())
            ),
            "request_body": F.to_json(body, {"ignoreNullFields": "true"}),
        }
    )


def request_records(body: Column) -> Column:
    """Parse a request into records, each a map from field name to JSON value. Return null if it is malformed."""

    def extract_records(document: Column) -> Column:
        input_json = F.try_variant_get(document, "$.args.input_json", "variant")
        return F.transform(
            F.coalesce(elements(document), elements(input_json)), members
        )

    def validate_records(records: Column) -> Column:
        return F.when(
            (F.size(records) > 0)
            & F.forall(records, lambda record: record.isNotNull()),
            records,
        )

    return bind(bind(parse_document(body), extract_records), validate_records)


def decode_requests(
    calls: DataFrame, signature: Signature, rules: Rules | None = None
) -> DataFrame:
    """Replace ``request_body`` with ``records``, an array of (``inputs``, ``is_ok``) structs; null if malformed.

    A record is valid if each numeric input is a finite JSON number, all other inputs are JSON strings, and
    all ``rules`` pass. Fields that are not in the signature are ignored.
    """
    numeric_fields = signature.numbers
    string_fields = signature.texts

    def extract_values(record: Column) -> Column:
        return F.struct(
            F.transform(
                _names(numeric_fields), lambda name: as_number(record[name])
            ).alias("numbers"),
            F.transform(
                _names(string_fields), lambda name: as_text(record[name])
            ).alias("texts"),
        )

    input_exprs = {
        name: f"found.numbers[{index}]" for index, name in enumerate(numeric_fields)
    }
    input_exprs |= {
        name: f"found.texts[{index}]" for index, name in enumerate(string_fields)
    }
    checks = [
        f"forall(found.numbers, number -> {is_finite_sql('number')})",
        "forall(found.texts, text -> text IS NOT NULL)",
        *(rule.test_sql(input_exprs[name]) for name, rule in (rules or {}).items()),
    ]
    fields_sql = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in input_exprs.items()
    )
    record_sql = f"struct(struct({fields_sql}) AS inputs, coalesce({' AND '.join(checks)}, false) AS is_ok)"
    return (
        calls.withColumn(
            "records",
            F.transform(request_records(F.col("request_body")), extract_values),
        )
        .withColumn("records", F.expr(f"transform(records, found -> {record_sql})"))
        .drop("request_body")
    )


def count_signature_violations(
    calls: DataFrame, signatures: Mapping[str, Signature]
) -> DataFrame:
    """Count signature violations in well-formed requests by ``model_name``, ``field_name`` and ``problem``.

    An input is 'missing' if absent or null, and 'wrong_type' if it is not the JSON type that the model
    expects. A field that is not in the signature is 'unknown'.
    """

    def get_expected_fields(kind: str) -> Column:
        cases = [
            F.when(F.col("model_name") == name, _names(getattr(signature, kind)))
            for name, signature in signatures.items()
        ]
        return F.coalesce(*cases)

    def build_violation(name: Column, problem: Column) -> Column:
        return F.struct(name.alias("field_name"), problem.alias("problem"))

    def validate_fields(names: Column, parser: Callable[[Column], Column]) -> Column:
        def classify_violation(value: Column) -> Column:
            return F.when(is_absent(value), "missing").when(
                parser(value).isNull(), "wrong_type"
            )

        return F.transform(
            names, lambda name: build_violation(name, classify_violation(record[name]))
        )

    record = F.col("record")
    numeric_fields = get_expected_fields("numbers")
    string_fields = get_expected_fields("texts")
    unknown_fields = F.array_except(
        member_names(record), F.concat(numeric_fields, string_fields)
    )
    field_results = F.concat(
        validate_fields(numeric_fields, as_number),
        validate_fields(string_fields, as_text),
        F.transform(
            unknown_fields, lambda name: build_violation(name, F.lit("unknown"))
        ),
    )
    return (
        calls.filter(F.col("model_name").isin(*signatures))
        .select(
            "model_name",
            F.explode(request_records(F.col("request_body"))).alias("record"),
        )
        .select(
            "model_name",
            F.inline(
                F.filter(field_results, lambda result: result["problem"].isNotNull())
            ),
        )
        .groupBy("model_name", "field_name", "problem")
        .agg(F.count("*").alias("record_count"))
    )


def _names(names: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(text_sql, names))}) AS array<string>)")
