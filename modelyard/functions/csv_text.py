"""Convert between CSV lines and field arrays when the column count is unknown at planning time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_BYTE_ORDER_MARK = "\ufeff"


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    bom_length = line.startswith(_BYTE_ORDER_MARK).cast("int")
    strip_length = bom_length + line.endswith("\r").cast("int")
    return F.when(strip_length == 0, line).otherwise(
        F.substring(line, bom_length + 1, F.length(line) - strip_length)
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null for an empty line or malformed quoting."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_WELL_FORMED), F.transform(raw_fields, _unquote))
    )


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line, quoting only where needed. Inverse of :func:`split_fields`."""
    return F.array_join(F.transform(fields, _quote), ",", "")


def null_if_missing_sql(field: str) -> str:
    """Return SQL that replaces an empty or ``NA`` field with null."""
    return f"if({field} IN ('', 'NA'), NULL, {field})"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _quote(field: Column) -> Column:
    quoted_field = F.concat(
        F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(field.rlike('[",\r]'), quoted_field).otherwise(field)
