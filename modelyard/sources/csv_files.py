"""Read and write CSV files that share a schema. For files with differing headers, see ``uploads``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from modelyard import storage
from modelyard.functions.dates import parse_short_date
from modelyard.functions.sql_text import column

# Standard CSV: quotes inside a field are doubled, and whitespace is preserved.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Escape sequences used on export for characters that would split a line or be dropped by a reader.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0", "\ufeff": r"\m"}
# Sentinel for a quoted empty field on read; Spark would otherwise convert it to null.
_EMPTY_STRING_MARKER = r"\e"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    short_dates: Sequence[str] = (),
    missing: str = "",
    line_breaks: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV with a header, with or without a byte-order mark.

    If ``schema`` is omitted, it is inferred at the cost of an extra scan. The string columns in
    ``short_dates`` are parsed as month/day/two-digit year. Empty fields and ``missing`` become null.
    ``line_breaks`` allows multiline quoted fields; each file is then read by a single task.
    """
    reader = spark.read.options(
        header=True, nullValue=missing, multiLine=line_breaks, **_DIALECT_OPTIONS
    )
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    return df.withColumns(
        {name: parse_short_date(column(name)) for name in short_dates}
    )


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as positional string columns ``_c0``, ``_c1`` and so on. Any header is treated as a data row."""
    return spark.read.options(**_DIALECT_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write UTF-8 CSV with a header and no row index. Fails if the output exists, unless ``overwrite`` is set."""
    # With a single column, an unquoted null or blank value would produce a blank line, which readers skip.
    writer = df.write.options(
        header=True,
        quoteAll=len(df.columns) == 1,
        **_DIALECT_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    )
    storage.write_atomically(df.sparkSession, path, writer.csv, overwrite)


def export_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a keyed table as CSV that round-trips losslessly through :func:`import_csv`.

    Nulls are written as empty fields and empty strings as ``""``. Backslashes and line breaks in strings are
    backslash-escaped, so every row is one line and large files can still be read in parallel.
    """
    write_csv(_map_string_columns(df, _escape), path, overwrite)


def import_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`export_csv`. Fails if a header or value does not match ``schema``."""
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        emptyValue=_EMPTY_STRING_MARKER,
        **_DIALECT_OPTIONS,
    )
    return _map_string_columns(reader.csv(path, schema=schema), _unescape)


def refine_csv(
    spark: SparkSession,
    source: str,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    target: str | None = None,
    overwrite: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Apply the cleaning ``steps`` to a CSV table, and write the result to ``target`` if given."""
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"{source} does not exist")
    cleaned = reduce(
        DataFrame.transform,
        steps,
        read_csv(spark, source, missing="NA", line_breaks=line_breaks),
    )
    if target is not None:
        write_csv(cleaned, target, overwrite)
    return cleaned


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(column(name)) for name in string_columns})


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    return _replace_all(text, {"\\": "\\\\", **_ESCAPES})


def _unescape(text: Column) -> Column:
    replacements = {
        _EMPTY_STRING_MARKER: "",
        **{escape: character for character, escape in _ESCAPES.items()},
    }
    segments = F.transform(
        F.split(text, r"\\\\"), lambda segment: _replace_all(segment, replacements)
    )
    return F.when(text.contains("\\"), F.array_join(segments, "\\")).otherwise(text)
