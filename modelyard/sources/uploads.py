"""Process any number of uploaded CSV files, each with its own header, in a single query plan.

Spark's CSV reader applies one header to all files, and a job per file does not scale. Instead, the files are
loaded as a table of lines. Headers (one row per file) are joined to the records to resolve fields by name.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import storage
from modelyard.functions.csv_text import (
    strip_bom_and_cr,
    join_fields,
    null_if_missing_sql,
    split_fields,
)
from modelyard.functions.numbers import parse_decimal_sql, parse_integer_sql
from modelyard.functions.sql_text import column, quoted, text_sql
from modelyard.operators.bounded import pin
from modelyard.operators.joins import lookup_join
from modelyard.session import freeze_partitioning
from modelyard.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("file_id", "line_no", "line_text")
_LINES_PER_PART = 500_000
_MAX_LOGGED_REASONS = 20


@dataclass(frozen=True)
class UploadResult:
    """A job's output for the accepted files, plus the ``file_id`` and ``reason`` of each rejected file."""

    table: DataFrame
    refused: DataFrame

    def reported(self, output_path: str | None) -> UploadResult:
        """Write the list of rejected files to ``<output_path>-refused`` and log the most common reasons.

        Without an output path, the list is written under the checkpoint directory.
        """
        spark = self.refused.sparkSession
        path = f"{(output_path or storage.unique_run_dir(spark, 'uploads')).rstrip('/')}-refused"
        storage.write_atomically(
            spark, path, self.refused.hint("rebalance").write.parquet, overwrite=True
        )
        rejected = spark.read.schema(self.refused.schema).parquet(path)
        for reason, file_count in (
            rejected.groupBy("reason")
            .count()
            .orderBy(F.desc("count"), "reason")
            .take(_MAX_LOGGED_REASONS)
        ):
            log.warning(
                "refused %d file(s), all listed in %s: %s", file_count, path, reason
            )
        return replace(self, refused=rejected)


@dataclass(frozen=True)
class Uploads:
    """CSV files represented as ``lines`` (file_id, line_no, line_text, fields) and ``headers`` (file_id, names).

    Line 1 of a file is its header; ``names`` is null if it is malformed. A record is any later well-formed line
    with the same field count. Renaming columns or rejecting files affects only the headers.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Uploads:
        """Create an instance from a DataFrame with ``file_id``, ``line_no`` and ``line_text`` columns."""
        stripped = lines.select(
            "file_id",
            "line_no",
            strip_bom_and_cr(F.col("line_text")).alias("line_text"),
        )
        parsed = stripped.withColumn("fields", split_fields(F.col("line_text")))
        return cls(
            parsed,
            parsed.filter("line_no = 1").selectExpr("file_id", "fields AS names"),
        )

    def normalized(self, separator: str = "_") -> Uploads:
        """Return a copy with spaces in column names replaced by ``separator``."""
        return self._with_names(f"replace(name, ' ', {text_sql(separator)})")

    def renamed(self, renames: Mapping[str, str]) -> Uploads:
        """Return a copy with the given columns renamed wherever they occur."""
        cases = " ".join(
            f"WHEN {text_sql(old)} THEN {text_sql(new)}" for old, new in renames.items()
        )
        return self._with_names(f"CASE name {cases} ELSE name END") if renames else self

    def refuse(self, reason: Column) -> tuple[Uploads, DataFrame]:
        """Split the files into accepted uploads and a rejection report.

        A file is rejected if it has no valid header or if ``reason``, an expression over ``names``, is non-null.
        """
        validated = self.headers.withColumn(
            "reason", F.when(F.isnull("names"), "has no header").otherwise(reason)
        )
        accepted = replace(
            self, headers=validated.filter("reason IS NULL").drop("reason")
        )
        return accepted, validated.filter("reason IS NOT NULL").drop("names")

    def records(self, *header_exprs: str) -> DataFrame:
        """Return the valid records, adding ``header_exprs`` (aliased SQL expressions over each file's ``names``)."""
        header_info = self.headers.selectExpr(
            "file_id", "array_size(names) AS width", *header_exprs
        )
        joined = lookup_join(
            self.lines.filter("line_no > 1"), header_info, "file_id", "inner"
        )
        return joined.filter("array_size(fields) = width").drop("width")

    def rejected_lines(self) -> DataFrame:
        """Return the lines that are neither a valid header nor a valid record, with the rejection ``reason``."""
        column_counts = self.headers.selectExpr("file_id", "array_size(names) AS width")
        reason_sql = """CASE WHEN line_text = '' THEN 'blank' WHEN fields IS NULL THEN 'broken_quoting'
            WHEN width IS NULL THEN 'no_header' WHEN size(fields) < width THEN 'too_few_fields'
            WHEN size(fields) > width THEN 'too_many_fields' END AS reason"""
        validated = lookup_join(self.lines, column_counts, "file_id").selectExpr(
            "file_id", "line_no", "line_text", reason_sql
        )
        return validated.filter("reason IS NOT NULL")

    def table(self, columns: Mapping[str, str], also: Sequence[str] = ()) -> DataFrame:
        """Return one row per record with ``file_id``, ``line_no`` and ``columns`` cast to their declared types.

        ``also`` lists columns to pass through from ``lines``. Names must match exactly, and duplicates resolve to
        the first occurrence. Missing columns, empty fields, ``NA`` and values that cannot be cast become null.
        """
        indices_sql = f"transform({_string_array_sql(columns)}, name -> int(array_position(names, name)) - 1) AS places"
        untyped = self.records(indices_sql).selectExpr(
            "file_id",
            "line_no",
            *also,
            *(
                f"get(fields, places[{index}]) AS {quoted(name)}"
                for index, name in enumerate(columns)
            ),
        )
        casts_sql = ", ".join(
            f"{cast_field_sql(quoted(name), data_type)} AS {quoted(name)}"
            for name, data_type in columns.items()
        )
        # The generator blocks predicate pushdown, which would otherwise make filters parse each field again.
        return untyped.selectExpr(
            "file_id", "line_no", *also, f"inline(array(struct({casts_sql})))"
        )

    def columns(self) -> DataFrame:
        """Return one row per header field: ``file_id``, 1-based ``column_no`` and ``column_name``."""
        exploded = self.headers.selectExpr("file_id", "posexplode(names)")
        return exploded.selectExpr(
            "file_id", "pos + 1 AS column_no", "col AS column_name"
        )

    def column_types(self) -> DataFrame:
        """Return :meth:`columns` with each column's narrowest compatible type and its non-null and null counts."""
        type_rank_sql = f"""CASE WHEN value IS NULL THEN NULL WHEN {parse_integer_sql("value")} IS NOT NULL THEN 0
            WHEN {parse_decimal_sql("value")} IS NOT NULL THEN 1 ELSE 2 END"""
        column_stats = (
            self.records()
            .selectExpr("file_id", "posexplode_outer(fields)")
            .selectExpr(
                "file_id",
                "pos + 1 AS column_no",
                f"{null_if_missing_sql('col')} AS value",
            )
            .groupBy("file_id", "column_no")
            .agg(
                F.expr(f"max({type_rank_sql}) AS kind"),
                F.count("value").alias("filled"),
                F.count("*").alias("size"),
            )
        )
        return (
            self.columns()
            .join(column_stats, ["file_id", "column_no"], "left")
            .selectExpr(
                "file_id",
                "column_no",
                "column_name",
                "array('integer', 'double', 'string')[coalesce(kind, 2)] AS inferred_type",
                "coalesce(filled, 0) AS value_count",
                "coalesce(size - filled, 0) AS missing_count",
            )
        )

    def write(
        self,
        path: str,
        overwrite: bool = False,
        lines_per_part: int = _LINES_PER_PART,
        extended: DataFrame | None = None,
    ) -> None:
        """Write each file's header and records as CSV under ``path/file_id=<id>/part=<n>``.

        Large files are written in parallel as numbered parts that each start with the header. If given, ``extended``
        replaces the records; its columns other than ``file_id``, ``line_no`` and ``line_text`` are appended to
        every file.
        """
        records = (
            self.records().select(*_LINE_COLUMNS) if extended is None else extended
        )
        extra_columns = [name for name in records.columns if name not in _LINE_COLUMNS]
        names = F.concat("names", F.expr(_string_array_sql(extra_columns)))
        line = F.col("line_text")
        if extra_columns:
            line = F.concat_ws(
                ",",
                line,
                join_fields(
                    F.array(*(column(name).cast("string") for name in extra_columns))
                ),
            )
        part_sql = f"(line_no - 1) DIV {lines_per_part:d} AS part"
        parts = (
            self.lines.filter("line_no >= 1").selectExpr("file_id", part_sql).distinct()
        )
        header_lines = parts.join(
            self.headers.filter("names IS NOT NULL"), "file_id"
        ).select(
            "file_id",
            "part",
            F.lit(1).alias("line_no"),
            join_fields(names).alias("line_text"),
        )
        sorted_lines = (
            header_lines.unionByName(
                records.select(
                    "file_id", F.expr(part_sql), "line_no", line.alias("line_text")
                )
            )
            .repartition("file_id", "part")
            .sortWithinPartitions("file_id", "part", "line_no")
        )
        writer = sorted_lines.drop("line_no").write.partitionBy("file_id", "part")
        storage.write_atomically(self.lines.sparkSession, path, writer.text, overwrite)

    def _with_names(self, name_sql: str) -> Uploads:
        names = F.expr(f"transform(names, name -> {name_sql})")
        return replace(self, headers=self.headers.withColumn("names", names))


def missing_columns(required: Sequence[str]) -> Column:
    """Return a sorted array of the required columns missing from a header's ``names``."""
    return F.expr(f"sort_array(array_except({_string_array_sql(required)}, names))")


def lacks(required: Sequence[str]) -> Column:
    """Return a rejection reason for files missing any required column, or null otherwise."""
    missing = missing_columns(required)
    return F.when(
        F.size(missing) > 0, F.concat(F.lit("lacks "), F.array_join(missing, ", "))
    )


def duplicate_column_check(ignore_case: bool = False) -> Column:
    """Return a rejection reason for files with duplicate column names, or null otherwise."""
    names_sql = "transform(names, name -> lower(name))" if ignore_case else "names"
    return F.expr(
        f"if(size(array_distinct({names_sql})) < size(names), 'holds a name twice', NULL)"
    )


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a CSV field to ``data_type``. Empty, ``NA`` and unparseable values become null."""
    if data_type == "string":
        return null_if_missing_sql(field)
    if data_type == "double":
        return parse_decimal_sql(field)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer_sql(field, data_type)
    return f"try_cast({null_if_missing_sql(field)} AS {data_type})"


def read_uploads(spark: SparkSession, path: str) -> Uploads:
    """Read uploads from a CSV file, a directory of CSV files, or a ``.parquet`` table with one row per line."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    if path.rstrip("/").endswith(".parquet"):
        return Uploads.from_lines(
            spark.read.schema(SCHEMAS["tumor_csv_lines"]).parquet(path)
        )
    lines, first_lines = _read_numbered_lines(spark, path)
    return replace(
        Uploads.from_lines(lines), headers=Uploads.from_lines(first_lines).headers
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines of the text files under ``path`` and, separately, each file's first line.

    ``file_id`` is the file's path. Large files are read in splits without copying the data. One pass computes the
    line count of each split and the first line of each file. Each task then numbers its lines using the cumulative
    count of the preceding splits.
    """
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = freeze_partitioning(
        raw_lines.selectExpr(
            "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    first_line = F.expr(
        "min_by(if(split.start = 0, line_text, NULL), serial) AS line_text"
    )
    splits = pin(
        lines.groupBy("split").agg(
            F.count("*").alias("size"), F.max("serial").alias("last"), first_line
        )
    )
    offsets = splits.selectExpr(
        "split",
        "sum(size) OVER (PARTITION BY split.file ORDER BY split.start) - last AS shift",
    )
    lines_with_offsets = lookup_join(lines, offsets, "split", "inner")
    return (
        lines_with_offsets.selectExpr(
            "split.file AS file_id", "serial + shift AS line_no", "line_text"
        ),
        splits.filter("split.start = 0").selectExpr(
            "split.file AS file_id", "1L AS line_no", "line_text"
        ),
    )


def _string_array_sql(names: Sequence[str] | Mapping[str, str]) -> str:
    return f"array({', '.join(map(text_sql, names))})"
