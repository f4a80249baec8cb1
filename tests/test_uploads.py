"""Tests for CSV uploads with per-file headers. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from modelyard.cli import main
from modelyard.plans.uploads.cleaning import (
    csv_header_normalization,
    refine_uploads,
    tumor_csv_ingest,
)
from modelyard.session import temporary_settings
from modelyard.sources.uploads import read_uploads
from tests.support import assert_same_rows, write_tables

COLUMNS_WITH_SPACES = "concave points_mean,concave points_se,concave points_worst"


def read_part_files(directory):
    return sorted(path.read_text() for path in directory.rglob("part-*"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 2000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_uploads(spark, str(tmp_path)).lines
    actual_df = lines_df.selectExpr(
        "substring_index(file_id, '/', -1)", "line_no", "line_text"
    )
    expected = [
        ("long.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(
        actual_df, [*expected, ("short.csv.gz", 1, "a"), ("short.csv.gz", 2, "b")]
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,the size\n1,0.5\n")
    (tmp_path / "two.csv").write_text(
        '"the_size",extra,id,id\r\nNA,x,2,9\r\n', encoding="utf-8-sig"
    )
    df = (
        read_uploads(spark, str(tmp_path))
        .normalized()
        .table({"id": "int", "the_size": "double", "no": "string"})
    )
    assert_same_rows(df.drop("file_id"), [(2, 1, 0.5, None), (2, 2, None, None)])


def test_write_repeats_header_in_each_part_file(spark, tmp_path):
    (tmp_path / "in.csv").write_text('"a,b",c d\n1,x\n2,"y,z"\nshort\n3,w\n')
    read_uploads(spark, f"{tmp_path}/in.csv").normalized().write(
        f"{tmp_path}/out", lines_per_part=3
    )
    assert read_part_files(tmp_path / "out") == [
        '"a,b",c_d\n1,x\n2,"y,z"\n',
        '"a,b",c_d\n3,w\n',
    ]


def test_ingest_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate(
            ["id,x", "1,a", "", "2", "3,a,b", '4,"a'], start=1
        )
    ]
    data_dir = write_tables(tmp_path, tumor_csv_lines=[*lines, (2, 2, "5,a")])
    assert tumor_csv_ingest(spark, data_dir, f"{tmp_path}/out").select(
        "id"
    ).collect() == [(1,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lines").drop("line_text")
    file1_rejects = [
        (1, 3, "blank"),
        (1, 4, "too_few_fields"),
        (1, 5, "too_many_fields"),
        (1, 6, "broken_quoting"),
    ]
    assert_same_rows(rejected_df, [*file1_rejects, (2, 2, "no_header")])


def test_header_normalization_skips_files_with_column_name_collisions(spark, tmp_path):
    lines = [(1, 1, "a b,c"), (1, 2, " 1 ,NA"), (2, 1, "a b,A.B"), (2, 2, "1,2")]
    csv_header_normalization(
        spark, write_tables(tmp_path, tumor_csv_lines=lines), ".", f"{tmp_path}/out"
    )
    assert read_part_files(tmp_path / "out") == ["a.b,c\n 1 ,NA\n"]


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "fits.csv").write_text(
        f"id,{COLUMNS_WITH_SPACES},note\n007,1.50,NA,3,hello\n"
    )
    (upload_dir / "lacks.csv").write_text(
        "id,concave points_mean,concave points_se\n1,2,3\n"
    )
    (upload_dir / "twice.csv").write_text(
        f"{COLUMNS_WITH_SPACES},concave_points_se\n1,2,3,4\n"
    )
    (upload_dir / "broken.csv").write_text('"id\n1\n')
    return str(upload_dir)


def test_refine_reports_rejected_files_and_writes_nothing_by_default(
    spark, uploads, tmp_path, caplog
):
    result = refine_uploads(spark, uploads)
    assert result.table.select(
        "id", "concave_points_mean", "concave_points_se"
    ).collect() == [("007", "1.50", None)]
    assert {
        row.file_id.rpartition("/")[2]: row.reason for row in result.refused.collect()
    } == {
        "lacks.csv": "lacks concave points_worst",
        "twice.csv": "holds a name twice",
        "broken.csv": "has no header",
    }
    assert "holds a name twice" in caplog.text
    assert [path.name for path in tmp_path.iterdir()] == ["uploads"]


def test_ingest_command_loads_csv_directory(spark, uploads, tmp_path):
    assert main(["ingest", "--input", uploads, "--output", f"{tmp_path}/out"]) == 0
    loaded_df = spark.read.parquet(f"{tmp_path}/out/tumors").select(
        "id", "concave_points_se"
    )
    assert_same_rows(loaded_df, [(7, None), (1, 3.0), (None, 2.0)])
    assert spark.read.parquet(f"{tmp_path}/out/rejected_lines").count() == 2


def test_refine_command_validates_input_and_output_paths(
    spark, uploads, tmp_path, capsys
):
    command = ["refine", "--input", uploads, "--output", f"{tmp_path}/out"]
    assert [main(command), main(command), main([*command, "--overwrite"])] == [0, 1, 0]
    assert read_part_files(tmp_path / "out") == [
        f"id,{COLUMNS_WITH_SPACES.replace(' ', '_')},note\n007,1.50,NA,3,hello\n"
    ]
    assert main(["refine", "--input", f"{tmp_path}/absent"]) == 1
    errors = capsys.readouterr().err
    assert "already exists" in errors and "does not exist" in errors
    with pytest.raises(SystemExit):
        main(["refine"])


def test_refine_writes_report_of_all_rejected_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "abc":
        (tmp_path / "in" / f"{name}.csv").write_text(
            f"{COLUMNS_WITH_SPACES},x,x\n1,2,3,4,5\n"
        )
    refine_uploads(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    rejected_df = spark.read.parquet(f"{tmp_path}/out-refused").selectExpr(
        "right(file_id, 5)", "reason"
    )
    assert_same_rows(
        rejected_df, [(f"{name}.csv", "holds a name twice") for name in "abc"]
    )
