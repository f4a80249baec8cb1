"""Tests for file, database and shared storage I/O. The malformed records are synthetic."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from datetime import date
from math import inf, nan
from types import SimpleNamespace

import pytest

from modelyard import storage
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.cleaning import normalize_names, stringify_all
from modelyard.plans.bank_projects import count_export_by_region
from modelyard.plans.sightings import total_sightings_by_year
from modelyard.sources.csv_files import (
    export_csv,
    import_csv,
    read_csv,
    read_csv_untyped,
    refine_csv,
    write_csv,
)
from modelyard.sources.json_lines import read_json_lines
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows


@pytest.fixture
def marked_csv(tmp_path):
    path = tmp_path / "days.csv"
    path.write_text(
        'the day,count,share\r\n1/31/69,3,0.5\r\n"2/1/69",4,1\r\n1/1/01,5,1e-1\r\n',
        encoding="utf-8-sig",
    )
    return str(path)


def test_read_csv_parses_types_and_dates_with_bom(spark, marked_csv):
    df = read_csv(spark, marked_csv, short_dates=["the day"])
    assert df.dtypes == [("the day", "date"), ("count", "int"), ("share", "double")]
    assert df.first() == (date(1969, 1, 31), 3, 0.5)


def test_read_csv_untyped_keeps_header_as_row(spark, marked_csv):
    assert read_csv_untyped(spark, marked_csv).first().asDict() == {
        "_c0": "the day",
        "_c1": "count",
        "_c2": "share",
    }


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n",
        "\\",
        "\\\\n",
        "\\e",
        "\0",
        "\ufeffmark",
        '""',
        "#note",
        " padded ",
    ]
    numbers = [None, nan, inf, -inf, 0.1 + 0.2, 5e-324]
    rows = [
        (text, row_id, numbers[row_id % len(numbers)])
        for row_id, text in enumerate(texts)
    ]
    df = create_local_dataframe(spark, rows, "note string, id int, x double")
    export_csv(df, f"{tmp_path}/out")
    imported_rows = sorted(
        import_csv(spark, f"{tmp_path}/out", df.schema).collect(),
        key=lambda row: row.id,
    )
    assert repr(list(map(tuple, imported_rows))) == repr(rows)


def test_overwrite_is_opt_in_and_backs_up_existing_output(spark, tmp_path):
    output_path = f"{tmp_path}/out"
    write_csv(spark.range(1), output_path)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), output_path)
    write_csv(
        read_csv(spark, output_path).selectExpr("id + 10 AS id"),
        output_path,
        overwrite=True,
    )

    (backup_path,) = tmp_path.glob("out.replaced-*")
    assert (
        read_csv(spark, output_path).collect(),
        read_csv(spark, str(backup_path)).collect(),
    ) == ([(10,)], [(0,)])


def test_failed_write_preserves_existing_output(spark, tmp_path):
    def failing_writer(staging_path):
        raise RuntimeError("disk full")

    write_csv(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(RuntimeError):
        storage.write_atomically(
            spark, f"{tmp_path}/out", failing_writer, overwrite=True
        )
    assert read_csv(spark, f"{tmp_path}/out").collect() == [(0,)]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_refine_csv_applies_transforms_in_order(spark, marked_csv, tmp_path):
    refined_df = refine_csv(
        spark, marked_csv, [stringify_all, normalize_names], f"{tmp_path}/out"
    )
    assert refined_df.dtypes == [
        ("the_day", "string"),
        ("count", "string"),
        ("share", "string"),
    ]
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", refined_df.schema), refined_df)
    with pytest.raises(FileNotFoundError):
        refine_csv(spark, f"{tmp_path}/absent.csv", [])


def test_sightings_are_aggregated_by_year_despite_malformed_rows(spark, tmp_path):
    lines = [
        "Reports,Count",
        "1/1/01,5",
        "1/31/69,3",
        "2/1/69, -4",
        "2/30/69,9",
        "3/3/70,many",
        "Reports,Count",
    ]
    (tmp_path / "sightings.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    assert total_sightings_by_year(spark, str(tmp_path)).collect() == [
        (1969, 2, -1),
        (1970, 1, None),
        (2001, 1, 5),
    ]
    assert total_sightings_by_year(spark, str(tmp_path), after=1970).collect() == [
        (2001, 1, 5)
    ]


def test_gzipped_json_export_is_registered_as_view_with_nested_fields(spark, tmp_path):
    projects = [
        {"regionname": region, "sector": [{"Name": "Water"}]}
        for region in ("West", "East", "East", None)
    ]
    lines = [*map(json.dumps, projects), '{"regionname": "cut']
    (tmp_path / "projects.json.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )

    assert count_export_by_region(spark, str(tmp_path)).collect() == [
        ("East", 2, 1),
        ("West", 1, 2),
        (None, 1, 3),
    ]
    assert spark.sql("SELECT DISTINCT sector.Name FROM bank_projects").collect() == [
        (["Water"],)
    ]
    assert (
        read_json_lines(spark, str(tmp_path)).select("sector.Name").collect()
        == [(["Water"],)] * 4
    )
