"""Small edge-case tables. All content, including the malformed CSV and JSON, is synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from modelyard.sources.tables import (
    BRAKE_FLAGS,
    TUMOR_FEATURES,
    PATIENT_INPUTS,
    table_path,
)
from tests.support import require_data_dir, write_tables

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    'say "hi", twice',
    "line\nbreak",
    "back\\slash\\n",
    "${x}'`",
    "\uffee",
    "\U0001f600",
]
LARGEST_INT, LARGEST_BIGINT = 2**31 - 1, 2**63 - 1


def model_weights() -> list[dict]:
    return pq.read_table(
        table_path(require_data_dir("sf0.001"), "model_weights")
    ).to_pylist()


def make_brake_inputs(rng: random.Random) -> dict:
    return {
        "brake_time_sec": round(rng.uniform(0.5, 9), 2),
        "brake_distance_ft": round(rng.uniform(15, 95), 2),
        "road_type": rng.choice(["residential", "main road", "highway"]),
        "braking_score": rng.randint(50, 210),
        **{flag: rng.randint(0, 1) for flag in BRAKE_FLAGS},
        "travel_speed": rng.randint(20, 80),
    }


def _make_dirty_brake_inputs(rng: random.Random) -> list[dict]:
    overrides = [
        *(
            {"brake_time_sec": value}
            for value in (None, nan, inf, -inf, 0.0, 120.0, 120.001, -0.01)
        ),
        *({"brake_distance_ft": value} for value in (None, nan, inf)),
        *({"braking_score": value} for value in (None, -1, 400, 401)),
        *({"abs_event": value} for value in (None, 2, -1)),
        *(
            {"road_type": value}
            for value in [*EDGE_CASE_TEXTS, "Highway", "main road "]
        ),
        {"travel_speed": 1230},
        dict.fromkeys(make_brake_inputs(rng)),
    ]
    return [make_brake_inputs(rng) | override for override in [*overrides, *[{}] * 60]]


def _make_brake_history(rng: random.Random) -> list[dict]:
    labels = (
        ["quality"] * 9
        + ["aggressive"] * 5
        + ["distracted"] * 4
        + [None, "Quality", "\uffee", "\U0001f600"]
    )
    vins = ["HOT"] * 5 + ["A", "a", "A ", "", None]
    ids = [-LARGEST_BIGINT - 1, LARGEST_BIGINT, *range(-3, 200)]
    return [
        {
            "event_id": event_id,
            "vin": rng.choice(vins),
            "driver_type": rng.choice(labels),
            **inputs,
        }
        for event_id, inputs in zip(ids, _make_dirty_brake_inputs(rng), strict=False)
    ]


def _make_brake_incoming(rng: random.Random) -> list[dict]:
    times = [None, *(datetime(2024, 3, 1) + timedelta(days=day) for day in range(3))]
    vins = ["HOT"] * 5 + ["A", "a", "NEW", "", None]
    events = [
        {
            "event_id": 2**53 + i,
            "event_time": rng.choice(times),
            "vin": rng.choice(vins),
            **inputs,
        }
        for i, inputs in enumerate(_make_dirty_brake_inputs(rng))
    ]
    return events + events[::7] + [events[-1]] * 40


def _make_tumors(rng: random.Random) -> list[dict]:
    samples = pq.read_table(
        table_path(require_data_dir("sf0.001"), "tumors")
    ).to_pylist()[:70]
    overrides = [
        *({rng.choice(TUMOR_FEATURES): value} for value in (None, nan, inf, -inf, 0.0)),
        *({"diagnosis": value} for value in EDGE_CASE_TEXTS),
        {"area_mean": inf, "area_worst": nan},
        dict.fromkeys(TUMOR_FEATURES),
    ]
    duplicates = [samples[0] | {"diagnosis": rng.choice("BM")} for _ in range(40)]
    rows = (
        samples
        + duplicates
        + [samples[i] | override for i, override in enumerate(overrides)]
    )
    return [
        row | {"id": row_id, "symmetry_se": 0.1}
        for row_id, row in enumerate(rows, start=-2)
    ]


def _make_upload_lines(rng: random.Random, tumors: list[dict]) -> list[tuple]:
    header = [
        "id",
        "diagnosis",
        *(name.replace("concave_points", "concave points") for name in TUMOR_FEATURES),
    ]
    normalized_header = ["id", "diagnosis", *TUMOR_FEATURES]

    def make_line(columns: list[str], **overrides: str) -> str:
        sample = rng.choice(tumors[:70])
        return ",".join(
            overrides.get(name, str(sample.get(name.replace(" ", "_"), "x")))
            for name in columns
        )

    def make_file(columns: list[str], *extra_lines: str) -> list[str]:
        return [
            ",".join(columns),
            *(make_line(columns) for _ in range(8)),
            *extra_lines,
        ]

    ids = [
        " 7 ",
        "+007",
        "-1",
        "7.0",
        "1e1",
        "\u0663",
        "NA",
        "",
        '""',
        "9" * 19,
        str(LARGEST_BIGINT),
        "\t7",
    ]
    numbers = [
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        " 1.5E+1 ",
        ".5",
        "5.",
        "+.5e-1",
        ".",
        "1 2",
        '"1,5"',
        " NA",
    ]
    files = [
        make_file(
            header,
            *(make_line(header, id=text) for text in ids),
            *(make_line(header, area_se=text) for text in numbers),
        ),
        make_file(
            header,
            "",
            " ",
            "1,B",
            make_line(header) + ",",
            ",".join(header),
            make_line(header, diagnosis='"open'),
        ),
        make_file(
            header,
            make_line(header, diagnosis='a"b'),
            make_line(header, diagnosis='"a"b'),
            make_line(header, diagnosis='"""a"""'),
        ),
        [
            f"\ufeff{text}\r" if i in (0, 3) else f"{text}\r"
            for i, text in enumerate(make_file(header))
        ],
        make_file(
            [*header, '"lab, ""note"""'],
            make_line(header) + ',"' + 'long, ""text"" ' * 3000 + '"',
        ),
        make_file(["", *reversed(header)]),
        make_file(normalized_header),
        make_file([*header, "concave_points_se"]),
        make_file([*header, "ID"]),
        make_file(
            [
                name
                for name in header
                if name not in ("diagnosis", "texture_se", "area_mean")
            ]
        ),
        [",".join(header)],
        ['id,"broken', "1,2"],
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return [*rows, (99, 2, make_line(header))]


def _make_scoring_calls(rng: random.Random, tumors: list[dict]) -> list[tuple]:
    records = {
        "driver_logit": make_brake_inputs(rng),
        "heart_forest": {
            name.upper(): "N" if dtype == "string" else 60
            for name, dtype in PATIENT_INPUTS.items()
        },
        "tumor_logit": {name: tumors[0][name] for name in TUMOR_FEATURES},
    }
    requests = []
    for model, record in records.items():
        first_field, valid_body = next(iter(record)), json.dumps([record])
        mistyped_records = [
            record | {first_field: value}
            for value in (None, "5", "NA", True, [1], {"a": 1})
        ]
        mismatched_records = [
            record | {"road_type": "Highway", "SEX": 1, "a b": None},
            {first_field.swapcase(): 1},
            {},
        ]
        bodies = [
            valid_body,
            f" {valid_body}\n",
            json.dumps(
                {
                    "args": {"input_json": [record, record | {first_field: 3}]},
                    "extra": 1,
                }
            ),
            json.dumps([record, *mistyped_records, *mismatched_records]),
            json.dumps([record | {first_field: "HUGE"}]).replace('"HUGE"', "1e999"),
            *(
                json.dumps(body)
                for body in (
                    [],
                    [record, 1],
                    [record, None],
                    [[record]],
                    record,
                    valid_body,
                    5,
                    None,
                )
            ),
            *(
                json.dumps(body)
                for body in (
                    {"args": {"input_json": record}},
                    {"ARGS": {"input_json": [record]}},
                )
            ),
            *(
                None,
                "",
                valid_body[:-1],
                f"{valid_body} x",
                f"{valid_body},{valid_body}",
                f"{valid_body}]",
                valid_body.replace('"', "'"),
            ),
        ]
        requests += [(model, 1, body) for body in bodies] + [
            (model, version, valid_body) for version in (2, 9, None)
        ]
    requests += [
        (None, 1, "[{}]"),
        ("Driver_logit", 1, '[{"a": 1}]'),
        ("driver_logit", None, None),
    ]

    result = {
        "classes": ["N", '\u00e9"\n'],
        "probabilities": [[0.25, 0.75], [1, 1e-3]],
        "predictions": ["Y", "N"],
    }
    overrides = [
        {"extra": 1},
        *(
            {"classes": value}
            for value in ([], ["N"], ["N", 1], ["N", None], "NY", None)
        ),
        *({"predictions": value} for value in ([], ["Y"], ["Y", 0])),
        *(
            {"probabilities": value}
            for value in (
                [[1, 0]],
                [[1, 0], [1]],
                [[1, "0"], [1, 0]],
                [[1, 0], None],
                [1, 0],
            )
        ),
    ]
    result_json = json.dumps(result)
    responses = [
        json.dumps({"result": json.dumps(result | override), "status": 200})
        for override in overrides
    ]
    responses += map(
        json.dumps,
        [
            {"result": result},
            {"result": result_json + "}"},
            {"Result": result_json},
            [result_json],
        ],
    )
    responses += [None, "", "<h1>down</h1>", responses[0] + "x"]

    sent_at = datetime(2024, 3, 1)
    calls = [
        (call_id, sent_at, *request, responses[call_id % len(responses)])
        for call_id, request in enumerate(requests)
    ]
    return calls + calls[::5]


def _make_project_lines() -> list[tuple]:
    sectors = [
        [{"Name": "Water"}, {"Name": "Roads"}, {"Name": "Water"}],
        {"Name": "Water"},
        [{"Name": 5}, {}, {"name": "Roads"}, None, "Roads", {"Name": ""}],
        *([], {}, None, "Water", 7),
    ]
    regions = [
        "East",
        "East",
        "east",
        "",
        None,
        5,
        ["East"],
        "\u00e9",
        "e\u0301",
        "\uffee",
        "\U0001f600",
    ]
    projects = [
        {
            "id": f"P{i}" if i % 4 else i,
            "borrower": "A\tB",
            "regionname": region,
            "sector": sector,
        }
        for i, (region, sector) in enumerate(
            zip(regions * 2, sectors * 3, strict=False)
        )
    ]
    valid_line = json.dumps(projects[0])
    malformed_lines = [
        "",
        "{",
        "null",
        "[]",
        f"[{valid_line}]",
        f"{valid_line} x",
        f"{valid_line},{valid_line}",
        valid_line.replace('"', "'"),
        '"text"',
    ]
    lines = [
        *map(json.dumps, projects),
        *malformed_lines,
        "{}",
        f"  {valid_line} \r",
        '{"RegionName": "East"}',
        valid_line,
    ]
    return list(enumerate(lines))


def _make_patients(rng: random.Random) -> list[dict]:
    def make_patient(patient_id: int) -> dict:
        numeric_fields = {
            name: rng.choice([None, 0, LARGEST_INT, *range(20, 60)])
            for name in PATIENT_INPUTS
        }
        string_fields = {
            "sex": rng.choice(["F", "M", *EDGE_CASE_TEXTS]),
            "familyhistory": rng.choice(["Y", "N", "$NNUULL", None]),
        }
        return (
            numeric_fields
            | string_fields
            | {
                "patient_id": patient_id,
                "heartfailure": rng.choice("YNNn"),
                "smokerlast5yrs": "N",
            }
        )

    return [make_patient(patient_id) for patient_id in range(80)]


def _make_flights(rng: random.Random) -> list[tuple]:
    fleet = [
        ("HOT", 90, 400),
        (None, 25, 420),
        ("", 21, 440),
        ("a", 20, 900),
        ("A", 22, 1900),
        ("FAR", 30, 2100),
    ]
    dates = [None, date(2023, 1, 1), date(2023, 12, 31)]

    def sample_delay() -> float | None:
        return rng.choice([None, nan, inf, 2.0, -3.0, 17.5, 41.0])

    flights = [
        (
            rng.choice(dates),
            tail_number,
            sample_delay(),
            sample_delay(),
            rng.choice([None, nan, miles + 1.0, miles + 9.0]),
        )
        for tail_number, count, miles in fleet
        for _ in range(count)
    ]
    flights += [(dates[1], "SILENT", 2.0, None, 300.0)] * 25
    return [(2**53 + i, *flight) for i, flight in enumerate(flights)]


def _make_batting(rng: random.Random) -> list[tuple]:
    def make_season() -> tuple:
        counts = (rng.choice([None, 0, 1]) for _ in range(5))
        return (
            rng.choice("pppq"),
            rng.choice([None, 1999, 2000]),
            1,
            rng.choice(EDGE_CASE_TEXTS),
            *counts,
        )

    return [make_season() for _ in range(60)] + [make_season()] * 40


def _make_cars(rng: random.Random) -> list[tuple]:
    def make_car(car_id: int) -> tuple:
        weight = rng.uniform(2, 5)
        cylinders = rng.choice([4.0, 6.0, 8.0])
        mileage = 40 - 3 * weight - cylinders + rng.gauss(0, 1)
        values = [mileage, cylinders, rng.choice([99.9, 100.0, 180.0]), weight, 5.0]
        if car_id % 4 == 0:
            values[car_id // 4 % 5] = rng.choice([None, nan, inf])
        return car_id, None, *values

    return [make_car(car_id) for car_id in range(80)]


def _make_sightings() -> list[tuple]:
    dates = [
        "1/31/68",
        "01/31/69",
        " 2/29/00 ",
        "2/29/01",
        "2/30/15",
        "0/1/10",
        "13/1/10",
        "1/1/2010",
        "2010-01-01",
    ]
    dates += [
        "1/1/1",
        "\t1/1/10",
        "1/1/10\n",
        "\u0661/\u0661/\u0661\u0660",
        "\ufeff1/1/10",
        "\ufeffReports",
    ]
    dates += ["12/31/99", "1/1/00", *EDGE_CASE_TEXTS]
    counts = [
        "3",
        " -4 ",
        "+05",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1.0",
        "1,000",
        "",
        None,
    ]
    return [(date_str, count) for date_str in dates for count in counts] + [
        ("5/5/55", "many"),
        ("5/5/56", "7\n"),
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    tumors = _make_tumors(rng)
    return write_tables(
        output_dir,
        bank_project_lines=_make_project_lines(),
        batting=_make_batting(rng),
        brake_history=_make_brake_history(rng),
        brake_incoming=_make_brake_incoming(rng),
        cars=_make_cars(rng),
        flights=_make_flights(rng),
        model_weights=model_weights(),
        patients=_make_patients(rng),
        scoring_calls=_make_scoring_calls(rng, tumors),
        sightings=_make_sightings(),
        tumor_csv_lines=_make_upload_lines(rng, tumors),
        tumors=tumors,
    )
