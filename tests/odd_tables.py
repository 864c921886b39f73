"""Small versions of the standard tables, filled with edge cases. All data, including the corrupted text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FRAME_LENGTH = 4096
HEADER = "V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3"
CSV_COLUMNS = HEADER.split(",")
BOM = "\N{BYTE ORDER MARK}"
MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MEASUREMENT_FIELDS = [(column.lower(), pa.float64()) for column in CSV_COLUMNS]
SCHEMAS = {
    "sensor_samples": [
        ("recording", pa.string()),
        ("sample_id", pa.int64()),
        *_MEASUREMENT_FIELDS,
    ],
    "live_samples": [
        ("recording", pa.string()),
        ("seq", pa.int64()),
        ("received_at", _TIMESTAMP_TYPE),
        *_MEASUREMENT_FIELDS,
    ],
    "csv_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "campaign_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "frame_messages": [
        *[
            ("partition_no", pa.int64()),
            ("offset_no", pa.int64()),
            ("kafka_timestamp", _TIMESTAMP_TYPE),
        ],
        *[("msg_key", pa.binary()), ("msg_value", pa.binary())],
    ],
    "training_log": [
        *[
            ("run_id", pa.int64()),
            ("hidden_layers", pa.int64()),
            ("epoch_no", pa.int64()),
        ],
        *[("train_loss", pa.float64()), ("val_loss", pa.float64())],
    ],
    "saved_models": [
        *[
            ("model_name", pa.string()),
            ("layout", pa.string()),
            ("hidden_layers", pa.int64()),
        ],
        *[("centers", pa.list_(pa.float64())), ("scales", pa.list_(pa.float64()))],
    ],
    "model_units": [
        *[
            ("model_name", pa.string()),
            ("layer_no", pa.int64()),
            ("unit_no", pa.int64()),
        ],
        *[("bias", pa.float32()), ("weights", pa.list_(pa.float32()))],
    ],
}

EDGE_CASE_FIELDS = [
    *[
        " 6 ",
        "\t-2\v",
        "+.5",
        "5.",
        "3e-4",
        "-8E+3",
        "NaN",
        "nan",
        "-infinity",
        "+Infinity",
        "1e999",
        "-0",
        "007",
    ],
    *[
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1d",
        "2f",
        "0x1p3",
        "1_000",
        "inf",
        "-NaN",
        "1 2",
        "1.2.3",
        "--1",
        "1\r2",
    ],
    *[
        '"1"',
        '" 2 "',
        '""3""',
        '"',
        ' "4"',
        "\N{MINUS SIGN}1",
        "\N{NO-BREAK SPACE}1",
        "\N{FULLWIDTH DIGIT FOUR}",
    ],
    *["1\N{LINE SEPARATOR}", "1\x85", "1\x00", "1\x1f", f"{BOM}1", "1\r", '"1"\r'],
]

_SAMPLE_JSON = '{"Vibration_1":1,"Vibration_2":2,"Vibration_3":3}'
_EDGE_CASE_VALUES = [
    '"1.5"',
    "null",
    "true",
    "[1]",
    '{"Vibration_2":9}',
    '"NaN"',
    '"-Infinity"',
    '"+INF"',
    '"nan"',
    '""',
]
EDGE_CASE_PAYLOADS = [
    *[
        "",
        " \n",
        "hello",
        "5",
        '"text"',
        "null",
        "[]",
        " [ ] ",
        "{}",
        "[null]",
        "[1,2]",
        "[[]]",
        '[""]',
        _SAMPLE_JSON,
    ],
    *[
        f"\n {_SAMPLE_JSON} ",
        f"[{_SAMPLE_JSON},null]",
        f"[{_SAMPLE_JSON},7]",
        f"[{_SAMPLE_JSON}",
        f"[{_SAMPLE_JSON},]",
        f"[{_SAMPLE_JSON}] x",
    ],
    *[
        f"[{_SAMPLE_JSON}][]",
        f"[{_SAMPLE_JSON}]]",
        f"[{_SAMPLE_JSON}],[]",
        f"{_SAMPLE_JSON},{_SAMPLE_JSON}",
        f"{BOM}[{_SAMPLE_JSON}]",
    ],
    *[f"[{_SAMPLE_JSON}],[]] junk", f"{_SAMPLE_JSON}],[{_SAMPLE_JSON}]]"],
    *[
        _SAMPLE_JSON.replace('"', "'"),
        _SAMPLE_JSON.lower(),
        '{"x":{"Vibration_1":5},"Vibration_3":3,"Vibration_2":2}',
    ],
    *[
        f"[{_SAMPLE_JSON.replace(':1', ':' + value)},{_SAMPLE_JSON}]"
        for value in [*_EDGE_CASE_VALUES, "NaN", "01", "1e39", "16777217"]
    ],
]


def write_edge_case_tables(output_dir, keep_only: set[str] | None = None) -> str:
    """Write all tables in random row order. If `keep_only` is given, tables not listed in it are written empty."""
    rng = np.random.default_rng(7)
    model_rows, unit_rows = _generate_models(rng)
    rows_by_table = {
        "sensor_samples": _generate_sensor_samples(rng),
        "live_samples": _generate_live_samples(rng),
        "csv_lines": _generate_csv_lines(rng),
        "campaign_lines": [],
        "frame_messages": _generate_frame_messages(rng),
        "training_log": _generate_training_log(),
        "saved_models": model_rows,
        "model_units": unit_rows,
    }
    for name, rows in rows_by_table.items():
        shuffled_rows = (
            [rows[i] for i in rng.permutation(len(rows))]
            if keep_only is None or name in keep_only
            else []
        )
        write_rows(f"{output_dir}/{name}.parquet", name, shuffled_rows)
    return str(output_dir)


def write_rows(path, table_name: str, rows) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path,
        row_group_size=len(records) // 3 + 1,
    )


def after_midnight(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def generate_measurements(
    rng, n_samples: int, level: int = 0, rpm: float | None = 1500.0
) -> list[list]:
    sine_wave = (
        0.02 * level * np.sin(2 * np.pi * 25 * np.arange(n_samples) / FRAME_LENGTH)
    )
    channels = np.round(
        rng.normal(0, 0.01 * (1 + level), (n_samples, 3)) + sine_wave[:, None], 3
    )
    return [[5.0, rpm, *values] for values in channels.tolist()]


def encode_payload(samples: list[list]) -> bytes:
    return json.dumps(
        [
            {"Id": i + 1, **dict(zip(CSV_COLUMNS, row, strict=True))}
            for i, row in enumerate(samples)
        ]
    ).encode()


def _generate_sensor_samples(rng) -> list[tuple]:
    rows = []

    def add_recording(name: str, samples: list[list], ids=None) -> None:
        rows.extend(
            (name, int(sample_id), *row)
            for sample_id, row in zip(
                range(1, len(samples) + 1) if ids is None else ids, samples
            )
        )

    def overwrite_column(
        samples: list[list], column: int, start: int, new_values: list
    ) -> None:
        for i, value in enumerate(new_values, start):
            samples[i][column] = value

    # IDs start below zero and have gaps, one exactly on a frame boundary. The injected faults span ID gaps.
    id_steps = np.ones(6 * FRAME_LENGTH + 70, int)
    id_steps[
        [
            100,
            FRAME_LENGTH,
            2 * FRAME_LENGTH + 30,
            3 * FRAME_LENGTH + 5,
            6 * FRAME_LENGTH + 10,
        ]
    ] = [2, 7, 200_000, 2**33, 70_000]
    faulty_samples = generate_measurements(rng, len(id_steps))
    overwrite_column(faulty_samples, 2, 2 * FRAME_LENGTH - 5, [0.0, -0.0] * 32)
    overwrite_column(faulty_samples, 3, 2 * FRAME_LENGTH - 5, [0.25] * 63)
    overwrite_column(
        faulty_samples, 4, 3 * FRAME_LENGTH + 2, [None, nan, inf, -inf, None, nan]
    )
    overwrite_column(faulty_samples, 2, 6 * FRAME_LENGTH, [1.5] * 70)
    overwrite_column(faulty_samples, 3, 6 * FRAME_LENGTH + 69, [None])
    add_recording("long_0D", faulty_samples, np.cumsum(id_steps) - 3000)

    for level in range(1, 5):
        add_recording(
            f"rig_{level}D", generate_measurements(rng, 2 * FRAME_LENGTH + level, level)
        )
        add_recording(
            f"rig_{level}E",
            generate_measurements(
                rng, (1 + level % 3) * FRAME_LENGTH, level, rpm=400.0 * level
            ),
        )
    duplicate_samples = generate_measurements(rng, FRAME_LENGTH, 1, rpm=1199.75)
    for name in [
        "twin_0E",
        "twin_2E",
        "Twin_2E",
        "\N{GEAR}\N{FULLWIDTH DIGIT FOUR}_0E",
        "\N{GEAR}\N{WRENCH}_0E",
    ]:
        add_recording(name, duplicate_samples)
    invalid_rpm_samples = generate_measurements(rng, 2 * FRAME_LENGTH, 3, rpm=None)
    overwrite_column(invalid_rpm_samples, 1, 0, [0.0, -1.0, nan, inf, 10.0, 20.0])
    add_recording(
        "no speed_3E",
        invalid_rpm_samples,
        2**31 - 5 + 1000 * np.arange(2 * FRAME_LENGTH),
    )
    add_recording("constant", [[None, 200_000.0, 0.1, -0.3, 0.0]] * FRAME_LENGTH)
    for name, n_samples in {
        "": 1,
        "x_3e": FRAME_LENGTH + 1,
        "x_5D": FRAME_LENGTH,
        "x_1D ": FRAME_LENGTH,
        "x_1D\n": FRAME_LENGTH,
        "short_2E": FRAME_LENGTH - 1,
    }.items():
        add_recording(name, generate_measurements(rng, n_samples, 2))
    return rows


def _generate_live_samples(rng) -> list[tuple]:
    samples = generate_measurements(rng, 5 * FRAME_LENGTH + 9, 2)
    samples[FRAME_LENGTH + 1][2], samples[FRAME_LENGTH + 2][3], samples[3][0] = (
        None,
        nan,
        None,
    )
    delays = {
        17: 60.0,
        FRAME_LENGTH + 17: 60.000001,
        2 * FRAME_LENGTH + 40: -90.0,
        4 * FRAME_LENGTH + 1: 600.0,
    }
    rows = [
        ("rig a", seq, after_midnight(seq // FRAME_LENGTH + delays.get(seq, 0)), *row)
        for seq, row in enumerate(samples)
        if seq != 3 * FRAME_LENGTH + 8
    ]
    high_seq_rows = [
        ("rig A", 2**33 + i, MIDNIGHT, *row)
        for i, row in enumerate(generate_measurements(rng, FRAME_LENGTH))
    ]
    return rows + rows[::5] + high_seq_rows


def _generate_csv_lines(rng) -> list[tuple]:
    def make_valid_lines(n_lines: int, level: int = 0) -> list[str]:
        return [
            ",".join(map(str, row))
            for row in generate_measurements(rng, n_lines, level)
        ]

    edge_case_lines = [
        ",".join(field if i == column else "1" for i in range(5))
        for field in EDGE_CASE_FIELDS
        for column in (0, 2, 4)
    ]
    skipped_lines = [
        "",
        "  \t",
        HEADER,
        "# note",
        "1,2,3",
        "1,2,3,x",
        ",,,,",
        "\N{NO-BREAK SPACE}",
        "x," * 30_000,
    ]
    lines_by_file = {
        "rig_3E.csv": [
            HEADER,
            *make_valid_lines(3000, 3),
            *skipped_lines,
            *make_valid_lines(2 * FRAME_LENGTH - 3000, 3),
            *edge_case_lines,
            "1,2,3,4,5,extra",
            *make_valid_lines(2 * FRAME_LENGTH),
        ],
        "0D.csv": [
            BOM + HEADER + ",Temp",
            *make_valid_lines(FRAME_LENGTH),
            *["1,1,1,1,1"] * 3,
        ],
        'a "b" 100%+c=d:[e]_1D (copy).csv': ["1,2,3,4,5", *make_valid_lines(2)],
        "_hidden/año%20_2D.csv.csv": ["", *make_valid_lines(2)],
        "reordered_4D.csv": [
            'Vibration_3,"Vibration_1",x,Vibration_2,Vibration_1,v_in',
            *make_valid_lines(2),
            "1,2",
            *edge_case_lines,
        ],
        "upper_4E.CSV": [HEADER + "x", *make_valid_lines(1)],
        "Upper_4E.CSV": [HEADER.replace(",", ";"), "1,5;2,5;3;4;5"],
        "only_header_1E.csv": [HEADER],
        "": [HEADER, *make_valid_lines(1)],
    }
    return [
        (name, 40 * i - 300_000, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def _generate_frame_messages(rng) -> list[tuple]:
    balanced_payload, unbalanced_payload = (
        encode_payload(generate_measurements(rng, FRAME_LENGTH, level))
        for level in (0, 4)
    )
    oversized_frame = generate_measurements(rng, FRAME_LENGTH + 2, 4)
    non_finite_frame = generate_measurements(rng, FRAME_LENGTH, 4)
    oversized_frame[FRAME_LENGTH][2], non_finite_frame[FRAME_LENGTH - 1][4] = (
        "NaN",
        "Infinity",
    )
    payloads = [
        None,
        b"\xff\xfe\x80",
        encode_payload(oversized_frame),
        encode_payload(non_finite_frame),
        encode_payload(oversized_frame[: FRAME_LENGTH - 1]),
        unbalanced_payload[:9000],
    ]
    payloads += [
        encode_payload([*oversized_frame[:FRAME_LENGTH], [1, 1, 1, None, 1]]),
        *(text.encode() for text in EDGE_CASE_PAYLOADS),
    ]
    rows = [
        (i % 2, 3 * i, after_midnight(7 * i - 120), None, payload)
        for i, payload in enumerate(payloads)
    ]

    # Gaps of exactly 10 seconds and of 10 seconds plus 1 microsecond, spanning midnight, with a tie and a late arrival.
    for i, seconds in enumerate([-15, -5, 5, 15.000001, 15.000001, 60, 60, -25]):
        rows.append(
            (
                5,
                2**31 + i,
                after_midnight(seconds),
                b"key",
                balanced_payload if i == 6 else unbalanced_payload,
            )
        )
    unique_payloads = (
        encode_payload(generate_measurements(rng, FRAME_LENGTH, level))
        for level in (0, 1, 4)
    )
    return rows + [
        (0, 1000 + i, after_midnight(-25), b"", payload)
        for i, payload in enumerate([unbalanced_payload, *unique_payloads])
    ]


def _generate_training_log() -> list[tuple]:
    val_loss_curves = {
        (1, 0): [0.7, 0.4, 0.4, 0.5],
        (1, 1): [None, nan, 0.4, -inf, 0.6],
        (1, 2): [nan, inf, None],
        (2, 1): [0.9, 0.8, 0.3],
        (2, 4): [0.2],
        (3, 3): [nan],
    }
    rows = [
        (*key, epoch_no, 0.5, loss)
        for key, losses in val_loss_curves.items()
        for epoch_no, loss in enumerate(losses, start=1)
    ]
    return rows + rows[:3] + [(2, 1, 1, 0.5, 0.7), (2, 1, 3, 0.5, None)]


def _generate_models(rng) -> tuple[list[tuple], list[tuple]]:
    model_rows, unit_rows = [], []
    centers, scales = [1.5] * 2048, [2.0] * 2048

    def add_model(
        name,
        layout,
        widths,
        depth=None,
        scaler=(centers, scales),
        corrupt_units=lambda rows: rows,
        has_model_row=True,
    ):
        """Add a network whose output increases with the mean feature value, so it separates balanced from unbalanced frames."""
        if has_model_row:
            model_rows.append(
                (name, layout, len(widths) - 2 if depth is None else depth, *scaler)
            )
        rows = []
        for layer_no, (n_inputs, n_units) in enumerate(pairwise(widths)):
            bias = (
                -(0.8 + 0.2 * len(widths))
                if layer_no == 0 and layout == "interleaved"
                else -0.01
            )
            weights = rng.normal(1, 0.3, (n_units, n_inputs)) / n_inputs
            rows += [
                (name, layer_no, unit_no, bias, row)
                for unit_no, row in enumerate(weights.tolist())
            ]
        unit_rows.extend(corrupt_units(rows))

    add_model("served", "interleaved", (2048, 3, 2, 1), scaler=(None, None))
    add_model("served_previous", "interleaved", (2048, 1))
    for depth in range(3):
        add_model(f"depth_{depth}", "concat", (2048, *[3] * depth, 1))
    add_model("", "concat", (2048, 1))
    add_model("Served", "interleaved", (2048, 1), corrupt_units=lambda rows: [])
    add_model("retired", "concat", (2048, 1), has_model_row=False)
    add_model("no layout", None, (2048, 1))
    add_model("other layout", "Concat", (2048, 1))
    add_model("no scaler", "concat", (2048, 1), scaler=(None, scales))
    add_model("zero scale", "concat", (2048, 1), scaler=(centers, [0.0, *scales[1:]]))
    add_model("null center", "concat", (2048, 1), scaler=([None, *centers[1:]], scales))
    add_model("short scaler", "concat", (2048, 1), scaler=(centers[1:], scales))
    add_model("narrow", "concat", (2047, 1))
    add_model("two outputs", "concat", (2048, 2))
    add_model("too shallow", "concat", (2048, 1, 1), depth=2)
    add_model("too deep", "concat", (2048, 1, 1), depth=0)
    add_model(
        "lost layer",
        "concat",
        (2048, 1, 1, 1),
        corrupt_units=lambda rows: [rows[0], rows[2]],
    )
    add_model(
        "unit gap",
        "concat",
        (2048, 2, 1),
        corrupt_units=lambda rows: [(*rows[0][:2], 2, *rows[0][3:]), *rows[1:]],
    )
    add_model(
        "no weights",
        "concat",
        (2048, 2, 1),
        corrupt_units=lambda rows: [(*rows[0][:4], None), *rows[1:]],
    )
    add_model(
        "null bias",
        "concat",
        (2048, 1),
        corrupt_units=lambda rows: [(*rows[0][:3], None, rows[0][4])],
    )
    for name, weight in {
        "null weight": None,
        "nan weight": nan,
        "infinite weight": -inf,
    }.items():
        add_model(
            name,
            "concat",
            (2048, 1),
            corrupt_units=lambda rows, first_weight=weight: [
                (*rows[0][:4], [first_weight, *rows[0][4][1:]])
            ],
        )
    return model_rows, unit_rows
