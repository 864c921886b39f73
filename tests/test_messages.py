"""Tests for message encoding and decoding."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import read_payload
from tests.comparing import assert_same_rows, get_executed_plan
from whirlgauge.functions.signals import NULL_BITS
from whirlgauge.operators.messages import (
    decode,
    encode_frames,
    max_encoded_bytes,
    decode_samples,
)
from whirlgauge.session import create_small_df
from whirlgauge.sources.tables import SCHEMAS
from whirlgauge.sources.topics import FolderTopic
from whirlgauge.spec import CHANNELS, FrameSpec

FOUR_SAMPLE_SPEC = FrameSpec(sample_rate=4)
PAYLOAD_KEYS = [
    "Id",
    "V_in",
    "Measured_RPM",
    "Vibration_1",
    "Vibration_2",
    "Vibration_3",
]


def samples(spark, sizes: dict[str, int]):
    """Build recordings with sample ids 10, 20, 30 and so on. Sample 100 has a null drive voltage."""
    rows = [
        (name, 10 * k, None if k == 10 else 1, 2, 3, 4, 5)
        for name, n in sizes.items()
        for k in range(1, n + 1)
    ]
    return create_small_df(spark, SCHEMAS["sensor_samples"], rows)


@dataclass(frozen=True)
class FailingTopic(FolderTopic):
    after_sending: bool = False

    def send(self, records, delivery):
        if self.after_sending:
            super().send(records, delivery)
        raise ConnectionError


def test_decode_matches_strict_json_parser_on_corrupted_payloads(spark):
    # Fuzz the decoder with synthetic payloads, each deliberately corrupted by a few random edits.
    sample_json = (
        b'{"Vibration_1":1.5,"x":[{"y":"z"}],"Vibration_2":"NaN","Vibration_3":-2e3}'
    )
    rng, payloads = np.random.default_rng(11), []
    for _ in range(4000):
        payload = bytearray(
            [
                sample_json,
                b"[%s]" % sample_json,
                b"[%s, %s]" % (sample_json, sample_json),
            ][rng.integers(3)]
        )
        for pos in rng.integers(len(payload) + 1, size=rng.integers(1, 3)):
            replacement = rng.choice(list(b'[]{},:" 0-.e\\\xff'), rng.integers(2))
            payload[pos : pos + rng.choice([0, 1, 1, 3, 200])] = bytes(
                replacement.tolist()
            )
        payloads.append(bytes(payload))

    expected_rows = []
    for i, parsed in enumerate(map(read_payload, payloads)):
        channels = [
            (
                None
                if parsed.samples is None
                else [sample[channel] for sample in parsed.samples]
            )
            for channel in range(3)
        ]
        expected_rows.append((i, parsed.status, *channels))
    decoded_df = decode(
        create_small_df(spark, "at int, msg_value binary", enumerate(payloads))
    )
    assert_same_rows(decoded_df.select("at", "status", *CHANNELS), expected_rows)


def test_encode_frames_is_bit_exact_without_unpacking(spark):
    values = (
        np.random.default_rng(1)
        .integers(0, 2**64, (21, 4, 5), np.uint64)
        .view(np.float64)
    )
    values[~np.isfinite(values)] = 1
    values[0, :2] = [
        [0.0, -0.0, -3, 1e10, 5e-324],
        [-1.2345678901234567e-6, 1e-7, 0.1, 2.0**63, 9999999999],
    ]
    values[20, 0] = [np.nan, np.inf, -np.inf, 0, 2]
    values.view(np.uint64)[20, 0, 3] = NULL_BITS
    ids = [-(2**63), 0, 7, 2**63 - 1]
    rows = [
        (frame_id, np.array(ids).tobytes(), frame.tobytes())
        for frame_id, frame in enumerate(values)
    ]
    encoded_df = encode_frames(
        create_small_df(
            spark, "frame_id long, sample_ids binary, signal binary", rows
        ).coalesce(1)
    )
    assert "to_json" not in get_executed_plan(
        encoded_df
    ) and "arrays_zip" not in get_executed_plan(encoded_df)

    *finite_rows, non_finite_row = sorted(
        encoded_df.withColumn("sent", decode_samples(encoded_df.msg_value)).collect()
    )
    assert (
        np.array([[sample[1:] for sample in row.sent] for row in finite_rows]).tobytes()
        == values[:20].tobytes()
    )
    for row, frame in zip(finite_rows, values.tolist()):
        assert json.loads(row.msg_value) == [
            dict(zip(PAYLOAD_KEYS, [sample_id, *sample]))
            for sample_id, sample in zip(ids, frame)
        ]
        assert len(row.msg_value) <= max_encoded_bytes(4)
    assert list(json.loads(non_finite_row.msg_value)[0].values()) == [
        ids[0],
        "NaN",
        "Infinity",
        "-Infinity",
        2,
    ]
