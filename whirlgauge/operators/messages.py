"""Encode and decode frame messages. Each message is a JSON array with one object per sample."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.functions.numbers import all_finite
from whirlgauge.functions.sample_json import samples_from_json, samples_to_json
from whirlgauge.functions.signals import nondeterministic_arrow_udf, pad_or_truncate
from whirlgauge.spec import EXTERNAL_NAMES, MEASUREMENTS, DEFAULT_FRAME_SPEC, FrameSpec

# Message statuses in order of precedence; the first match applies.
UNREADABLE = "unreadable"
EMPTY = "empty"
INCOMPLETE = "incomplete"
NONFINITE = "nonfinite"
SHORT = "short"
LONG = "long"
OK = "ok"

NO_SIGNAL_STATUSES = (UNREADABLE, EMPTY, INCOMPLETE)
INVALID_STATUSES = (*NO_SIGNAL_STATUSES, NONFINITE)
VALID_STATUSES = (SHORT, LONG, OK)

# The only strings accepted as numeric values.
NONFINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

_UTF8_VALUE = "try_validate_utf8(string(msg_value))"
_IS_JSON_OBJECT = r"startswith(trim(LEADING ' \t\r\n' FROM string(msg_value)), '{')"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# End-of-payload marker: random numbers that a producer cannot predict, each exactly representable as a 32-bit float.
_SENTINEL = [secrets.randbits(24) for _ in range(6)]

# Number of frames encoded per batch, which produces a few megabytes of JSON.
_ENCODE_BATCH_FRAMES = 8


def encode_frames(frames_df: DataFrame) -> DataFrame:
    """Replace the packed `sample_ids` and `signal` (all measurements) with a random `msg_key` and JSON `msg_value`."""
    passthrough_df = frames_df.drop("signal", "sample_ids", "msg_key", "msg_value")
    passthrough_cols = passthrough_df.columns
    json_keys = [EXTERNAL_NAMES[name] for name in ("sample_id", *MEASUREMENTS)]

    def encode(batches):
        for batch in batches:
            for chunk in (
                batch.slice(offset, _ENCODE_BATCH_FRAMES)
                for offset in range(0, len(batch), _ENCODE_BATCH_FRAMES)
            ):
                values = samples_to_json(
                    chunk["sample_ids"], chunk["signal"], json_keys
                )
                yield chunk.select(passthrough_cols).append_column("msg_value", values)

    encoded_df = frames_df.mapInArrow(
        encode,
        passthrough_df.withColumn("msg_value", F.lit(None).cast("binary")).schema,
    )
    return encoded_df.selectExpr(
        "* EXCEPT (msg_value)", "binary(uuid()) AS msg_key", "msg_value"
    )


def max_encoded_bytes(n_samples: int) -> int:
    """Return an upper bound on the payload size from `encode_frames`. A 64-bit number takes at most 25 characters."""
    return 1 + n_samples * (
        2 + sum(len(f'"{key}":,') + 25 for key in EXTERNAL_NAMES.values())
    )


def decode_samples(
    msg_value: Column, measurements: Sequence[str] = MEASUREMENTS
) -> Column:
    """Parse an `encode_frames` payload into each sample's id and the given measurements, at full precision.

    Falls back to Spark's slower, more lenient parser for payloads that Arrow rejects, such as those containing "NaN".
    """
    json_keys = [EXTERNAL_NAMES[name] for name in ("sample_id", *measurements)]
    fields = [f"{json_keys[0]}: bigint", *(f"{key}: double" for key in json_keys[1:])]
    schema = f"array<struct<{', '.join(fields)}>>"
    parsed = nondeterministic_arrow_udf(
        lambda values: samples_from_json(values, json_keys), schema
    )(msg_value.cast("binary"))
    return F.coalesce(parsed, F.from_json(msg_value.cast("string"), schema))


def decode(messages_df: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC) -> DataFrame:
    """Add `status`, `n_samples` and one array of 32-bit floats per channel, without padding or truncation.

    A top-level object counts as one sample. Values that are neither numbers nor in `NONFINITE_LITERALS` become null.
    Malformed payloads never fail the query.

    Statuses:
    - `unreadable`: not a JSON array of objects and nulls.
    - `empty`: no samples.
    - `incomplete`: at least one channel value is missing.
    - `nonfinite`: NaN or infinity within the first `spec.length` samples.
    - `short`, `long`, `ok`: fewer than, more than or exactly `spec.length` samples.
    """
    json_keys = [EXTERNAL_NAMES[name] for name in spec.channels]
    status_expr = f"""CASE
        WHEN n_samples IS NULL THEN '{UNREADABLE}'
        WHEN n_samples = 0 THEN '{EMPTY}'
        WHEN {" OR ".join(map(_has_null, spec.channels))} THEN '{INCOMPLETE}'
        WHEN NOT ({" AND ".join(all_finite(f"slice({name}, 1, {spec.length})") for name in spec.channels)})
            THEN '{NONFINITE}'
        WHEN n_samples < {spec.length} THEN '{SHORT}'
        WHEN n_samples > {spec.length} THEN '{LONG}'
        ELSE '{OK}' END"""
    channel_exprs = (
        f"_samples.{key} AS {name}"
        for key, name in zip(json_keys, spec.channels, strict=True)
    )
    return (
        messages_df.selectExpr(
            "*", _with_pushdown_barrier(_parse_with_sentinel(json_keys), "_items")
        )
        .selectExpr(
            "* EXCEPT (_items)",
            _with_pushdown_barrier(_extract_samples(json_keys), "_samples"),
        )
        .selectExpr(
            "* EXCEPT (_samples)", "array_size(_samples) AS n_samples", *channel_exprs
        )
        .selectExpr("*", _with_pushdown_barrier(status_expr, "status"))
    )


def resized_signal(
    statuses: tuple[str, ...], spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> list[Column]:
    """Return the decoded channels padded or truncated to the frame length; null unless `status` is in `statuses`."""
    status_matches = F.col("status").isin(*statuses)
    return [
        F.when(status_matches, pad_or_truncate(F.col(name), spec.length))
        for name in spec.channels
    ]


def signal_or_zeros(spec: FrameSpec = DEFAULT_FRAME_SPEC) -> list[Column]:
    """Return `resized_signal` for every message, defaulting to a frame of zeros when there is no signal."""
    zeros = F.expr(f"array_repeat(0F, {spec.length})")
    return [
        F.coalesce(channel, zeros)
        for channel in resized_signal((*VALID_STATUSES, NONFINITE), spec)
    ]


def _with_pushdown_barrier(expression: str, alias: str) -> str:
    """Wrap an expensive expression in a generator so Catalyst cannot duplicate it through predicate pushdown."""
    return f"explode_outer(array({expression})) AS {alias}"


def _parse_with_sentinel(json_keys: list[str]) -> str:
    """Parse the payload as the first of two array elements, because `from_json` ignores trailing content.

    The second element holds `_SENTINEL`. If it is parsed back, the payload did not close the outer array early.
    """
    sentinel_json = ",".join(f'{{"{json_keys[0]}":{number}}}' for number in _SENTINEL)
    wrapped_expr = f"concat(if({_IS_JSON_OBJECT}, '[[', '['), {_UTF8_VALUE}, if({_IS_JSON_OBJECT}, ']', ''), ',[{sentinel_json}]]')"
    return f"from_json({wrapped_expr}, 'array<{_samples_type(json_keys, 'float')}>', {_STRICT_JSON_OPTIONS})"


def _extract_samples(json_keys: list[str]) -> str:
    """Extract the samples from the result of `_parse_with_sentinel`.

    Strict JSON parsing turns `NONFINITE_LITERALS` into nulls, so payloads with nulls are reparsed with string fields.
    """
    literals = ", ".join(f"'{literal}'" for literal in NONFINITE_LITERALS)
    fields = ", ".join(
        f"coalesce(number.{key}, if(word.{key} IN ({literals}), float(word.{key}), NULL)) AS {key}"
        for key in json_keys
    )
    string_samples_expr = (
        f"from_json({_UTF8_VALUE}, '{_samples_type(json_keys, 'string')}')"
    )
    return f"""CASE
        WHEN get(_items, 1).{json_keys[0]} IS DISTINCT FROM array({", ".join(f"{number}F" for number in _SENTINEL)}) THEN NULL
        WHEN array_size(_items) != 2 OR ({_IS_JSON_OBJECT} AND array_size(_items[0]) != 1) THEN NULL
        WHEN {" OR ".join(_has_null(f"_items[0].{key}") for key in json_keys)}
            THEN zip_with(_items[0], {string_samples_expr}, (number, word) -> struct({fields}))
        ELSE _items[0] END"""


def _samples_type(json_keys: list[str], value_type: str) -> str:
    return "array<struct<{}>>".format(
        ", ".join(f"{key}: {value_type}" for key in json_keys)
    )


def _has_null(values: str) -> str:
    """Check an array for nulls. Code-generated `array_contains` usually short-circuits the interpreted `exists`."""
    return f"(array_contains({values}, float('nan')) IS NOT FALSE AND exists({values}, value -> value IS NULL))"
