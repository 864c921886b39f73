"""Single-machine reference implementations of framing, message parsing and models, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from ctypes import c_float
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from math import isfinite
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

FRAME_LENGTH = 4096
CHANNELS = ("vibration_1", "vibration_2", "vibration_3")
NO_SIGNAL_STATUSES = ("unreadable", "empty", "incomplete")


def read_rows(tables: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    ]


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


@dataclass(frozen=True, eq=False)
class Frame:
    recording: str
    frame_id: int
    ids: np.ndarray
    signal: np.ndarray
    speeds: np.ndarray
    is_sendable: bool

    @property
    def key(self) -> tuple[str, int]:
        return self.recording, self.frame_id

    @property
    def level(self) -> int:
        return int(self.recording[-2])

    @property
    def label(self) -> int:
        return int(self.level > 0)

    @property
    def speed(self) -> float | None:
        valid_rpms = [rpm for rpm in self.speeds if isfinite(rpm) and rpm > 0]
        return sum(valid_rpms) / len(valid_rpms) if valid_rpms else None


def split_into_frames(
    samples, length: int = FRAME_LENGTH, channels=CHANNELS
) -> list[Frame]:
    """Split a pandas DataFrame of samples into complete frames."""
    frames = []
    for recording, rows in samples.sort_values("sample_id").groupby("recording"):
        for frame_id in range(len(rows) // length):
            chunk = rows.iloc[frame_id * length : (frame_id + 1) * length]
            is_sendable = np.isfinite(
                chunk[["v_in", "measured_rpm", *CHANNELS]].to_numpy()
            ).all()
            ids = chunk.sample_id.to_numpy()
            signal = chunk[list(channels)].to_numpy().T
            frames.append(
                Frame(
                    recording,
                    frame_id,
                    ids,
                    signal,
                    chunk.measured_rpm.to_numpy(),
                    is_sendable,
                )
            )
    return frames


@cache
def whole_frames(
    tables: str, length: int = FRAME_LENGTH, channels=CHANNELS
) -> list[Frame]:
    return split_into_frames(
        pq.read_table(f"{tables}/sensor_samples.parquet").to_pandas(), length, channels
    )


def load_finite_frames(tables: str, suffix: str = "", **spec) -> list[Frame]:
    """Return the frames with an all-finite signal, from recordings whose name ends with the regex `suffix`."""
    frames = whole_frames(tables, **spec)
    return [
        frame
        for frame in frames
        if np.isfinite(frame.signal).all()
        and re.search(suffix + r"\Z", frame.recording)
    ]


def load_evaluation_subsets(tables: str) -> list[list[Frame]]:
    frames = sorted(
        load_finite_frames(tables, "[0-4]E"), key=lambda frame: (frame.level, frame.key)
    )
    size = len(frames) // 5
    return [frames[i * size : (i + 1) * size] for i in range(5)] if size else []


def concat_features(signal: np.ndarray) -> np.ndarray:
    spectrum = np.abs(np.fft.fft(np.concatenate(list(signal)).astype(float)))
    return np.r_[0, spectrum[1 : signal.shape[1] // 2]]


def channel_spectra(signal: np.ndarray) -> np.ndarray:
    spectra = [
        np.abs(np.fft.fft(x)) if np.isfinite(x).all() else np.full(FRAME_LENGTH, np.nan)
        for x in signal
    ]
    return np.array(spectra)[:, : FRAME_LENGTH // 2]


def interleaved_features(signal: np.ndarray) -> np.ndarray:
    spectra = channel_spectra(signal.astype(np.float32).astype(float))
    return np.array(
        [spectra[j % 3, j // 3] for j in range(FRAME_LENGTH // 2)], np.float32
    )


def robust_statistics(vectors) -> SimpleNamespace:
    q05, center, q95 = np.quantile(np.array(list(vectors)), [0.05, 0.5, 0.95], axis=0)
    return SimpleNamespace(
        q05=q05,
        center=center,
        q95=q95,
        scale=np.where(q95 - q05 < 2.22e-15, 1, q95 - q05),
    )


def sigmoid(logit):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logit))


def binary_cross_entropy(logit, label):
    return np.maximum(logit, 0) - logit * label + np.log1p(np.exp(-np.abs(logit)))


def read_payload(value: bytes | None) -> SimpleNamespace:
    """Parse a message into its `status`, raw `samples` (None if unreadable) and the `signal` used for serving."""

    def reject_constant(token):
        raise ValueError(token)

    def parse_float32(field):
        is_number = type(field) in (int, float) or field in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return c_float(float(field)).value if is_number else None

    signal = np.zeros((3, FRAME_LENGTH))
    try:
        items = json.loads((value or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        items = None
    items = [items] if isinstance(items, dict) else items
    if not isinstance(items, list) or not all(
        item is None or isinstance(item, dict) for item in items
    ):
        return SimpleNamespace(status="unreadable", samples=None, signal=signal)

    samples = [
        [parse_float32((item or {}).get(name.capitalize())) for name in CHANNELS]
        for item in items
    ]
    if not samples or any(None in sample for sample in samples):
        return SimpleNamespace(
            status="incomplete" if samples else "empty", samples=samples, signal=signal
        )
    signal[:, : len(samples)] = np.array(samples[:FRAME_LENGTH]).T
    length_status = (
        "short"
        if len(samples) < FRAME_LENGTH
        else "long" if len(samples) > FRAME_LENGTH else "ok"
    )
    status = length_status if np.isfinite(signal).all() else "nonfinite"
    return SimpleNamespace(status=status, samples=samples, signal=signal)


@cache
def messages(tables: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(
            key=(row.partition_no, row.offset_no),
            **vars(row),
            **vars(read_payload(row.msg_value)),
        )
        for row in read_rows(tables, "frame_messages")
    ]


@dataclass(frozen=True, eq=False)
class StoredModel:
    name: str
    entry: SimpleNamespace
    layers: list[tuple[np.ndarray, np.ndarray]]

    def inputs(self, signal: np.ndarray) -> np.ndarray:
        if self.entry.layout == "interleaved":
            return interleaved_features(signal).astype(float)
        return (concat_features(signal) - self.entry.centers) / self.entry.scales

    def forward(self, activations: np.ndarray) -> float:
        for weights, biases in self.layers[:-1]:
            pre_activations = weights @ activations + biases
            activations = np.where(
                pre_activations < 0, 0.05 * pre_activations, pre_activations
            )
        return (self.layers[-1][0] @ activations + self.layers[-1][1]).item()

    @cache
    def logit(self, frame: Frame) -> float:
        return self.forward(self.inputs(frame.signal))

    def chance(self, signal: np.ndarray) -> float:
        return sigmoid(self.forward(self.inputs(signal)))

    def predicts(self, frame: Frame) -> int:
        return int(sigmoid(self.logit(frame)) >= 0.5)

    def accuracy(self, frames: list[Frame]) -> float:
        return np.mean([self.predicts(frame) == frame.label for frame in frames])


@cache
def checked_models(tables: str) -> dict[str, StoredModel | str]:
    """Map each model name to its model, or to an error code if it fails validation."""
    entries = {row.model_name: row for row in read_rows(tables, "saved_models")}
    units = group_by_key(read_rows(tables, "model_units"), lambda row: row.model_name)
    return {
        name: _checked(name, entries.get(name), units.get(name, []))
        for name in {*entries, *units}
    }


def load_valid_models(tables: str, layout: str | None = None) -> list[StoredModel]:
    models = [
        model
        for model in checked_models(tables).values()
        if isinstance(model, StoredModel)
    ]
    return [model for model in models if layout in (None, model.entry.layout)]


def find_model(tables: str, name: str) -> StoredModel | None:
    return next(
        (model for model in load_valid_models(tables) if model.name == name), None
    )


def find_scaler(tables: str, name: str) -> StoredModel | None:
    """Return the named entry as a model without layers, or None if it has no valid scaler."""
    entries = [
        row
        for row in read_rows(tables, "saved_models")
        if row.model_name == name and _has_scaler(row)
    ]
    return StoredModel(name, entries[0], []) if entries else None


def served_prediction(tables: str, message, model_name: str = "served") -> int:
    model = find_model(tables, model_name)
    return int(model.chance(message.signal) >= 0.5) if model else -1


def score_signal(
    model: StoredModel | None, signal: np.ndarray | None
) -> tuple[float | None, int]:
    if model is None or signal is None:
        return None, -1
    return model.chance(signal), int(model.chance(signal) >= 0.5)


def train_full_batch_adam(
    layers, inputs: np.ndarray, labels: np.ndarray, n_steps: int
) -> tuple[list, list[float]]:
    """Minimise mean cross-entropy with standard Adam. Return alternating weights and biases, and the loss per step."""
    params = [array.copy() for layer in layers for array in layer]
    moment1 = [0 * param for param in params]
    moment2 = [0 * param for param in params]
    losses = []
    for step in range(1, n_steps + 2):
        activations, pre_activations = [inputs], []
        for weights, biases in zip(params[::2], params[1::2], strict=True):
            pre_activations.append(activations[-1] @ weights.T + biases)
            activations.append(
                np.where(
                    pre_activations[-1] > 0,
                    pre_activations[-1],
                    0.05 * pre_activations[-1],
                )
            )
        losses.append(binary_cross_entropy(pre_activations[-1][:, 0], labels).mean())
        if step > n_steps:
            break
        error = (sigmoid(pre_activations[-1]) - labels[:, None]) / len(labels)
        gradients = []
        for i in reversed(range(len(layers))):
            gradients = [error.T @ activations[i], error.sum(axis=0), *gradients]
            error = (
                error
                @ params[2 * i]
                * (np.where(pre_activations[i - 1] > 0, 1, 0.05) if i else 1)
            )
        for i, gradient in enumerate(gradients):
            moment1[i] = 0.9 * moment1[i] + 0.1 * gradient
            moment2[i] = 0.999 * moment2[i] + 0.001 * gradient**2
            params[i] -= (
                0.0005
                * moment1[i]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[i] / (1 - 0.999**step)) + 1e-7)
            )
    return params, losses


def _all_finite(values) -> bool:
    return all(value is not None and isfinite(value) for value in values)


def _has_scaler(entry) -> bool:
    vectors = (entry.centers or [], entry.scales or [])
    return (
        all(len(vec) == FRAME_LENGTH // 2 and _all_finite(vec) for vec in vectors)
        and min(entry.scales) > 0
    )


def _checked(name: str, entry, units) -> StoredModel | str:
    if entry is None:
        return "no_entry"
    if entry.layout not in ("concat", "interleaved"):
        return "bad_layout"
    if entry.layout == "concat" and not _has_scaler(entry):
        return "bad_scaler"
    sorted_units = sorted(units, key=lambda unit: (unit.layer_no, unit.unit_no))
    layers = {
        layer_no: list(group)
        for layer_no, group in groupby(sorted_units, lambda unit: unit.layer_no)
    }
    if (
        not layers
        or list(layers) != list(range(entry.hidden_layers + 1))
        or len(layers[entry.hidden_layers]) != 1
    ):
        return "bad_shape"
    for layer_no, layer in layers.items():
        n_inputs = len(layers[layer_no - 1]) if layer_no else FRAME_LENGTH // 2
        if any(
            unit.unit_no != i or len(unit.weights or []) != n_inputs
            for i, unit in enumerate(layer)
        ):
            return "bad_shape"
    if not all(_all_finite([unit.bias, *unit.weights]) for unit in units):
        return "bad_weights"
    arrays = [
        (np.array([u.weights for u in layer]), np.array([u.bias for u in layer]))
        for layer in layers.values()
    ]
    return StoredModel(name, entry, arrays)
