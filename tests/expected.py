"""Expected rows for each query, computed by brute force. Functions are named after the queries they verify."""

from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import combinations, groupby
from math import floor

import numpy as np

from tests import brute_force as brute
from tests.brute_force import (
    FRAME_LENGTH,
    load_finite_frames,
    concat_features,
    group_by_key,
    messages,
    find_model,
    sigmoid,
    load_valid_models,
)
from tests.comparing import run_sql
from whirlgauge.queries.files_sql import LOADED_SAMPLES
from whirlgauge.queries.streams_sql import COMPLETED_FRAMES


def training_spectrum(tables, **spec):
    frames = load_finite_frames(tables, **spec)
    return [
        (*frame.key, *bin)
        for frame in frames
        for bin in enumerate(concat_features(frame.signal).tolist())
    ]


def custom_window_spectrum(tables):
    return training_spectrum(
        tables, length=1024, channels=("vibration_3", "vibration_1")
    )


def channel_spectra(tables):
    for frame in load_finite_frames(tables):
        yield from (
            (*frame.key, i, *bins)
            for i, bins in enumerate(brute.channel_spectra(frame.signal).T.tolist())
        )


def robust_scaler_fit(tables):
    frames = load_finite_frames(tables, "[0-4]D")
    stats = brute.robust_statistics(concat_features(frame.signal) for frame in frames)
    return [
        (i, len(frames), stats.q05[i], stats.center[i], stats.q95[i], stats.scale[i])
        for i in range(FRAME_LENGTH // 2)
    ]


def robust_scale(tables):
    model = brute.find_scaler(tables, "depth_2")
    frames = load_finite_frames(tables) if model else []
    return [
        (*frame.key, *bin)
        for frame in frames
        for bin in enumerate(model.inputs(frame.signal).tolist())
    ]


def rotation_amplitude(tables):
    for frame in load_finite_frames(tables):
        shaft_bin = floor((frame.speed or 0) / 60 + 0.5)
        if 1 <= shaft_bin <= 2047:
            yield *frame.key, frame.speed, shaft_bin, *brute.channel_spectra(
                frame.signal
            )[:, shaft_bin] / 2048
        else:
            yield *frame.key, frame.speed, None, None, None, None


def mean_spectrum_by_level(tables):
    by_level = group_by_key(
        load_finite_frames(tables, "[0-4][DE]"), lambda frame: frame.level
    )
    means = {
        level: np.mean([brute.channel_spectra(f.signal) for f in group], axis=0)
        for level, group in by_level.items()
    }
    for level, mean in means.items():
        for (channel, bin_no), value in np.ndenumerate(mean):
            if bin_no:
                yield level, channel + 1, bin_no, len(
                    by_level[level]
                ), value, value / means[0][channel, bin_no]


def spectral_peaks(tables):
    for frame in load_finite_frames(tables):
        for channel, bins in enumerate(
            brute.channel_spectra(frame.signal).tolist(), start=1
        ):
            peaks = [
                i
                for i in range(2, 2047)
                if bins[i] - bins[i - 1] > 1e-9 and bins[i] - bins[i + 1] > 1e-9
            ]
            for rank, (_, bin_no) in enumerate(
                sorted((-bins[i], i) for i in peaks)[:5], start=1
            ):
                yield *frame.key, channel, rank, bin_no, bins[bin_no]


def baseline_anomaly_score(tables):
    stats = brute.robust_statistics(
        concat_features(frame.signal) for frame in load_finite_frames(tables, "0D")
    )
    for frame in load_finite_frames(tables):
        deviations = np.abs(
            (concat_features(frame.signal) - stats.center) / stats.scale
        )[1:]
        yield *frame.key, deviations.mean(), deviations.max()


def load_sendable_frames(tables):
    samples = (
        run_sql(LOADED_SAMPLES, tables)
        .to_pandas()
        .rename(columns={"file_name": "recording"})
    )
    return [frame for frame in brute.split_into_frames(samples) if frame.is_sendable]


def csv_to_verdicts(tables):
    model = find_model(tables, "served")
    return [
        (*frame.key, frame.ids[0], *brute.score_signal(model, frame.signal))
        for frame in load_sendable_frames(tables)
    ]


def message_status(tables):
    for message in messages(tables):
        sizes = (
            None if field is None else len(field)
            for field in (message.samples, message.msg_value)
        )
        yield *message.key, message.status, *sizes


def decode_messages(tables):
    for message in messages(tables):
        for pos, sample in enumerate(message.samples or []):
            yield *message.key, pos, message.kafka_timestamp, *sample


def fit_frame_length(tables):
    return [
        (*message.key, message.status, *message.signal.tolist())
        for message in messages(tables)
    ]


def serving_features(tables):
    for message in messages(tables):
        features = brute.interleaved_features(message.signal).tolist()
        yield from (
            (*message.key, i, message.status, feature)
            for i, feature in enumerate(features)
        )


def feature_drift(tables):
    if model := brute.find_scaler(tables, "depth_2"):
        features = np.array(
            [
                model.inputs(message.signal)
                for message in messages(tables)
                if message.status == "ok"
            ]
        )
        for i in range(1, FRAME_LENGTH // 2):
            yield i, len(features), np.median(features[:, i]), np.mean(
                np.abs(features[:, i]) > 1
            )


def model_save_load(tables):
    for name, model in brute.checked_models(tables).items():
        if isinstance(model, str):
            yield name, model, None, None
        else:
            params = np.concatenate(
                [array.ravel() for layer in model.layers for array in layer]
            )
            yield name, "ok", len(params), np.abs(params).sum()


def score_frames(tables):
    for model in load_valid_models(tables):
        yield from (
            (model.name, *f.key, sigmoid(model.logit(f)), model.predicts(f))
            for f in load_finite_frames(tables)
        )


def predict_with_sentinel(tables):
    for name, model in brute.checked_models(tables).items():
        for message in messages(tables) if model != "no_entry" else []:
            if isinstance(model, str):
                yield name, *message.key, "bad_model", None, -1
            elif message.status not in ("ok", "short", "long"):
                yield name, *message.key, "bad_message", None, -1
            else:
                yield name, *message.key, "scored", *brute.score_signal(
                    model, message.signal
                )


def model_agreement(tables):
    scored = group_by_key(
        (row for row in predict_with_sentinel(tables) if row[3] == "scored"),
        lambda row: row[0],
    )
    for a, b in combinations(sorted(scored), 2):
        counts = Counter(
            (row_a[-1], row_b[-1])
            for row_a, row_b in zip(scored[a], scored[b], strict=True)
        )
        yield a, b, counts[1, 1], counts[0, 0], counts[1, 0], counts[0, 1], (
            counts[1, 1] + counts[0, 0]
        ) / counts.total()


def recording_verdicts(tables):
    model = find_model(tables, "depth_2")
    by_recording = group_by_key(
        load_finite_frames(tables) if model else [], lambda frame: frame.recording
    )
    for row in run_sql(
        "SELECT recording, count(*) AS n FROM sensor_samples GROUP BY ALL", tables
    ).to_pylist():
        probs = [
            sigmoid(model.logit(frame))
            for frame in by_recording.get(row["recording"], [])
        ]
        n_unbalanced = sum(prob >= 0.5 for prob in probs)
        summary = (
            (np.mean(probs), int(n_unbalanced >= len(probs) / 2))
            if probs
            else (None, -1)
        )
        yield row["recording"], row["n"], row["n"] // FRAME_LENGTH, len(
            probs
        ), n_unbalanced, *summary


def unbalance_episodes(tables):
    model = find_model(tables, "depth_2")
    unbalanced = [
        frame for frame in load_finite_frames(tables) if model and model.predicts(frame)
    ]
    for _, run in groupby(
        enumerate(unbalanced),
        lambda item: (item[1].recording, item[1].frame_id - item[0]),
    ):
        frames = [frame for _, frame in run]
        yield *frames[0].key, frames[-1].frame_id, len(frames), np.mean(
            [sigmoid(model.logit(f)) for f in frames]
        )


def evaluate_saved_models(tables):
    for model in load_valid_models(tables, "concat"):
        accuracies = [
            model.accuracy(subset) for subset in brute.load_evaluation_subsets(tables)
        ]
        yield model.name, model.entry.hidden_layers, *accuracies, np.mean(accuracies)


def accuracy_by_unbalance(tables):
    for model in load_valid_models(tables, "concat"):
        for i, subset in enumerate(brute.load_evaluation_subsets(tables)):
            purity = np.mean([frame.level == i for frame in subset])
            yield model.name, i + 1, f"{i}E", (0, 40, 80, 120, 140)[i], len(
                subset
            ), model.accuracy(subset), purity


def pairwise_accuracy(tables):
    by_level = group_by_key(
        load_finite_frames(tables, "[0-4]E"), lambda frame: frame.level
    )
    for model in load_valid_models(tables, "concat"):
        for level in by_level.keys() - {0}:
            pooled = by_level[0] + by_level[level]
            yield model.name, level, f"0E+{level}E", (60, 80, 100, 140)[level - 1], len(
                pooled
            ), model.accuracy(pooled)


def model_mean_accuracy(tables):
    for basis, rows in {
        "classes": accuracy_by_unbalance(tables),
        "pairs": pairwise_accuracy(tables),
    }.items():
        for name, group in group_by_key(rows, lambda row: row[0]).items():
            depth = find_model(tables, name).entry.hidden_layers
            percent = 100 * np.mean([row[5] for row in group])
            rounded = Decimal(f"{percent:.9f}").quantize(
                Decimal("0.1"), ROUND_HALF_EVEN
            )
            yield name, basis, depth, percent, f"{depth} hidden FC layers, mean: {rounded}%"


def recording_accuracy(tables):
    for model in load_valid_models(tables):
        for recording, frames in group_by_key(
            load_finite_frames(tables, "[0-4]E"), lambda frame: frame.recording
        ).items():
            n_unbalanced = sum(map(model.predicts, frames))
            yield model.name, recording, frames[0].level, len(
                frames
            ), n_unbalanced, model.accuracy(frames)


def accuracy_by_speed(tables):
    buckets = group_by_key(
        load_finite_frames(tables, "[0-4]E"),
        lambda f: (f.level, int(f.speed // 200 * 200) if f.speed else -1),
    )
    for model in load_valid_models(tables):
        yield from (
            (model.name, *bucket, len(frames), model.accuracy(frames))
            for bucket, frames in buckets.items()
        )


def validation_loss(tables):
    for model in load_valid_models(tables):
        for split in "DE":
            losses = [
                brute.binary_cross_entropy(model.logit(frame), frame.label)
                for frame in load_finite_frames(tables, f"[0-4]{split}")
            ]
            yield model.name, split, len(losses), np.mean(losses)


def threshold_sweep(tables):
    frames = load_finite_frames(tables, "[0-4]E")
    for model in load_valid_models(tables):
        for pct in range(5, 100, 5):
            confusion = Counter(
                (frame.label, int(sigmoid(model.logit(frame)) >= pct / 100))
                for frame in frames
            )
            tp = confusion[1, 1]
            fn = confusion[1, 0]
            fp = confusion[0, 1]
            tn = confusion[0, 0]
            yield model.name, pct, tp, fn, fp, tn, (tp / (tp + fn) + tn / (fp + tn)) / 2


def auc_by_level(tables):
    by_level = group_by_key(
        load_finite_frames(tables, "[0-4]E"), lambda frame: frame.level
    )
    for model in load_valid_models(tables):
        for level in by_level.keys() - {0}:
            signs = [
                np.sign(model.logit(pos) - model.logit(neg))
                for pos in by_level[level]
                for neg in by_level[0]
            ]
            yield model.name, level, len(by_level[0]), len(by_level[level]), (
                np.mean(signs) + 1
            ) / 2


def layout_mismatch_audit(tables):
    frames = load_finite_frames(tables, "[0-4]E")
    for model in load_valid_models(tables, "concat"):
        concat_preds = np.array([model.predicts(frame) for frame in frames])
        interleaved_preds = np.array(
            [
                sigmoid(model.forward(brute.interleaved_features(f.signal))) >= 0.5
                for f in frames
            ]
        )
        accuracy = np.mean(interleaved_preds == [frame.label for frame in frames])
        yield model.name, len(frames), model.accuracy(frames), accuracy, np.sum(
            concat_preds < interleaved_preds
        ), np.sum(concat_preds > interleaved_preds)


def logistic_full_batch(tables):
    frames = load_finite_frames(tables, "[0-4]D")
    magnitudes = np.array([concat_features(f.signal) for f in frames])
    labels = np.array([f.label for f in frames])
    stats = brute.robust_statistics(magnitudes)
    init_layers = [(np.zeros((1, FRAME_LENGTH // 2)), np.zeros(1))]
    (weights, bias), _ = brute.train_full_batch_adam(
        init_layers, (magnitudes - stats.center) / stats.scale, labels, 100
    )
    return [(-1, bias.item()), *enumerate(weights[0])]


def fine_tune_saved_model(tables):
    if model := find_model(tables, "depth_1"):
        frames = load_finite_frames(tables, "[0-4]D")
        inputs = np.array([model.inputs(f.signal) for f in frames])
        labels = np.array([f.label for f in frames])
        for step_no, loss in enumerate(
            brute.train_full_batch_adam(model.layers, inputs, labels, 10)[1]
        ):
            yield step_no, len(frames), loss


def serve_predictions(tables):
    for message in messages(tables):
        yield *message.key, message.kafka_timestamp, brute.served_prediction(
            tables, message
        )


def stream_strict_predictions(tables):
    for message in messages(tables):
        result = brute.score_signal(
            find_model(tables, "depth_2"),
            message.signal if message.status == "ok" else None,
        )
        yield *message.key, message.kafka_timestamp, message.status, *result


def stream_verdict_windows(tables):
    for minute, group in group_by_key(
        messages(tables), lambda m: m.kafka_timestamp.replace(second=0, microsecond=0)
    ).items():
        prediction_counts = Counter(
            brute.served_prediction(tables, message) for message in group
        )
        n_invalid = sum(
            message.status in (*brute.NO_SIGNAL_STATUSES, "nonfinite")
            for message in group
        )
        yield minute, len(group), prediction_counts[0], prediction_counts[
            1
        ], prediction_counts[-1], n_invalid


def stream_unbalance_alarms(tables):
    unbalanced = [
        m
        for m in messages(tables)
        if m.status == "ok" and brute.served_prediction(tables, m) == 1
    ]
    for partition_no, group in group_by_key(
        unbalanced, lambda message: message.partition_no
    ).items():
        alarms = []
        for message in sorted(group, key=lambda message: message.kafka_timestamp):
            if (
                not alarms
                or (
                    message.kafka_timestamp - alarms[-1][-1].kafka_timestamp
                ).total_seconds()
                > 10
            ):
                alarms.append([])
            alarms[-1].append(message)
        for alarm in alarms:
            mean_prob = np.mean(
                [
                    find_model(tables, "served").chance(message.signal)
                    for message in alarm
                ]
            )
            yield partition_no, alarm[0].kafka_timestamp, alarm[
                -1
            ].kafka_timestamp, len(alarm), mean_prob


def stream_latest_verdict(tables):
    valid_messages = [message for message in messages(tables) if message.status == "ok"]
    for group in group_by_key(
        valid_messages, lambda message: message.partition_no
    ).values():
        latest = max(
            group, key=lambda message: (message.kafka_timestamp, message.offset_no)
        )
        n_unbalanced = sum(
            brute.served_prediction(tables, message) == 1 for message in group
        )
        yield *latest.key, latest.kafka_timestamp, brute.served_prediction(
            tables, latest
        ), len(group), n_unbalanced


def stream_samples_to_verdicts(tables):
    for row in run_sql(COMPLETED_FRAMES, tables).to_pylist():
        signal = np.array([row[name] for name in brute.CHANNELS], float)
        result = brute.score_signal(
            find_model(tables, "depth_2"), signal if np.isfinite(signal).all() else None
        )
        yield row["recording"], row["frame_id"], row["completed_at"], *result
