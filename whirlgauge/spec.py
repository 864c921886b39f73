"""Measurement columns, key columns and the frame spec used to group samples for analysis."""

from dataclasses import dataclass

CHANNELS = ("vibration_1", "vibration_2", "vibration_3")
MEASUREMENTS = ("v_in", "measured_rpm", *CHANNELS)

# Maps sample columns to their names in CSV headers, database tables and JSON messages.
EXTERNAL_NAMES = {
    "sample_id": "Id",
    "v_in": "V_in",
    "measured_rpm": "Measured_RPM",
    "vibration_1": "Vibration_1",
    "vibration_2": "Vibration_2",
    "vibration_3": "Vibration_3",
}

FRAME_KEY = ("recording", "frame_id")
MESSAGE_KEY = ("partition_no", "offset_no")


@dataclass(frozen=True)
class FrameSpec:
    """Defines a frame: a non-overlapping window of consecutive samples from `channels`, lasting `seconds`."""

    sample_rate: int = 4096
    seconds: float = 1.0
    channels: tuple[str, ...] = CHANNELS

    def __post_init__(self):
        if self.length < 2 or not self.channels:
            raise ValueError("a frame needs at least two samples and one channel")

    @property
    def length(self) -> int:
        """Number of samples per frame."""
        return int(self.sample_rate * self.seconds)

    @property
    def n_features(self) -> int:
        """Number of spectral features per frame."""
        return self.length // 2


DEFAULT_FRAME_SPEC = FrameSpec()
