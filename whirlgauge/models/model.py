"""A model bundles a network with its feature preprocessing settings so that the two cannot be mismatched."""

from dataclasses import dataclass

import numpy as np

from whirlgauge.models.network import Network
from whirlgauge.spec import DEFAULT_FRAME_SPEC, FrameSpec


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-feature centering and scaling parameters."""

    centers: np.ndarray
    scales: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centers) / self.scales


@dataclass(frozen=True, eq=False)
class Model:
    name: str
    network: Network
    layout: str
    scaler: Scaler | None = None
    spec: FrameSpec = DEFAULT_FRAME_SPEC

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Convert unscaled features in the model's layout to network inputs, applying the scaler if there is one."""
        return self.scaler.apply(features) if self.scaler else features


def model_name_for_depth(hidden_layers: int) -> str:
    """Return the name used to save a trained network of the given depth."""
    return f"depth_{hidden_layers}"
