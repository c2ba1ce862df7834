"""Detector settings: sensor type, window geometry, lateness and bands."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Band:
    """One activity band: means below ``upper`` (or any mean when ``upper`` is
    None) get ``label`` with a fixed ``confidence``."""

    upper: float | None
    label: str
    confidence: float


# The activity bands on mean magnitude (m/s^2): strict upper limits 2, 8 and 20,
# labels stationary, walking, running, sprinting, confidences 0.95, 0.85, 0.75, 0.70.
DEFAULT_BANDS: tuple[Band, ...] = (
    Band(2.0, "stationary", 0.95),
    Band(8.0, "walking", 0.85),
    Band(20.0, "running", 0.75),
    Band(None, "sprinting", 0.70),
)

ACTIVITY_LABELS: tuple[str, ...] = tuple(b.label for b in DEFAULT_BANDS)


@dataclass(frozen=True)
class DetectorSettings:
    """Parameters of activity detection.

    Windows are ``window_seconds`` long and start at every multiple of
    ``slide_seconds`` since the epoch; the event-time watermark trails the
    greatest event time by ``watermark_seconds``.
    """

    sensor_type: str = "accelerometer"
    window_seconds: int = 10
    slide_seconds: int = 2
    watermark_seconds: int = 10
    bands: tuple[Band, ...] = field(default=DEFAULT_BANDS)
    # Label for windows whose mean is NULL or NaN; by default they fall in the
    # last band like any mean that passes no limit.
    undefined_label: str | None = None

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or self.slide_seconds <= 0:
            raise ValueError("window and slide must be positive")
        if self.window_seconds % self.slide_seconds:
            raise ValueError("window length must be a multiple of the slide")
        if self.watermark_seconds < 0:
            raise ValueError("watermark delay must not be negative")
        uppers = [b.upper for b in self.bands]
        if not uppers or uppers[-1] is not None or None in uppers[:-1]:
            raise ValueError("only the last band is open-ended")
        if any(a >= b for a, b in zip(uppers[:-2], uppers[1:-1])):
            raise ValueError("band limits must increase")

    @property
    def window(self) -> str:
        return f"{self.window_seconds} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_seconds} seconds"

    @property
    def delay(self) -> str:
        return f"{self.watermark_seconds} seconds"

    @property
    def windows_per_reading(self) -> int:
        return self.window_seconds // self.slide_seconds

    def with_limits(self, *limits: float) -> "DetectorSettings":
        """The same settings with new band limits, labels kept."""
        if len(limits) != len(self.bands) - 1:
            raise ValueError(f"expected {len(self.bands) - 1} limits")
        bands = tuple(
            Band(limit, b.label, b.confidence)
            for limit, b in zip((*limits, None), self.bands)
        )
        return replace(self, bands=bands)

    def with_undefined_label(self, label: str) -> "DetectorSettings":
        """The same settings, labelling NULL or NaN means ``label``."""
        return replace(self, undefined_label=label)

    def tumbling(self) -> "DetectorSettings":
        """Non-overlapping windows: slide equal to the window length."""
        return replace(self, slide_seconds=self.window_seconds)


DEFAULT_SETTINGS = DetectorSettings()
