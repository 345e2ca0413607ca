"""Configurable business rules for the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Anomaly thresholds (all strict inequalities) and the rolling window size.

    ``hot`` and ``cold`` are in degrees Celsius, ``dry`` is in percent relative humidity. The ``rolling_7d_*``
    columns use a row-based window of ``rolling_rows`` readings, regardless of the time between them.
    """

    hot: float = 45.0
    cold: float = -5.0
    dry: float = 10.0
    rolling_rows: int = 7

    def __post_init__(self) -> None:
        if self.cold > self.hot:
            raise ValueError(
                f"the cold threshold {self.cold} is above the hot threshold {self.hot}"
            )
        if self.rolling_rows < 1:
            raise ValueError("a rolling mean needs at least one row")


DEFAULT_RULES = Rules()

# Inclusive ranges that a working sensor can physically report. Models are trained only on values in these ranges.
PLAUSIBLE_TEMPERATURE = (-60.0, 80.0)
PLAUSIBLE_HUMIDITY = (0.0, 100.0)
