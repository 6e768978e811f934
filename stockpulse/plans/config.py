"""Typed settings of a forecasting experiment, checked when they are made.

``start``/``end`` bound the training data (``"oldest"``/``"latest"`` stand
for the first and last sale date of the data); ``window`` and ``horizon``
are days; ``frequency`` picks the target (daily units, or the week's or
month's total on sale days).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

FREQUENCIES = ("daily", "weekly", "monthly")
SENTINELS = ("oldest", "latest")


def _date_or_sentinel(value) -> dt.date | str:
    if isinstance(value, dt.date) or value in SENTINELS:
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ExperimentConfig:
    start: dt.date | str
    end: dt.date | str
    window: int = 180
    horizon: int = 30
    frequency: str = "daily"
    model: str = "ARIMA"
    order: tuple[int, int, int] = (2, 1, 1)
    metrics: tuple[str, ...] = field(default=("mae", "mfe", "rmse", "da"))

    def __post_init__(self):
        object.__setattr__(self, "start", _date_or_sentinel(self.start))
        object.__setattr__(self, "end", _date_or_sentinel(self.end))
        if isinstance(self.start, dt.date) and isinstance(self.end, dt.date) and self.start > self.end:
            raise ValueError(f"training start {self.start} is after its end {self.end}")
        if self.horizon <= 0:
            raise ValueError("horizon must be positive")
        if self.window <= 0:
            raise ValueError("training window must be positive")
        if self.frequency not in FREQUENCIES:
            raise ValueError(f"frequency must be one of {FREQUENCIES}")

    @classmethod
    def from_mapping(cls, values: dict) -> "ExperimentConfig":
        """Build from a parsed settings file (keys as written in the file)."""
        params = values.get("parameters") or {}
        order = (int(params.get("p", 2)), int(params.get("d", 1)), int(params.get("q", 1)))
        return cls(start=values["training_data_start_date"], end=values["training_data_end_date"],
                   window=int(values.get("training_window", 180)), horizon=int(values.get("horizon", 30)),
                   frequency=values.get("frequency", "daily"), model=values.get("model_type", "ARIMA"),
                   order=order, metrics=tuple(values.get("metrics") or ("mae", "mfe", "rmse", "da")))

    @classmethod
    def from_yaml(cls, text: str) -> "ExperimentConfig":
        import yaml
        return cls.from_mapping(yaml.safe_load(text))
