"""Settings of a scoring run, validated before any table is read."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Model names a run accepts; each maps to a forecaster in tickcast.models.
MODEL_NAMES = (
    "ridge", "poly_ridge", "decision_tree", "random_forest", "extra_trees", "adaboost",
    "gradient_boost", "regularised_boost", "svr", "voting", "stacking", "mlp", "arima",
)

# Days in one month of history: a window of m months starts 31 * m days before the as-of date.
DAYS_PER_MONTH = 31


def _to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_horizons(text) -> tuple[int, ...]:
    """Parse ``'5,10,30'`` (or a sequence of ints) into a sorted tuple, rejecting bad lists."""
    if isinstance(text, str):
        parts = [p.strip() for p in text.split(",")]
        if not parts or any(p == "" for p in parts):
            raise ValueError(f"empty horizon in {text!r}")
        try:
            values = [int(p) for p in parts]
        except ValueError as exc:
            raise ValueError(f"horizons must be integers: {text!r}") from exc
    else:
        values = [int(v) for v in text]
    if not values:
        raise ValueError("at least one horizon is required")
    if len(set(values)) != len(values):
        raise ValueError(f"repeated horizon in {values}")
    if any(v <= 0 for v in values):
        raise ValueError(f"horizons must be positive: {values}")
    return tuple(sorted(values))


@dataclass(frozen=True)
class RunSettings:
    """One scoring run: which series, which dates, which model.

    ``start``..``end`` are the as-of dates scored (both inclusive, weekends
    included). Each as-of date T trains on the window ``[T - 31*months, T]``.
    """

    start: dt.date
    end: dt.date
    horizons: tuple[int, ...]
    exchange: str
    index_name: str
    months: int = 12
    model: str = "ridge"
    code: str | None = None
    institution: str = ""
    interest_type: str = "repo"
    inflation_type: str = "CPI - YoY - General"
    inflation_fill: str = "backward"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        object.__setattr__(self, "start", _to_date(self.start))
        object.__setattr__(self, "end", _to_date(self.end))
        object.__setattr__(self, "horizons", parse_horizons(self.horizons))
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if self.model not in MODEL_NAMES:
            raise ValueError(f"unknown model {self.model!r}; known: {', '.join(MODEL_NAMES)}")
        if int(self.months) <= 0:
            raise ValueError("months of history must be positive")
        if self.inflation_fill not in ("backward", "forward"):
            raise ValueError("inflation_fill is 'backward' or 'forward'")

    @property
    def window_days(self) -> int:
        return DAYS_PER_MONTH * int(self.months)

    @property
    def window_start(self) -> dt.date:
        """S for the first as-of date: the earliest bar any day of the run may use."""
        return self.start - dt.timedelta(days=self.window_days)

    @property
    def max_horizon(self) -> int:
        return max(self.horizons)

    def for_day(self, as_of) -> "RunSettings":
        d = _to_date(as_of)
        return RunSettings(
            start=d, end=d, horizons=self.horizons, exchange=self.exchange,
            index_name=self.index_name, months=self.months, model=self.model, code=self.code,
            institution=self.institution, interest_type=self.interest_type,
            inflation_type=self.inflation_type, inflation_fill=self.inflation_fill, extra=self.extra,
        )
