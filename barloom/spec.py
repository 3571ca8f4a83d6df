"""Modelling specifications: features, prediction targets and train/validation split dates."""

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

BAR_KEY = ("symbol", "trade_date")
BAR_NUMBERS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
    "dividend",
    "split_coef",
)


@dataclass(frozen=True)
class Target:
    """A classification target that bins the percent return over ``horizon`` bars.

    Classes are numbered from 1 and bins are right-closed: class ``c`` covers returns in
    ``(edges[c - 1], edges[c]]``.
    """

    horizon: int
    bin_set: str
    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(f"a horizon is at least one bar, got {self.horizon}")
        if len(self.edges) < 2 or not all(
            low < high for low, high in zip(self.edges, self.edges[1:])
        ):
            raise ValueError(
                f"edges must be two or more strictly rising numbers, got {self.edges}"
            )

    @property
    def name(self) -> str:
        return f"y_{self.horizon}d_{self.bin_set}"

    @property
    def n_classes(self) -> int:
        return len(self.edges) - 1


# Percent-return bin edges: `move` separates moves worth trading from flat prices; `dir` separates down from up.
BIN_SETS = {"move": (-math.inf, -1.5, 1.5, math.inf), "dir": (-math.inf, 0.0, math.inf)}
HORIZONS = (1, 5, 10)
TARGETS = tuple(
    Target(horizon, name, edges)
    for horizon in HORIZONS
    for name, edges in BIN_SETS.items()
)


def direction_target(horizon: int) -> Target:
    """Return the binary target where class 2 means a higher price after ``horizon`` bars."""
    return Target(horizon, "dir", BIN_SETS["dir"])


def as_target(target: Target | str) -> Target:
    """Look up one of the six standard targets by name, or return a :class:`Target` unchanged."""
    if isinstance(target, Target):
        return target
    targets_by_name = {standard.name: standard for standard in TARGETS}
    if target not in targets_by_name:
        raise ValueError(
            f"unknown target {target!r}; choose from {', '.join(targets_by_name)}"
        )
    return targets_by_name[target]


def as_targets(targets: Iterable[Target | str]) -> tuple[Target, ...]:
    """Resolve each target with :func:`as_target`."""
    return tuple(as_target(target) for target in targets)


# Number of leading bars without a value for each feature kind, as a function of the period.
_LOOKBACKS = {
    "raw": lambda n: 0,
    "lag": lambda n: n,
    "bb_upper": lambda n: n - 1,
    "bb_middle": lambda n: n - 1,
    "bb_lower": lambda n: n - 1,
    "ht_trendline": lambda n: 63,
    "ema": lambda n: n - 1,
    "dema": lambda n: 2 * (n - 1),
    "kama": lambda n: n,
    "sma": lambda n: n - 1,
    "t3": lambda n: 6 * (n - 1),
    "tema": lambda n: 3 * (n - 1),
    "trima": lambda n: n - 1,
    "wma": lambda n: n - 1,
    "aroon": lambda n: n,
    "bop": lambda n: 0,
    "dx": lambda n: n,
}
MOVING_AVERAGES = ("ema", "dema", "kama", "sma", "t3", "tema", "trima", "wma")
INDICATORS = ("bb", "ht_trendline", "ma", *MOVING_AVERAGES, "aroon", "bop", "dx")
_LIST_FIELDS = (
    "raw_columns",
    "lags",
    "indicators",
    "average_periods",
    "band_periods",
    "trend_periods",
)


@dataclass(frozen=True)
class Feature:
    """One column of the feature table."""

    name: str
    kind: str
    period: int = 0

    @property
    def lookback(self) -> int:
        return _LOOKBACKS[self.kind](self.period)


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the features to compute. The defaults produce the 99 model features.

    ``price`` is the input column for lags, moving averages and returns, and the close price for ``bop`` and ``dx``.
    ``ma_kind`` selects the moving average type of the ``ma`` indicator.
    """

    price: str = "adj_close"
    raw_columns: tuple[str, ...] = BAR_NUMBERS
    lags: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 50)
    indicators: tuple[str, ...] = tuple(name for name in INDICATORS if name != "aroon")
    average_periods: tuple[int, ...] = (3, 5, 10, 15, 20, 30, 50)
    band_periods: tuple[int, ...] = (3, 5, 10)
    trend_periods: tuple[int, ...] = (5, 10, 14, 20, 25)
    deviations_up: float = 2.0
    deviations_down: float = 2.0
    ma_kind: str = "sma"
    t3_volume_factor: float = 0.0

    def __post_init__(self) -> None:
        for name in _LIST_FIELDS:
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if unknown := [
            name for name in (self.price, *self.raw_columns) if name not in BAR_NUMBERS
        ]:
            raise ValueError(
                f"unknown columns {unknown}; choose from {', '.join(BAR_NUMBERS)}"
            )
        if unknown := [name for name in self.indicators if name not in INDICATORS]:
            raise ValueError(
                f"unknown indicators {unknown}; choose from {', '.join(INDICATORS)}"
            )
        if self.ma_kind not in MOVING_AVERAGES:
            raise ValueError(
                f"unknown kind of average {self.ma_kind!r}; choose from {', '.join(MOVING_AVERAGES)}"
            )
        if any(
            period < 2
            for period in (
                *self.average_periods,
                *self.band_periods,
                *self.trend_periods,
            )
        ):
            raise ValueError("an indicator's period is at least two bars")
        if any(lag < 1 for lag in self.lags):
            raise ValueError(
                "a lag is at least one bar; anything less would look into the future"
            )

    @classmethod
    def only(cls, *indicators: str, **overrides) -> "FeatureSpec":
        """Create a spec with only these indicators, omitting raw columns and lags unless specified."""
        return cls(
            **{"raw_columns": (), "lags": (), "indicators": indicators, **overrides}
        )

    @classmethod
    def covering(cls, specs: Iterable["FeatureSpec"]) -> "FeatureSpec":
        """Merge specs into one covering all their features. The price column and indicator settings must match."""
        first, *others = specs = list(specs)
        merged = {
            name: dict.fromkeys(item for spec in specs for item in getattr(spec, name))
            for name in _LIST_FIELDS
        }
        if any(
            replace(other, **merged) != replace(first, **merged) for other in others
        ):
            raise ValueError(
                "feature sets may differ in their columns, lags, indicators and periods only"
            )
        return replace(first, **merged)

    @property
    def features(self) -> list[Feature]:
        return [
            *(Feature(name, "raw") for name in self.raw_columns),
            *(Feature(f"lag_{lag}", "lag", lag) for lag in self.lags),
            *(
                feature
                for indicator in self.indicators
                for feature in self._columns_of(indicator)
            ),
        ]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def warmup(self) -> int:
        """The number of leading bars in a series before every feature has a value."""
        return max((feature.lookback for feature in self.features), default=0)

    def _columns_of(self, indicator: str) -> list[Feature]:
        if indicator in ("ht_trendline", "bop"):
            return [Feature(indicator, indicator)]
        if indicator == "bb":
            bands = ("bb_upper", "bb_middle", "bb_lower")
            return [
                Feature(f"{band}_{n}", band, n)
                for n in self.band_periods
                for band in bands
            ]
        periods = (
            self.trend_periods if indicator in ("aroon", "dx") else self.average_periods
        )
        kind = self.ma_kind if indicator == "ma" else indicator
        return [Feature(f"{indicator}_{n}", kind, n) for n in periods]


MODEL_FEATURES = FeatureSpec()


@dataclass(frozen=True)
class Timeline:
    """The inclusive date boundaries of a modelling table, given as dates or ISO strings.

    The training and validation splits may overlap or leave a gap. Recursive indicators are seeded
    ``warmup_years`` before ``start``, so changing either setting changes their values.
    """

    start: date = date(2010, 1, 1)
    train_end: date = date(2019, 12, 31)
    validation_start: date = date(2020, 1, 1)
    end: date = date(2020, 12, 31)
    warmup_years: int = 2

    def __post_init__(self) -> None:
        for name in ("start", "train_end", "validation_start", "end"):
            object.__setattr__(self, name, date.fromisoformat(str(getattr(self, name))))


MODEL_TIMELINE = Timeline()


@dataclass(frozen=True)
class Dataset:
    """The feature spec and timeline used to train a model, saved with the model as JSON."""

    features: FeatureSpec = MODEL_FEATURES
    timeline: Timeline = MODEL_TIMELINE

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> "Dataset":
        config = json.loads(text)
        return cls(FeatureSpec(**config["features"]), Timeline(**config["timeline"]))


@dataclass(frozen=True)
class FoldScheme:
    """Time series cross-validation with ``n_folds`` test folds, each using the preceding rows for training.

    The ``gap`` rows before each test fold are excluded to prevent look-ahead leakage through the training labels.
    """

    n_folds: int = 5
    gap: int = 0

    def __post_init__(self) -> None:
        if self.n_folds < 1 or self.gap < 0:
            raise ValueError(f"need at least one fold and no negative gap, got {self}")

    @property
    def description(self) -> str:
        return f"n_splits={self.n_folds}, gap={self.gap}"


# A model passes the quality gate if it beats the majority-class baseline by the margin, or reaches the cap.
GATE_MARGIN, GATE_CAP = 0.1, 0.9

# Saved models are scored on features seeded from this date, and tested on the year after validation.
SCORING_HISTORY_START = date(2007, 10, 7)
TEST_START = date(2021, 1, 1)
