"""Job settings: dates, thresholds and model hyperparameters."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any

from creditloom.functions.dates import Calendar
from creditloom.sources.schemas import TAPE_CATEGORICAL_COLUMNS, TAPE_NUMERIC_COLUMNS


@dataclass(frozen=True)
class CleaningSettings:
    """Missing value and outlier handling for one table."""

    sparse_share: float
    outlier_factor: float
    number_fill: str = "median"
    text_fill: str = "mode"


@dataclass(frozen=True)
class LimitSettings:
    """Risk appetite limits and data quality thresholds, in percent."""

    default_rate: float = 25.0
    portfolio_at_risk: float = 15.0
    provision_coverage: float = 80.0
    region_share: float = 5.0
    product_share: float = 15.0
    completeness: float = 95.0
    invalid_rows: float = 10.0


@dataclass(frozen=True)
class PeriodSettings:
    """Start and cutoff dates for loading, training and monitoring."""

    first_increment: date = date(2025, 7, 1)
    first_refresh: date = date(2025, 7, 3)
    drift_base_start: date = date(2023, 1, 1)
    scoring_start: date = date(2024, 1, 1)
    champion_cutoff: date = date(2024, 6, 1)
    challenger_cutoff: date = date(2024, 7, 1)
    benchmark_start: date = date(2025, 1, 1)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a gradient-boosted tree model.

    Each leaf holds at least ``min_leaf_rows`` rows. Early stopping ends training before ``max_trees`` once a tree
    increases the validation loss. With ``logit_target``, a regressor is fit on the logit of its bounded label. Rows
    are subsampled per task, so results depend on ``rows_per_task`` and the seed, but not on the cluster.
    """

    max_trees: int
    depth: int
    learning_rate: float
    row_share: float
    column_share: float
    min_leaf_rows: int = 40
    rows_per_task: int = 250_000
    logit_target: bool = False


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split fractions. Classifiers hold out the ``calibration`` fraction of training rows."""

    train: float = 0.70
    validation: float = 0.15
    test: float = 0.15
    calibration: float = 0.1

    @property
    def shares(self) -> dict[str, float]:
        """The fraction of rows for each ``data_split`` value."""
        return {"train": self.train, "validation": self.validation, "test": self.test}


@dataclass(frozen=True)
class TapeFeatureSettings:
    """Origination features for the loan tape models, and parameters for numeric feature selection."""

    numbers: tuple[str, ...] = TAPE_NUMERIC_COLUMNS
    categories: tuple[str, ...] = TAPE_CATEGORICAL_COLUMNS
    top_k: int = 15
    max_correlation: float = 0.95

    def __post_init__(self) -> None:
        if invalid_columns := set(self.numbers) - set(TAPE_NUMERIC_COLUMNS) | set(
            self.categories
        ) - set(TAPE_CATEGORICAL_COLUMNS):
            raise ValueError(
                f"not known when a loan is granted: {', '.join(sorted(invalid_columns))}"
            )


@dataclass(frozen=True)
class IsolationForestSettings:
    """Isolation forest hyperparameters. Each tree is fit on its own sample of the full table, small by design."""

    trees: int = 100
    rows_per_tree: int = 256


@dataclass(frozen=True)
class Streams:
    """Micro-batch size and trigger. Without an ``interval`` (e.g. ``"5 minutes"``), a stream stops once caught up."""

    files_per_batch: int = 1000
    interval: str = ""


@dataclass(frozen=True)
class Settings:
    """Settings for a run. ``run_time`` replaces the system clock, so reruns are reproducible.

    Each fit caches its training data, so ``folds_at_once`` bounds the memory usage of cross-validation. Additional
    folds run concurrently only on otherwise idle cores, each of which then holds one task's rows.
    """

    run_time: datetime = datetime(2025, 12, 31, 18, 0)
    seed: int = 42
    folds: int = 5
    folds_at_once: int = 3
    cross_validate_pd: bool = False
    split: SplitSettings = SplitSettings()
    features: TapeFeatureSettings = TapeFeatureSettings()
    isolation: IsolationForestSettings = IsolationForestSettings()
    streams: Streams = Streams()
    calendar: Calendar = Calendar()
    periods: PeriodSettings = PeriodSettings()
    limits: LimitSettings = LimitSettings()
    applications: CleaningSettings = CleaningSettings(
        sparse_share=0.7, outlier_factor=2.0
    )
    tape: CleaningSettings = CleaningSettings(sparse_share=0.5, outlier_factor=1.5)
    # Only about one loan in seven defaults, so a leaf needs more rows to estimate a default rate than a mean loss.
    pd: BoostingSettings = BoostingSettings(
        max_trees=1000,
        depth=6,
        learning_rate=0.1,
        row_share=0.8,
        column_share=0.8,
        min_leaf_rows=100,
    )
    lgd: BoostingSettings = BoostingSettings(
        max_trees=1000, depth=6, learning_rate=0.05, row_share=0.8, column_share=0.8
    )
    ead: BoostingSettings = BoostingSettings(
        max_trees=800, depth=5, learning_rate=0.08, row_share=0.85, column_share=0.9
    )

    @property
    def business_date(self) -> date:
        """The reporting date of the run."""
        return self.run_time.date()

    @property
    def stamp(self) -> str:
        """The run timestamp, formatted for version and report names."""
        return self.run_time.strftime("%Y%m%d_%H%M%S")

    @property
    def batch_id(self) -> str:
        """The batch ID attached to the run's rows and error files."""
        return f"ETL_{self.stamp}"


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load overrides from a TOML file and apply them to the default settings."""
    with open(path, "rb") as file:
        return _apply_overrides(DEFAULTS, tomllib.load(file))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    values = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current) and isinstance(value, Mapping):
            value = _apply_overrides(current, value)
        elif isinstance(current, float) and type(value) is int:
            value = float(value)
        elif isinstance(current, tuple) and isinstance(value, list):
            value = tuple(value)
        if type(value) is not type(current):
            raise ValueError(
                f"setting {name} must be of type {type(current).__name__}, not {value!r}"
            )
        values[name] = value
    return replace(section, **values)
