"""Feature derivation for tables that may be missing some input columns."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions.sql import with_columns


class Feature(NamedTuple):
    """A SQL expression and its required input columns."""

    formula: str
    inputs: tuple[str, ...]


Features = Mapping[str, Feature]


def feature(formula: str, *inputs: str) -> Feature:
    """Create a ``Feature`` from a SQL expression and its input columns."""
    return Feature(formula, inputs)


def get_derivable_features(features: Features, columns: Iterable[str]) -> list[str]:
    """Return the names of features that are not yet in ``columns`` and whose inputs are all present."""
    existing_cols = set(columns)
    return [
        name
        for name, spec in features.items()
        if name not in existing_cols and existing_cols.issuperset(spec.inputs)
    ]


def derive_features(df: DataFrame, *stages: Features) -> DataFrame:
    """Add all derivable features, stage by stage. Later stages may depend on features from earlier ones."""
    for features in stages:
        df = with_columns(
            df,
            **{
                name: features[name].formula
                for name in get_derivable_features(features, df.columns)
            }
        )
    return df
