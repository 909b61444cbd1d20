"""Prediction targets for the three credit risk parameters: PD, LGD and EAD."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sql import named, named_struct
from creditloom.operators.evaluation import score_check_exprs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A prediction target: its observed ``label`` column, predicted ``score`` column and the valid range of both."""

    name: str
    label: str
    score: str
    low: float = 0.0
    high: float = 1.0
    is_binary: bool = False


PD = Target("pd", "default_flag", "pd_score", is_binary=True)
LGD = Target("lgd", "loss_rate", "lgd_score")
# A credit line can be overdrawn, so its exposure may exceed its limit.
EAD = Target("ead", "ead_ratio", "ead_score", high=1.5)
TARGETS = (PD, LGD, EAD)


def validate_scores(scored_df: DataFrame, *targets: Target) -> dict[str, dict]:
    """Run all targets' score checks in a single scan, log a warning for each failed check and return the metrics."""
    checks = {
        target.name: named_struct(
            **score_check_exprs(target.score, target.low, target.high)
        )
        for target in targets
    }
    metrics = scored_df.agg(*named(**checks)).first().asDict(recursive=True)
    for target in targets:
        if num_out_of_range := metrics[target.name]["out_of_range"]:
            log.warning(
                "%d values of %s lie outside [%s, %s]",
                num_out_of_range,
                target.score,
                target.low,
                target.high,
            )
        if metrics[target.name]["all_equal"]:
            log.warning("all values of %s are equal", target.score)
    return metrics
