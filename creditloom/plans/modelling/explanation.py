"""Explainability jobs for the PD model: global feature importance and SHAP values by grade and by loan."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import GRADES
from creditloom.functions.numeric import ratio
from creditloom.functions.sql import (
    literal,
    named,
    one_of,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.functions.windows import ranking
from creditloom.models.boosting import RiskModel
from creditloom.models.registry import ModelRegistry
from creditloom.models.shapley import explain
from creditloom.models.targets import PD
from creditloom.operators.reshape import ALL, value_at_position
from creditloom.plans.modelling import recipes
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder

REPORTED_IMPORTANCES = 10
REPORTED_CONTRIBUTIONS = 20


def pd_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the PD model's top ten features by share of split gain."""
    tape = recipes.read_tape(spark, data_dir)
    model, _ = _default_model(OutputFolder(spark, output_dir), tape, settings)
    top_features = list(model.importances().items())[:REPORTED_IMPORTANCES]
    rows = (
        named_struct(
            ranking=str(rank), feature=literal(feature), importance=literal(importance)
        )
        for rank, (feature, importance) in enumerate(top_features, start=1)
    )
    return spark.sql(f"SELECT {explode_structs(rows)}")


def pd_explain_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write per-loan feature contributions to the log-odds of default, and return each loan's top contributor."""
    output = OutputFolder(spark, output_dir)
    tape = recipes.read_tape(spark, data_dir)
    model, model_path = _default_model(output, tape, settings)
    features = model.preparation.features
    columns = (
        f"contributions[{position}] AS {feature}"
        for position, feature in enumerate(features)
    )
    contributions = output.store(
        "pd_contributions",
        explain(model, model_path, tape).selectExpr(
            "row_id", "pd_score", "base_value", *columns
        ),
    )
    return _top_contributions(contributions, features)


def pd_explain_by_grade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the PD model's top twenty features by mean absolute contribution, overall and per grade."""
    tape = recipes.read_tape(spark, data_dir)
    model, model_path = _default_model(OutputFolder(spark, output_dir), tape, settings)
    graded = with_columns(
        tape, known_grade=f"if({one_of('grade', GRADES)}, grade, NULL)"
    )
    contributions = explain(model, model_path, graded).selectExpr(
        "known_grade", "posexplode(contributions) AS (position, part)"
    )
    sums = contributions.groupBy("known_grade", "position").agg(
        *named(n="count(*)", size="sum(abs(part))", signed="sum(part)")
    )
    segments = with_columns(
        sums, segment=f"explode(array_compact(array('{ALL}', known_grade)))"
    )
    means = segments.groupBy(
        "segment", *named(feature=value_at_position(model.preparation.features))
    ).agg(
        *named(
            n_loans="sum(n)",
            mean_abs_contribution="sum(size) / sum(n)",
            mean_contribution="sum(signed) / sum(n)",
        )
    )
    rank_expr = ranking("mean_abs_contribution DESC, feature", ["segment"])
    ranked = means.selectExpr(
        "segment",
        f"{rank_expr} AS ranking",
        "n_loans",
        "feature",
        "mean_abs_contribution",
        "mean_contribution",
    )
    return ranked.filter(f"ranking <= {REPORTED_CONTRIBUTIONS}")


def _top_contributions(contributions: DataFrame, features: list[str]) -> DataFrame:
    """Return each loan's contribution sum and largest contribution by magnitude, breaking ties by feature name.

    ``transform`` and ``aggregate`` prevent whole-stage codegen from fusing the array searches with the wide scan
    into one large method that runs far slower.
    """
    sorted_features = sorted(features)
    loans = with_columns(contributions, parts=f"array({', '.join(sorted_features)})")
    loans = with_columns(
        loans,
        sizes="transform(parts, part -> abs(part))",
        contribution_sum="aggregate(parts, 0D, (so_far, part) -> so_far + part)",
    )
    return with_columns(
        loans, position="int(array_position(sizes, array_max(sizes))) - 1"
    ).selectExpr(
        "row_id",
        "pd_score",
        f"ln({ratio('pd_score', '1 - pd_score')}) AS log_odds",
        "base_value",
        "contribution_sum",
        f"{value_at_position(sorted_features)} AS top_feature",
        "parts[position] AS top_contribution",
    )


def _default_model(
    output: OutputFolder, tape: DataFrame, settings: Settings
) -> tuple[RiskModel, str]:
    """Return the active PD model and its path, training the standard model first if the registry has none."""
    registry = ModelRegistry(output, PD)
    initial_model = registry.release_first(
        lambda: recipes.fit_standard(tape, recipes.default_recipe(settings))
    )
    return initial_model or registry.load(), output.path(registry.active_version())
