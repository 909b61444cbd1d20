"""Batch scoring jobs. Each trains a model only if the registry has no suitable one."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.tape import IS_OPEN
from creditloom.functions.sql import struct_of
from creditloom.models.boosting import Recipe, RiskModel
from creditloom.models.registry import ModelRegistry
from creditloom.models.targets import LGD, PD, Target, validate_scores
from creditloom.plans.modelling import recipes
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder


def score_with_saved_model(
    df: DataFrame, model_dir: str, target: Target = PD
) -> DataFrame:
    """Score ``df`` with the active model under ``model_dir``; raises ``NoModelError`` if there is none.

    The PD and LGD models take loan tape rows, and the EAD model takes ``recipes.revolving_statements``.
    """
    return (
        ModelRegistry(OutputFolder(df.sparkSession, model_dir), target).load().score(df)
    )


def load_or_train_default_model(
    output: OutputFolder, tape: DataFrame, settings: Settings
) -> RiskModel:
    """Load the active PD model. If there is none, train one on loans issued before the scoring start date."""
    registry = ModelRegistry(output, PD)
    registry.release_first(lambda: _fit_on_history(tape, settings))
    return registry.load()


def pd_batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score loans issued since the scoring start date with the saved PD model, and validate the scores.

    Scores are always out-of-time. If the active model may have been trained on these loans, the job falls back to
    an older model with a warning; after retraining, advance ``periods.scoring_start`` to the new training cutoff.
    """
    output = OutputFolder(spark, output_dir)
    tape = recipes.read_tape(spark, data_dir)
    registry = ModelRegistry(output, PD)
    model = registry.blind_from(
        settings.periods.scoring_start, lambda: _fit_on_history(tape, settings)
    )
    new_loans = tape.filter(
        f"NOT {recipes.issued_before(settings.periods.scoring_start)}"
    )
    scores = output.store(
        "pd_scores", model.score(new_loans).select("row_id", PD.score)
    )
    output.report(f"pd_scores_{settings.stamp}", validate_scores(scores, PD))
    return scores


def modelled_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recalculate the expected loss of every open loan with the saved PD and LGD models, in one scan."""
    output = OutputFolder(spark, output_dir)
    tape = recipes.read_tape(spark, data_dir)

    def load_or_train(recipe: Recipe) -> RiskModel:
        registry = ModelRegistry(output, recipe.target)
        registry.release_first(lambda: recipes.fit_standard(tape, recipe))
        return registry.load()

    pd_model, lgd_model = run_in_parallel(
        spark,
        lambda: load_or_train(recipes.default_recipe(settings)),
        lambda: load_or_train(recipes.loss_recipe(settings)),
    )
    open_loans = tape.filter(IS_OPEN).selectExpr(
        "row_id",
        "out_prncp AS ead_amount",
        f"{struct_of(lgd_model.preparation.inputs.columns)} AS loss_inputs",
        *pd_model.preparation.inputs.columns,
    )
    scored = lgd_model.score(
        pd_model.score(open_loans).selectExpr("* EXCEPT (loss_inputs)", "loss_inputs.*")
    )
    loss_expr = "pd_score * lgd_score * ead_amount AS expected_loss"
    losses = output.store(
        "expected_loss",
        scored.selectExpr("row_id", PD.score, LGD.score, "ead_amount", loss_expr),
    )
    output.report(f"expected_loss_{settings.stamp}", validate_scores(losses, PD, LGD))
    return losses


def _fit_on_history(tape: DataFrame, settings: Settings) -> RiskModel:
    return recipes.fit_before(
        tape, recipes.default_recipe(settings), settings.periods.scoring_start
    )
