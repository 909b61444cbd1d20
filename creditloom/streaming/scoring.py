"""Streaming probability of default (PD) scores and rating bands for incoming loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.models.boosting import RiskModel
from creditloom.operators.dimensions import with_rating_band
from creditloom.plans.modelling.recipes import read_tape
from creditloom.plans.modelling.scoring import load_or_train_default_model
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import BIGINT, DOUBLE, NEW_LOANS_SCHEMA, TEXT, layout
from creditloom.sources.tables import read_table
from creditloom.streaming.arrivals import Arrivals, follow

SCORES_TABLE = "streamed_pd_scores"
SCORES_SCHEMA = layout(row_id=BIGINT, pd_score=DOUBLE, codigo_riesgo=TEXT)


def start_pd_scoring(
    arrivals: Arrivals,
    output: OutputFolder,
    model: RiskModel,
    rating_scale_df: DataFrame,
) -> StreamingQuery:
    """Score each micro-batch and write it to its own partition, which is overwritten on replay."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        rated_df = with_rating_band(
            model.score(batch_df), rating_scale_df, "pd_score", ["codigo_riesgo"]
        )
        output.write(
            f"{SCORES_TABLE}/batch={batch_id}",
            rated_df.selectExpr(*SCORES_SCHEMA.names),
        )

    return follow(arrivals, NEW_LOANS_SCHEMA, output, SCORES_TABLE, score_batch)


def stream_pd_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the loans that have arrived since the last run with the saved PD model and return all scores."""
    output = OutputFolder(spark, output_dir)
    model = load_or_train_default_model(output, read_tape(spark, data_dir), settings)
    rating_scale_df = read_table(spark, data_dir, "dim_riesgo")
    start_pd_scoring(
        Arrivals.of(data_dir, "loan_tape", settings.streams),
        output,
        model,
        rating_scale_df,
    ).awaitTermination()
    return output.read_or_empty(SCORES_TABLE, SCORES_SCHEMA)
