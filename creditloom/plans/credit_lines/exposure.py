"""Reports and features built from monthly credit line statements."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.credit_lines import (
    AGE_SEGMENT,
    BEHAVIOR_FEATURES,
    IS_REVOLVING,
    STATEMENT_KEY,
    UTILIZATION_SEGMENT,
    deduplicate_statements,
    with_behavior_features,
    with_exposure,
)
from creditloom.functions.numeric import total
from creditloom.functions.sql import named
from creditloom.models.isolation import IsolationForest
from creditloom.operators.imputation import fill_missing, medians
from creditloom.operators.ranking import flag_top_fraction
from creditloom.session import materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import read_table

ANOMALY_FEATURES = (
    "credit_limit",
    "current_balance",
    "utilization_rate",
    "annual_inc",
    "int_rate",
    "dti",
)
ANOMALY_SHARE = 0.1


def ead_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per credit line and statement: utilisation trends, volatility, limit changes and activity."""
    return with_behavior_features(
        read_table(spark, data_dir, "credit_lines")
    ).selectExpr(*STATEMENT_KEY, *BEHAVIOR_FEATURES)


def ccf_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and stressed exposure at default for each revolving statement."""
    statements_df = deduplicate_statements(
        read_table(spark, data_dir, "credit_lines").filter(IS_REVOLVING)
    )
    return with_exposure(statements_df).selectExpr(
        *STATEMENT_KEY,
        "undrawn",
        "ccf_typical",
        "ccf_stressed",
        "ead_typical",
        "ead_stressed"
    )


def utilization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit line totals and limit breaches by statement date, utilisation and account age segment."""
    statements_df = deduplicate_statements(read_table(spark, data_dir, "credit_lines"))
    segment_columns = named(
        utilization_segment=UTILIZATION_SEGMENT, age_segment=AGE_SEGMENT
    )
    return statements_df.groupBy("statement_date", *segment_columns).agg(
        *named(
            accounts="count(*)",
            total_balance=total("current_balance"),
            total_limit=total("credit_limit"),
            avg_utilization="avg(utilization_rate)",
            limit_breaches="count_if(current_balance > credit_limit)",
        )
    )


def credit_line_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the top 10% of revolving statements by multivariate isolation forest anomaly score."""
    revolving_df = read_table(spark, data_dir, "credit_lines").filter(IS_REVOLVING)
    statements_df = materialize(
        deduplicate_statements(
            revolving_df.selectExpr(*STATEMENT_KEY, *ANOMALY_FEATURES)
        )
    )
    imputed_df = fill_missing(
        statements_df,
        dict.fromkeys(ANOMALY_FEATURES, 0.0) | medians(statements_df, ANOMALY_FEATURES),
    )
    forest = IsolationForest.fit(
        imputed_df, ANOMALY_FEATURES, STATEMENT_KEY, settings.seed, settings.isolation
    )
    scored_df = materialize(
        forest.score(imputed_df, "anomaly_score").selectExpr(
            *STATEMENT_KEY, "anomaly_score"
        )
    )
    return flag_top_fraction(
        scored_df, "anomaly_score", ANOMALY_SHARE, STATEMENT_KEY, "is_outlier"
    )
