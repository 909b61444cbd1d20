"""Exploratory analysis of the application portfolio: distributions, segments, losses and returns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import RATIOS, RISK_TARGETS
from creditloom.features.derivation import derive_features
from creditloom.functions.bands import RISK_SEGMENT
from creditloom.functions.numeric import percent, ratio, total
from creditloom.functions.sql import (
    literal,
    named,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.functions.windows import ranking, share_of_total
from creditloom.operators.profiling import describe_numeric_columns, herfindahl_index
from creditloom.operators.quantiles import positional_quartiles
from creditloom.operators.reshape import ALL, value_at_position, melt
from creditloom.plans.applications.features import read_applications_with_features
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import read_table

ANALYSIS_TABLE = "portfolio_analysis"

KEY_NUMERIC_COLUMNS = (
    "person_age",
    "person_income",
    "loan_amnt",
    "loan_int_rate",
    "debt_to_income_ratio",
    "risk_score",
)
KEY_CATEGORICAL_COLUMNS = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "age_group",
    "income_bracket",
)
CONCENTRATION_COLUMNS = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "geo_region",
    "employment_type",
    "industry",
)

# Borrower segmentations, as (reporting dimension, SQL expression for the segment label) pairs.
SEGMENTATIONS = (
    ("risk_segment", "risk_segment"),
    ("loan_intent", "loan_intent"),
    ("loan_grade", "loan_grade"),
    (
        "prior_default",
        "if(cb_person_default_on_file IN ('Y', 'N'), cb_person_default_on_file, NULL)",
    ),
    ("employment", "employment_category"),
    ("cohort", "if(person_income > 150000, 'high_value', NULL)"),
    ("cohort", "if(risk_score > 90, 'high_risk', NULL)"),
)
_MATRIX_COLUMNS: Mapping[str, str] = dict(
    zip(("bajo", "medio", "alto", "extremo"), RISK_SEGMENT.labels)
)


def portfolio_summary(applications_df: DataFrame) -> DataFrame:
    """Return a one-row summary of exposure, loss and profitability for raw or cleaned applications.

    ``default_loss`` is the loss on defaulted loans. ``blended_expected_loss`` adds the expected loss on
    performing loans, assuming they default at the portfolio's default rate.
    """
    loans_df = with_columns(
        derive_features(applications_df, RISK_TARGETS | RATIOS),
        exposure="double(ead_amount)",
        defaulted="default_flag = 1",
    )
    metrics_df = loans_df.agg(
        *named(
            loans="count(*)",
            defaults="count_if(defaulted)",
            default_rate="avg(default_flag)",
            total_exposure=total("exposure"),
            default_exposure=total("if(defaulted, exposure, NULL)"),
            default_exposure_share=ratio(
                total("if(defaulted, exposure, NULL)"), "sum(exposure)"
            ),
            avg_exposure="avg(exposure)",
            avg_exposure_default="avg(if(defaulted, exposure, NULL))",
            avg_exposure_performing="avg(if(defaulted, NULL, exposure))",
            avg_risk_score="avg(risk_score)",
            avg_lgd_estimate="avg(lgd_estimate)",
            default_loss=total("if(defaulted, lgd_estimate * exposure, NULL)"),
            possible_loss=total("if(defaulted, NULL, lgd_estimate * exposure)"),
            revenue=total("if(defaulted, NULL, loan_amnt * loan_int_rate / 100)"),
        )
    )
    blended_loss = "default_loss + coalesce(default_rate, 0D) * possible_loss"
    return metrics_df.selectExpr(
        "* EXCEPT (possible_loss, revenue)",
        f"{blended_loss} AS blended_expected_loss",
        f"{ratio(blended_loss, 'loans')} AS el_per_loan",
        f"{ratio(blended_loss, 'total_exposure')} AS el_rate",
        "revenue",
        "revenue - default_loss AS net_result",
        f"{ratio('revenue - default_loss', 'total_exposure')} AS roa",
    )


def publish_analysis(
    applications_df: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    """Write the ``portfolio_summary`` as a table and as a timestamped report."""
    summary_df = output.store(ANALYSIS_TABLE, portfolio_summary(applications_df))
    metrics = summary_df.first().asDict()
    dataset_metrics = {
        name: metrics.pop(name)
        for name in ("loans", "defaults", "default_rate", "avg_risk_score")
    }
    output.report(
        f"portfolio_analysis_{settings.stamp}",
        {
            "run_time": settings.run_time,
            "dataset_summary": {
                "columns": len(applications_df.columns),
                **dataset_metrics,
            },
            "business_metrics": metrics,
        },
    )
    return summary_df


def portfolio_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the application portfolio's default rate, exposure, expected loss and profitability."""
    return publish_analysis(
        read_table(spark, data_dir, "applications"),
        OutputFolder(spark, output_dir),
        settings,
    )


def numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for the key numeric application columns."""
    return describe_numeric_columns(
        read_applications_with_features(spark, data_dir).selectExpr(
            *KEY_NUMERIC_COLUMNS
        ),
        KEY_NUMERIC_COLUMNS,
    )


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan counts and default rates by home ownership, purpose, grade, age group and income bracket."""
    variables = [*KEY_CATEGORICAL_COLUMNS, ALL]
    applications_df = with_columns(
        read_applications_with_features(spark, data_dir), **{ALL: literal(ALL)}
    )
    grouped = melt(applications_df, variables, ["default_flag"], "string").groupBy(
        "position", "value"
    )
    return grouped.agg(*named(loans="count(*)", defaults="sum(default_flag)")).select(
        *named(
            variable=value_at_position(variables),
            category="value",
            ranking=ranking("loans DESC, value NULLS LAST", ["position"]),
            loans="loans",
            share_pct=share_of_total("loans", ["position"]),
            defaults="defaults",
            default_rate=ratio("defaults", "loans"),
        )
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile borrowers by risk segment, purpose, grade, prior default, employment and high-value/high-risk cohort."""
    dimensions, label_exprs = zip(*SEGMENTATIONS)
    memberships_df = read_applications_with_features(spark, data_dir).selectExpr(
        "*", f"posexplode(array({', '.join(label_exprs)})) AS (position, segment)"
    )
    profiles_df = memberships_df.groupBy("position", "segment").agg(
        *named(
            loans="count(*)",
            default_rate="avg(default_flag)",
            avg_amount="avg(loan_amnt)",
            avg_income="avg(person_income)",
            avg_rate="avg(loan_int_rate)",
            avg_risk_score="avg(risk_score)",
        )
    )
    # Compute shares before filtering out null segments, so that the denominator covers the whole table.
    shares_df = profiles_df.selectExpr(
        f"{value_at_position(dimensions)} AS dimension",
        "segment",
        "loans",
        f"{share_of_total('loans', ['position'])} AS share_pct",
        "* EXCEPT (position, segment, loans)",
        "count(segment) OVER (PARTITION BY position) AS n_segments",
    )
    return shares_df.filter(
        "segment IS NOT NULL AND (dimension <> 'prior_default' OR n_segments = 2)"
    ).drop("n_segments")


def age_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate loan counts and default rates by age group and risk segment, with 0 for empty cells."""
    predicates = {
        name: f"risk_segment = {literal(label)}"
        for name, label in _MATRIX_COLUMNS.items()
    }
    count_exprs = {
        f"loans_{name}": f"count_if({predicate})"
        for name, predicate in predicates.items()
    }
    rate_exprs = {
        f"default_rate_{name}": f"coalesce(avg(if({predicate}, default_flag, NULL)), 0D)"
        for name, predicate in predicates.items()
    }
    known_age_df = read_applications_with_features(spark, data_dir).filter(
        "person_age IS NOT NULL"
    )
    return known_age_df.groupBy("age_group").agg(*named(**count_exprs, **rate_exprs))


def score_quartile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications in each risk score quartile. Tied scores fall in the same quartile."""
    scores_df = read_applications_with_features(spark, data_dir).select("risk_score")
    cutoffs = [
        literal(cutoff)
        for cutoff in positional_quartiles(scores_df, ["risk_score"]).get(
            "risk_score", [None] * 3
        )
    ]
    quartile_expr = " + ".join(
        ["1", *(f"int(risk_score > {cutoff})" for cutoff in cutoffs)]
    )
    counts_df = scores_df.agg(
        *named(
            n="count(*)",
            **{f"n{k}": f"count_if({quartile_expr} = {k})" for k in range(1, 5)},
        )
    )
    return counts_df.selectExpr(
        explode_structs(
            named_struct(
                quartile=str(k),
                upper_cut=f"double({cutoff})",
                loans=f"n{k}",
                share_pct=percent(f"n{k}", "n"),
            )
            for k, cutoff in enumerate([*cutoffs, "NULL"], start=1)
        )
    )


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure portfolio concentration for each categorical column using the Herfindahl index."""
    applications_df = read_table(spark, data_dir, "applications")
    return herfindahl_index(
        applications_df,
        [name for name in CONCENTRATION_COLUMNS if name in applications_df.columns],
    )
