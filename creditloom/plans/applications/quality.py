"""Data quality checks and target column discovery for incoming applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import CORE_COLUMNS, GRADES
from creditloom.functions.numeric import percent
from creditloom.functions.sql import one_of
from creditloom.operators.profiling import frequent_values
from creditloom.operators.rules import (
    Completeness,
    InDomain,
    InRange,
    Rule,
    check_rules,
)
from creditloom.sources.tables import read_table

APPLICATION_RULES = (
    *(Completeness(name, min_pct=95) for name in CORE_COLUMNS),
    InRange("person_age", 18, 90),
    InRange("loan_int_rate", 0, 60),
    InRange("loan_percent_income", 0, 100),
    InDomain("loan_grade", GRADES),
    InDomain("cb_person_default_on_file", ("Y", "N")),
    InDomain("person_home_ownership", ("RENT", "OWN", "MORTGAGE", "OTHER")),
    InDomain(
        "loan_intent",
        (
            "PERSONAL",
            "EDUCATION",
            "MEDICAL",
            "VENTURE",
            "HOMEIMPROVEMENT",
            "DEBTCONSOLIDATION",
        ),
    ),
)

# Column name keywords that strongly (primary) or weakly (secondary) suggest a risk target.
PRIMARY_TARGET_KEYWORDS = ("default", "status", "class", "target")
SECONDARY_TARGET_KEYWORDS = ("risk", "loan")


def quality_rule_report(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = APPLICATION_RULES
) -> DataFrame:
    """Validate the applications against completeness, range and allowed-value rules, returning one row per rule."""
    return check_rules(read_table(spark, data_dir, "applications"), rules).selectExpr(
        "kind AS rule_type",
        "column_names AS column_name",
        "n_rows",
        "violations",
        f"{percent('n_rows - violations', 'n_rows')} AS ok_pct",
        "passed",
        "min(passed) OVER () AS all_passed",
    )


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range and most frequent values of application columns whose names suggest a risk target."""
    applications_df = read_table(spark, data_dir, "applications")

    def find_matching_columns(keywords: Sequence[str]) -> list[str]:
        return [
            name
            for name in applications_df.columns
            if any(keyword in name.lower() for keyword in keywords)
        ]

    profile_df = frequent_values(
        applications_df,
        find_matching_columns(PRIMARY_TARGET_KEYWORDS + SECONDARY_TARGET_KEYWORDS),
    )
    is_primary = one_of("column_name", find_matching_columns(PRIMARY_TARGET_KEYWORDS))
    return profile_df.selectExpr(
        "column_name",
        "ranking",
        f"{is_primary} AS is_primary",
        "* EXCEPT (column_name, ranking)",
    )
