"""Quarterly run-off stress test of performing loans and credit lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import GRADE_LGD, UNKNOWN_GRADE_LGD
from creditloom.features.credit_lines import (
    IS_REVOLVING,
    deduplicate_statements,
    with_exposure,
)
from creditloom.functions.bands import UNKNOWN
from creditloom.functions.numeric import clip, ratio
from creditloom.functions.sql import (
    holds,
    literal,
    map_lookup,
    named,
    one_of,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.functions.windows import grand_total, running_sum
from creditloom.operators.dedupe import latest_per_key
from creditloom.plans.regulatory.impairment import open_positions
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources import files
from creditloom.sources.tables import read_table, read_tables, get_table_path

# Weight of the prior, in statements, used to shrink each grade's default rate toward the overall rate.
PRIOR_STATEMENTS = 50


@dataclass(frozen=True)
class Scenario:
    """A macroeconomic scenario expressed as shocks to the risk parameters.

    ``odds_by_year`` multiplies the odds of default in each year. ``lgd_add_on`` is added to the LGD, and
    ``drawdown`` interpolates between a credit line's typical (0) and stressed (1) conversion factors.
    """

    name: str
    odds_by_year: tuple[float, ...]
    lgd_add_on: float
    drawdown: float


# Illustrative severities: a recession that peaks in its second year. Replace them with the regulator's scenarios.
SCENARIOS = (
    Scenario("baseline", (1.0, 1.0, 1.0), lgd_add_on=0.0, drawdown=0.0),
    Scenario("adverse", (1.5, 2.0, 1.5), lgd_add_on=0.05, drawdown=0.5),
    Scenario("severely_adverse", (2.0, 3.5, 2.5), lgd_add_on=0.15, drawdown=1.0),
)


@dataclass(frozen=True)
class Sensitivities:
    """Sensitivities of the risk parameters to macroeconomic variables. The values are illustrative; estimate your own.

    The log-odds of default rise with each point of unemployment and each percent of GDP decline. LGD rises with
    each percent of the largest house price decline, and drawdown with each point of peak unemployment.
    """

    odds_per_unemployment: float = 0.15
    odds_per_lost_output: float = 0.05
    lgd_per_house_price_fall: float = 0.006
    drawdown_per_unemployment: float = 0.2


def build_scenarios(
    macro_paths: DataFrame, sensitivities: Sensitivities = Sensitivities()
) -> list[Scenario]:
    """Build scenarios from quarterly changes in unemployment, GDP and house prices relative to current levels."""
    log_odds = f"{sensitivities.odds_per_unemployment} * unemployment_change - {sensitivities.odds_per_lost_output} * gdp_change"
    yearly_shocks = macro_paths.groupBy(
        "scenario", *named(year="(quarter_no - 1) div 4")
    ).agg(
        *named(
            odds=f"avg(exp({log_odds}))",
            fall="max(-house_price_change)",
            peak="max(unemployment_change)",
        )
    )
    severities = yearly_shocks.groupBy("scenario").agg(
        *named(
            odds="sort_array(collect_list(struct(year, odds))).odds",
            lgd_add_on=clip(
                f"{sensitivities.lgd_per_house_price_fall} * max(fall)", 0.0, 1.0
            ),
            drawdown=clip(
                f"{sensitivities.drawdown_per_unemployment} * max(peak)", 0.0, 1.0
            ),
        )
    )
    return [
        Scenario(name, tuple(odds), *rest)
        for name, odds, *rest in sorted(severities.collect())
    ]


def loan_pools(loans: DataFrame, as_of: date) -> DataFrame:
    """Pool performing loans by PD and remaining term, with an exposure-weighted LGD per pool.

    A missing PD is imputed with the portfolio's exposure-weighted mean, and a missing LGD with ``UNKNOWN_GRADE_LGD``.
    """
    performing = open_positions(loans, as_of).filter(
        f"estado_prestamo <> 'DEFAULT' AND NOT {holds('en_default')}"
    )
    pools = performing.groupBy(
        *named(
            pd="double(if(probabilidad_default BETWEEN 0 AND 1, probabilidad_default, NULL))",
            months_left="greatest(plazo_restante, 1)",
        )
    )
    exposure = "double(greatest(coalesce(exposicion_en_default, saldo_pendiente), 0))"
    lgd = f"if(perdida_dado_default BETWEEN 0 AND 1, double(perdida_dado_default), {literal(UNKNOWN_GRADE_LGD)})"
    pool_totals = pools.agg(
        *named(
            exposure=f"sum({exposure})",
            stale=f"sum(if(is_stale, {exposure}, 0D))",
            lgd=ratio(f"sum({lgd} * {exposure})", f"sum({exposure})"),
        )
    )
    mean_pd = pool_totals.selectExpr(
        ratio("sum(pd * exposure)", "sum(if(pd IS NULL, NULL, exposure))")
    ).scalar()
    return pool_totals.withColumn("mean_pd", mean_pd).selectExpr(
        *("'loans' AS portfolio", "coalesce(pd, mean_pd) AS pd", "lgd", "months_left"),
        *("exposure", "stale", "0D AS extra_drawing"),
    )


def credit_line_pools(credit_lines: DataFrame, as_of: date) -> DataFrame:
    """Pool credit lines with a statement in the last three months by grade. Credit lines do not amortise.

    A grade's PD is the smoothed 12-month default rate of its statements that are at least a year old.
    """
    as_of_literal = literal(as_of)
    grade = f"if({one_of('grade', GRADE_LGD)}, grade, '{UNKNOWN}')"
    graded = with_columns(
        credit_lines.filter(f"statement_date <= {as_of_literal}"), grade=grade
    )
    seasoned_statements = deduplicate_statements(
        graded.filter(f"statement_date <= add_months({as_of_literal}, -12)")
    )
    default_counts = seasoned_statements.groupBy("grade").agg(
        *named(statements="count(*)", defaults="count(ead_ratio)")
    )

    def build_exposure_expr(ead_column: str) -> str:
        return f"greatest(coalesce(if({IS_REVOLVING}, {ead_column}, NULL), current_balance), 0D)"

    recent_statements = with_exposure(
        graded.filter(f"statement_date > add_months({as_of_literal}, -3)")
    ).selectExpr(
        "account_id",
        "statement_date",
        "grade",
        f"{build_exposure_expr('ead_typical')} AS typical",
        f"{build_exposure_expr('ead_stressed')} AS stressed",
    )
    pools = latest_per_key(
        recent_statements, ["account_id"], ["statement_date"]
    ).groupBy("grade")
    exposures = pools.agg(
        *named(exposure="sum(typical)", extra_drawing="sum(stressed - typical)")
    )
    grade_stats = exposures.join(default_counts, "grade", "full")
    overall_pd = ratio(grand_total("defaults"), grand_total("statements"))
    smoothed_pd = ratio(
        f"coalesce(defaults, 0) + {PRIOR_STATEMENTS} * {overall_pd}",
        f"coalesce(statements, 0) + {PRIOR_STATEMENTS}",
    )
    rated_pools = grade_stats.selectExpr(
        *(
            "'credit_lines' AS portfolio",
            f"{smoothed_pd} AS pd",
            f"{map_lookup('grade', GRADE_LGD, UNKNOWN_GRADE_LGD)} AS lgd",
        ),
        *("int(NULL) AS months_left", "exposure", "0D AS stale", "extra_drawing"),
    )
    return rated_pools.filter("exposure IS NOT NULL")


def project_losses(
    pools: DataFrame, as_of: date, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Project opening performing exposure, defaulted exposure and loss per scenario, portfolio and quarter.

    Assumes no new originations. Only the pools are exploded per quarter, and their number does not grow with the
    portfolio. ``stale_share`` is the fraction of current exposure that comes from stale positions.
    """
    exploded_scenarios = explode_structs(
        named_struct(
            scenario=literal(scenario.name),
            odds=literal(scenario.odds_by_year),
            lgd_add_on=literal(scenario.lgd_add_on),
            drawdown=literal(scenario.drawdown),
        )
        for scenario in scenarios
    )
    stressed_pools = with_columns(
        pools.selectExpr("*", exploded_scenarios),
        survival="transform(odds, factor -> pow((1 - pd) / (1 - pd + factor * pd), 0.25))",
        opening="exposure + drawdown * extra_drawing",
    )
    quarterly_pools = with_columns(
        stressed_pools, passed="explode(sequence(0, 4 * size(odds) - 1))"
    )
    cumulative_survival = "aggregate(sequence(0, passed), 1D, (share, q) -> if(q < passed, share * survival[int(q div 4)], share))"
    outstanding_share = (
        "if(months_left IS NULL, 1D, greatest(1 - 3 * passed / months_left, 0D))"
    )
    quarterly_pools = with_columns(
        quarterly_pools,
        performing=f"opening * {cumulative_survival} * {outstanding_share}",
        hazard="1 - survival[int(passed div 4)]",
    )
    totals = quarterly_pools.groupBy(
        "scenario", "portfolio", *named(quarter_no="passed + 1")
    ).agg(
        *named(
            opening="sum(opening)",
            stale="sum(stale)",
            performing_exposure="sum(performing)",
            defaulted_exposure="sum(performing * hazard)",
            loss="sum(performing * hazard * least(lgd + lgd_add_on, 1D))",
        )
    )
    cumulative_loss = running_sum("loss", "quarter_no", ["scenario", "portfolio"])
    return totals.selectExpr(
        "scenario",
        "portfolio",
        "quarter_no",
        f"last_day(add_months({literal(as_of)}, 3 * quarter_no)) AS quarter_end",
        "performing_exposure",
        "defaulted_exposure",
        "loss",
        f"{cumulative_loss} AS cumulative_loss",
        f"{ratio(cumulative_loss, 'opening')} AS cumulative_loss_rate",
        f"{ratio('stale', 'opening')} AS stale_share",
    )


def macro_stress_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project exposure and losses over three years under baseline, adverse and severely adverse scenarios.

    Scenarios are built from the ``macro_scenarios`` table, falling back to ``SCENARIOS`` if it is missing or empty.
    """
    loans, credit_lines = read_tables(spark, data_dir, "fact_prestamos", "credit_lines")
    as_of = settings.business_date
    scenarios = SCENARIOS
    if files.exists(spark, get_table_path(data_dir, "macro_scenarios")):
        scenarios = (
            build_scenarios(read_table(spark, data_dir, "macro_scenarios")) or SCENARIOS
        )
    return project_losses(
        loan_pools(loans, as_of).unionByName(credit_line_pools(credit_lines, as_of)),
        as_of,
        scenarios,
    )
