"""Resumable monthly pipeline, from raw applications to the dashboard extract."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal, named_struct, explode_structs
from creditloom.plans.applications.analysis import publish_analysis
from creditloom.plans.applications.cleaning import CLEAN_TABLE, etl_clean_applications
from creditloom.plans.modelling.training import pd_train
from creditloom.plans.regulatory.reports import bi_extract
from creditloom.plans.warehouse.facts import LOAN_KEY, loan_fact_incremental_merge
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources import files
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import BIGINT, INT, TEXT, layout
from creditloom.sources.tables import read_table

RUN_LOG_SCHEMA = layout(
    phase_no=INT, phase=TEXT, rows_in=BIGINT, rows_out=BIGINT, status=TEXT
)


class PhaseError(RuntimeError):
    """Raised when a phase's output row count differs from the expected count."""


@dataclass(frozen=True)
class Phase:
    """A job that returns its main output as stored, and a function deriving the expected row count from its input."""

    name: str
    table: str
    job: Callable[[SparkSession, str, str, Settings], DataFrame]
    expected_rows: Callable[[DataFrame], int] = lambda df: df.count()


def _analyse_clean_table(
    spark: SparkSession, _: str, output_dir: str, settings: Settings
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    return publish_analysis(output.read(CLEAN_TABLE), output, settings)


def _count_loan_dates(loans: DataFrame) -> int:
    return loans.select(*LOAN_KEY).distinct().count()


PHASES = (
    Phase("etl", "applications", etl_clean_applications),
    Phase("analysis", "applications", _analyse_clean_table, lambda _: 1),
    Phase(
        "warehouse", "fact_prestamos", loan_fact_incremental_merge, _count_loan_dates
    ),
    Phase("model", "loan_tape", pd_train),
    Phase("extract", "scored_loans", bi_extract),
)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    phases: Sequence[Phase] = PHASES,
) -> DataFrame:
    """Run cleaning, analysis, warehouse load, model training and dashboard export in order, and return the run log.

    A phase is logged only after its output is validated. A restart with the same output directory and run
    timestamp skips the logged phases and reruns the interrupted one.
    """
    output = OutputFolder(spark, output_dir)
    log_path = f"run_log/run={settings.stamp}"
    for phase_no, phase in enumerate(phases, start=1):
        entry_path = f"{log_path}/phase_no={phase_no}"
        if not files.is_complete(spark, output.path(entry_path)):
            output.write(entry_path, _run_phase(phase, data_dir, output, settings))
    return output.read(log_path, RUN_LOG_SCHEMA).orderBy("phase_no")


def _run_phase(
    phase: Phase, data_dir: str, output: OutputFolder, settings: Settings
) -> DataFrame:
    spark = output.spark
    input_df = read_table(spark, data_dir, phase.table)
    rows_in, expected_rows, rows_out = run_in_parallel(
        spark,
        input_df.count,
        lambda: phase.expected_rows(input_df),
        lambda: phase.job(spark, data_dir, output.root, settings).count(),
    )
    if rows_out != expected_rows:
        raise PhaseError(
            f"phase {phase.name} wrote {rows_out} rows where {expected_rows} were expected"
        )
    log_entry = named_struct(
        phase=literal(phase.name),
        rows_in=f"{rows_in}L",
        rows_out=f"{rows_out}L",
        status="'done'",
    )
    return spark.sql(f"SELECT {explode_structs([log_entry])}")
