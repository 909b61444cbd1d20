"""Daily snapshot history with one row per date and loan, handling duplicate and late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numeric import ratio, total
from creditloom.functions.sql import literal, named, named_struct, with_columns
from creditloom.functions.windows import running_sum
from creditloom.operators.dedupe import latest_per_key, prefer_smallest
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import SNAPSHOT_FEED_SCHEMA
from creditloom.sources.tables import read_table
from creditloom.sources.upsert import UpsertTable, MergeReport

HISTORY_KEY = ("snapshot_date", "loan_id")
DEDUP_ORDER = ("processing_timestamp", prefer_smallest("row_id"))
HAS_KEY = "snapshot_date IS NOT NULL AND loan_id IS NOT NULL AND loan_id <> ''"

# Each lifecycle date is the date of the loan's first snapshot that meets the condition.
LIFECYCLE_CONDITIONS = {
    "origination_date": "true",
    "default_date": "default_flag = 1",
    "closure_date": "status_final = 'Closed'",
}
_STATE_COLUMNS = (
    "row_id",
    "processing_timestamp",
    "default_flag",
    "status_final",
    "loan_amnt",
)
_MOVEMENT_CONDITIONS = dict(
    zip(("new_loans", "new_defaults", "new_closures"), LIFECYCLE_CONDITIONS.values())
)


def history_table(output: OutputFolder) -> UpsertTable:
    """Return the history table, partitioned by snapshot date."""
    return UpsertTable(
        output,
        "snapshot_history",
        SNAPSHOT_FEED_SCHEMA,
        HISTORY_KEY,
        "snapshot_date",
        DEDUP_ORDER,
    )


def merge_delivery(
    output: OutputFolder, incoming: DataFrame, batch_id: str
) -> MergeReport:
    """Upsert incoming snapshot rows into the history, and quarantine those without a date or loan ID."""
    reason = "if(snapshot_date IS NULL, 'missing_date', 'missing_loan_id')"
    missing_key_rows = with_columns(incoming.filter(f"NOT ({HAS_KEY})"), reason=reason)
    report, _ = run_in_parallel(
        output.spark,
        lambda: history_table(output).merge(incoming.filter(HAS_KEY)),
        lambda: output.quarantine("snapshots", missing_key_rows, batch_id),
    )
    return report


def with_lifecycle_dates(history: DataFrame, has_multiple_dates: bool) -> DataFrame:
    """Derive each loan's origination, default and closure dates from all its snapshots.

    Existing dates are kept if the loan has no such event, or if ``has_multiple_dates`` is false, since a single date
    shows no transitions. Dates are aggregated per loan and joined back, so filters on the result still prune partitions.
    """
    first_date_exprs = {
        name: f"min(snapshot_date) FILTER (WHERE {condition})"
        for name, condition in LIFECYCLE_CONDITIONS.items()
    }
    lifecycle_dates = history.groupBy("loan_id").agg(
        *named(_first=named_struct(**first_date_exprs))
    )
    date_exprs = (
        {name: f"coalesce(_first.{name}, {name})" for name in LIFECYCLE_CONDITIONS}
        if has_multiple_dates
        else {}
    )
    return with_columns(
        history.join(lifecycle_dates, "loan_id", "left"), **date_exprs
    ).drop("_first")


def read_history(output: OutputFolder) -> DataFrame:
    """Read the full history with lifecycle dates. The result is empty if nothing has been merged yet.

    The dates are derived at read time, so a late correction rewrites one partition instead of all that contain the loan.
    """
    table = history_table(output)
    return with_lifecycle_dates(table.read(), table.spans_partitions())


def read_history_for_date(output: OutputFolder, snapshot_date: date) -> DataFrame:
    """Filter ``read_history`` to one date. Other partitions are scanned only for the columns that lifecycle dates need."""
    return read_history(output).filter(f"snapshot_date = {literal(snapshot_date)}")


def history_overview(output: OutputFolder) -> DataFrame:
    """Return the key, status and lifecycle columns of the history table."""
    return read_history(output).selectExpr(
        *HISTORY_KEY, *_STATE_COLUMNS, "batch_id", *LIFECYCLE_CONDITIONS
    )


def daily_movement(history: DataFrame) -> DataFrame:
    """Aggregate loan count, exposure, default rate and new loans, defaults and closures by snapshot date."""
    event_flags = {
        name: f"snapshot_date = {_first_event_date(condition)}"
        for name, condition in _MOVEMENT_CONDITIONS.items()
    }
    events = with_columns(history, **event_flags)
    daily_metrics = events.groupBy("snapshot_date").agg(
        *named(
            loans="count(*)",
            exposure=total("loan_amnt"),
            default_rate=ratio("count_if(default_flag = 1)", "count(*)"),
            **{name: f"count_if({name})" for name in _MOVEMENT_CONDITIONS},
        )
    )
    month_partition = ["trunc(snapshot_date, 'month')"]
    return with_columns(
        daily_metrics,
        **{
            f"{name}_mtd": running_sum(name, "snapshot_date", month_partition)
            for name in _MOVEMENT_CONDITIONS
        },
    )


def snapshot_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the snapshot feed into the history table, and return the history with each loan's lifecycle dates."""
    output = OutputFolder(spark, output_dir)
    report = merge_delivery(
        output, read_table(spark, data_dir, "snapshot_feed"), settings.batch_id
    )
    output.report(f"snapshot_merge_{settings.stamp}", report._asdict())
    return history_overview(output)


def snapshot_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date portfolio movement: new loans, defaults and closures."""
    feed = read_table(spark, data_dir, "snapshot_feed").filter(HAS_KEY)
    return daily_movement(
        latest_per_key(
            feed.selectExpr(*HISTORY_KEY, *_STATE_COLUMNS), HISTORY_KEY, DEDUP_ORDER
        )
    )


def _first_event_date(condition: str) -> str:
    return f"min(if({condition}, snapshot_date, NULL)) OVER (PARTITION BY loan_id)"
