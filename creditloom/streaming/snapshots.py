"""Streaming upserts of branch office snapshots into the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.plans.snapshots.history import history_overview, merge_delivery
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import SNAPSHOT_FEED_SCHEMA
from creditloom.streaming.arrivals import Arrivals, follow


def start_snapshot_upsert(arrivals: Arrivals, output: OutputFolder) -> StreamingQuery:
    """Upsert each micro-batch of snapshot rows into the history, using the same merge logic as a batch load."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_delivery(output, batch_df, f"stream_{batch_id}")

    return follow(
        arrivals, SNAPSHOT_FEED_SCHEMA, output, "snapshot_upsert", upsert_batch
    )


def stream_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the snapshot files that have arrived since the last run and return the history."""
    output = OutputFolder(spark, output_dir)
    start_snapshot_upsert(
        Arrivals.of(data_dir, "snapshot_feed", settings.streams), output
    ).awaitTermination()
    return history_overview(output)
