"""Streaming ingestion of Parquet files from a directory."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditloom.settings import Streams
from creditloom.sources import files
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import get_table_path

# By default Spark ignores files over a week older than the newest one seen, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Arrivals:
    """Source path, batch size and trigger interval for a file stream.

    If ``interval`` (e.g. ``"5 minutes"``) is not set, the stream processes all available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def of(cls, data_dir: str, table: str, stream_settings: Streams) -> "Arrivals":
        """Build the source configuration for an input table from the streaming settings."""
        return cls(
            get_table_path(data_dir, table),
            stream_settings.files_per_batch,
            stream_settings.interval,
        )


def follow(
    arrivals: Arrivals,
    schema: StructType,
    output: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its ID to ``process_batch``, resuming from checkpoint ``name``."""
    reader = output.spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if arrivals.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", arrivals.files_per_batch)
    trigger = (
        {"processingTime": arrivals.interval}
        if arrivals.interval
        else {"availableNow": True}
    )
    source_path = (
        _to_glob_pattern(arrivals.path)
        if files.is_file(output.spark, arrivals.path)
        else arrivals.path
    )
    writer = reader.parquet(source_path).writeStream.option(
        "checkpointLocation", output.path(f"_streams/{name}")
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _to_glob_pattern(file_path: str) -> str:
    """Return a glob matching only ``file_path``, since Spark's file source requires a directory or a glob."""
    return re.sub(r"([^/]+)$", r"{\1}", file_path)
