"""The output directory for a job's tables, rejected rows and reports."""

import json
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from creditloom.functions.sql import named, quote
from creditloom.session import input_bytes, create_scratch_dir
from creditloom.sources import files
from creditloom.sources.tables import create_empty_df

SMALL_DELIVERY_BYTES = 16 * 2**20


def partitioned_writer(df: DataFrame, partition_by: str) -> DataFrameWriter:
    """Return a writer that produces few files per partition while splitting large partitions across tasks.

    For small inputs, opening files dominates the write cost. Rebalancing would send all the files to a single
    task, so these inputs are repartitioned across all cores instead.
    """
    if input_bytes(df) <= SMALL_DELIVERY_BYTES:
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    else:
        repartitioned_df = df.hint("rebalance", partition_by)
    return repartitioned_df.write.partitionBy(partition_by)


class OutputFolder:
    """Named outputs under a root directory, which defaults to a new shared scratch directory.

    Writes only overwrite the named output. The root and its other contents are left unchanged.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(
                f"{name!r} does not name an entry inside the output folder"
            )
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` skips schema inference and allows the table to be empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*map(quote, schema.names))
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(name, schema)
            if files.exists(self.spark, self.path(name))
            else create_empty_df(self.spark, schema)
        )

    def read_partitions(
        self, name: str, schema: StructType, partition_by: str, values: Iterable[object]
    ) -> DataFrame:
        """Read the given partitions without listing files in the others. Missing partitions are skipped."""
        base_path = self.path(name)
        partition_dirs = sorted(
            {f"{partition_by}={value}" for value in values}
            & set(files.list_dir(self.spark, base_path))
        )
        if not partition_dirs:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{dir_name}" for dir_name in partition_dirs))
        )

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite an entire table."""
        writer = partitioned_writer(df, partition_by) if partition_by else df.write
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name)
        )

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an entire table and read it back, so downstream steps do not recompute it."""
        self.write(name, df, partition_by)
        return self.read(name, df.schema)

    def store_counted(
        self, name: str, df: DataFrame, /, **conditions: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like ``store``, but also count the rows matching each named condition during the write."""
        count_exprs = {
            key: f"count_if({condition})" for key, condition in conditions.items()
        }
        observation = Observation()
        stored_df = self.store(name, df.observe(observation, *named(**count_exprs)))
        return stored_df, observation.get

    def store_split(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Like ``store``, but partition by a low-cardinality column without a shuffle."""
        self._write_split(name, df, partition_by)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Append rows to a partitioned table without rewriting existing files."""
        partitioned_writer(df, partition_by).mode("append").parquet(self.path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, file_format: str = "parquet"
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = partitioned_writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").format(file_format).save(self.path(name))

    def quarantine(self, name: str, rejected_df: DataFrame, batch: str) -> None:
        """Write rejected rows to ``errors/``, partitioned by batch and ``reason``. A rerun overwrites only its batch."""
        self._write_split(f"errors/{name}/batch={batch}", rejected_df, "reason")

    def store_quarantined(
        self, name: str, rejected_df: DataFrame, batch: str
    ) -> DataFrame:
        """Write rejected rows with ``quarantine`` and read them back."""
        self.quarantine(name, rejected_df, batch)
        return self.read(f"errors/{name}/batch={batch}", rejected_df.schema)

    def report(self, name: str, content: Mapping[str, Any]) -> None:
        """Write a small nested report as ``reports/<name>.json``."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
        files.write_text(self.spark, self.path(f"reports/{name}.json"), text)

    def next_version(self, name: str) -> str:
        """Return the output name of the next unused version of ``name``."""
        latest_version = max(
            (
                int(version[1:])
                for version in files.list_versions(self.spark, self.path(name))
            ),
            default=0,
        )
        return f"{name}/v{latest_version + 1:06d}"

    def complete_versions(self, name: str) -> Iterator[str]:
        """Iterate over the output names of the complete versions of ``name``, newest first."""
        return (
            f"{name}/{version}"
            for version in files.iter_complete_versions(self.spark, self.path(name))
        )

    def current_version(self, name: str) -> str | None:
        """Return the output name of the latest complete version of ``name``, or ``None`` if there is none."""
        return next(self.complete_versions(name), None)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write and return the next version of a table. Readers see the previous one until the write completes."""
        return self.store(self.next_version(name), df)

    def published(self, name: str) -> DataFrame | None:
        """Read the current version of a table written by ``publish``, or return ``None`` if there is none."""
        version = self.current_version(name)
        return self.read(version) if version else None

    def _write_split(self, name: str, df: DataFrame, partition_by: str) -> None:
        writer = df.write.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path(name))
