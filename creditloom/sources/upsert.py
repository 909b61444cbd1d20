"""Batch upserts into a partitioned Parquet table with one row per key."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.functions.sql import (
    one_of,
    quote,
    named_struct,
    struct_of,
    with_columns,
)
from creditloom.operators.dedupe import latest_per_key, latest_per_repeated_key
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import union_all
from creditloom.session import run_in_parallel
from creditloom.sources import files
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import create_empty_df

PartitionValue = int | date | str

_SCHEMA_FILE = "_schema.json"
_PARTITIONS_FILE = "partitions.json"
_RECOVERED = "_RECOVERED"


class MergeReport(NamedTuple):
    """Counts of the rows inserted and replaced by a merge."""

    inserted: int
    replaced: int


@dataclass(frozen=True)
class UpsertTable:
    """A table partitioned by one of its ``keys``, which must be a non-null date, date key or period label.

    For each key, the row with the highest ``precedence`` is kept; ties keep the existing row. The result is
    therefore independent of batch boundaries, batch order and replays.

    Partition overwrites are not atomic, so the new data is first written to a staging directory. If a job fails
    during an overwrite, that directory remains and the next write completes the overwrite first.
    Concurrent writers are not supported.

    With ``keys_first``, a batch is scanned for duplicate keys before full rows are compared. This suits wide
    batches read from files, but not batches that are expensive to recompute.
    """

    output: OutputFolder
    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: str
    precedence: tuple[str, ...]
    keys_first: bool = False

    def read(self, partitions: Sequence[PartitionValue] | None = None) -> DataFrame:
        """Read the table or the given partitions with the merged schema of all batches, skipping missing partitions."""
        schema = self._stored_schema() or self.schema
        if partitions is None and self._stored_folders():
            return self.output.spark.read.schema(schema).parquet(
                self.output.path(self.name)
            )
        return self.output.read_partitions(
            self.name, schema, self.partition_by, partitions or ()
        )

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the sorted distinct partition values in ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        )

    def spans_partitions(self) -> bool:
        """Return whether at least two partitions are non-empty, reading only the first rows of each until two are found."""
        partitions = (
            dir_name.partition("=")[2] for dir_name in sorted(self._stored_folders())
        )
        non_empty_partitions = (
            partition
            for partition in partitions
            if not self.read([partition]).isEmpty()
        )
        return len(list(islice(non_empty_partitions, 2))) == 2

    def overwrite(self, batch_df: DataFrame, one_per_key: bool = False) -> DataFrame:
        """Overwrite the table with a batch and read it back. Set ``one_per_key`` to skip deduplication."""
        self.recover()
        stored_df = self.output.store(
            self.name,
            batch_df if one_per_key else self._newest(batch_df),
            self.partition_by,
        )
        self._record_columns(batch_df)
        return stored_df

    def merge(
        self, batch_df: DataFrame, checked_partition: PartitionValue | None = None
    ) -> MergeReport:
        """Upsert a batch, writing only to the partitions that change.

        New partitions are written directly. In affected existing partitions, only keys and precedence are
        compared. Partitions with only inserts are appended to, partitions with updates are rewritten, and a
        replayed batch writes no rows.

        If the caller has verified that all rows belong to one partition and have unique keys, it can pass that as
        ``checked_partition``. If the partition is new, the rows are written without deduplication or a shuffle.
        """
        self.recover()
        spark = self.output.spark
        partition_dirs = self._stored_folders()
        if (
            checked_partition is not None
            and self._folder_of(checked_partition) not in partition_dirs
        ):
            return MergeReport(
                inserted=self._copy_partition(checked_partition, batch_df), replaced=0
            )
        if not partition_dirs:
            return MergeReport(inserted=self.overwrite(batch_df).count(), replaced=0)

        affected_partitions = self.partitions_of(batch_df)
        existing_partitions = [
            partition
            for partition in affected_partitions
            if self._folder_of(partition) in partition_dirs
        ]
        new_partitions = sorted(set(affected_partitions) - set(existing_partitions))
        in_existing_partition = one_of(quote(self.partition_by), existing_partitions)
        key_expr = struct_of(self.keys)
        precedence_expr = named_struct(
            **{f"term{i}": term for i, term in enumerate(self.precedence)}
        )
        existing_keys_df = self.read(existing_partitions).selectExpr(
            f"{key_expr} AS _key", f"{precedence_expr} AS _stored"
        )
        latest_df = with_columns(
            latest_per_key(
                batch_df.filter(in_existing_partition), self.keys, self.precedence
            ),
            _key=key_expr,
        )
        changes_df = (
            latest_df.join(existing_keys_df, "_key", "left")
            .filter(f"_stored IS NULL OR {precedence_expr} > _stored")
            .drop("_key")
        )
        self._record_columns(batch_df)
        with files.staging_folder(spark, self._staging) as staging_dir:
            # The batch may be derived from this table, so materialize it before overwriting any existing files.
            staged_df, new_partition_row_count = run_in_parallel(
                spark,
                lambda: _staged(
                    with_columns(changes_df, _stored="_stored IS NOT NULL"),
                    f"{staging_dir}/winners",
                ),
                lambda: self._add_partitions(
                    new_partitions, batch_df.filter(f"NOT {in_existing_partition}")
                ),
            )
            change_counts = (
                staged_df.groupBy(self.partition_by, "_stored").count().collect()
            )
            updated_partitions = sorted(
                partition for partition, is_update, _ in change_counts if is_update
            )
            upserts_df = staged_df.drop("_stored")
            in_updated_partition = one_of(quote(self.partition_by), updated_partitions)
            if updated_partitions:
                updated_keys_df = staged_df.filter("_stored").selectExpr(
                    f"{key_expr} AS _key", "_stored"
                )
                unchanged_df = lookup_join(
                    with_columns(self.read(updated_partitions), _key=key_expr),
                    updated_keys_df,
                    ["_key"],
                )
                unchanged_df = unchanged_df.filter("_stored IS NULL").drop(
                    "_key", "_stored"
                )
                self._rewrite(
                    staging_dir,
                    updated_partitions,
                    union_all([unchanged_df, upserts_df.filter(in_updated_partition)]),
                )
            if {partition for partition, *_ in change_counts} - set(updated_partitions):
                self.output.append(
                    self.name,
                    upserts_df.filter(f"NOT {in_updated_partition}"),
                    self.partition_by,
                )
        inserted_count, replaced_count = (
            sum(
                count
                for _, is_update, count in change_counts
                if is_update == update_flag
            )
            for update_flag in (False, True)
        )
        return MergeReport(new_partition_row_count + inserted_count, replaced_count)

    def replace_where(
        self, partitions: Sequence[PartitionValue], condition: str, rows: DataFrame
    ) -> None:
        """Within ``partitions``, replace the existing rows matching ``condition`` with ``rows`` and keep the rest."""
        self.recover()
        unchanged_df = self.read(partitions).filter(f"({condition}) IS NOT TRUE")
        with files.staging_folder(self.output.spark, self._staging) as staging_dir:
            self._record_columns(rows)
            self._rewrite(staging_dir, partitions, union_all([rows, unchanged_df]))

    def recover(self) -> None:
        """Complete any interrupted partition overwrite from its staged data."""
        spark = self.output.spark
        for staging_dir in (
            f"{self._staging}/{entry}" for entry in files.list_dir(spark, self._staging)
        ):
            if files.is_complete(spark, f"{staging_dir}/rows") and not files.exists(
                spark, f"{staging_dir}/{_RECOVERED}"
            ):
                self._publish(staging_dir, spark.read.parquet(f"{staging_dir}/rows"))
                files.write_text(spark, f"{staging_dir}/{_RECOVERED}", "")

    def _newest(self, batch_df: DataFrame) -> DataFrame:
        if self.keys_first:
            return latest_per_repeated_key(batch_df, self.keys, self.precedence).rows
        return latest_per_key(batch_df, self.keys, self.precedence)

    def _add_partitions(
        self, partitions: Sequence[PartitionValue], rows: DataFrame
    ) -> int:
        """Deduplicate and append the rows of new partitions, and return the number of rows written."""
        if not partitions:
            return 0
        self.output.append(self.name, self._newest(rows), self.partition_by)
        return self.read(partitions).count()

    def _copy_partition(self, partition: PartitionValue, rows: DataFrame) -> int:
        """Write a new partition and return its row count. If interrupted, the next merge inserts the missing rows."""
        self._record_columns(rows)
        partition_dir = f"{self.name}/{self._folder_of(partition)}"
        _, counts = self.output.store_counted(
            partition_dir, rows.drop(self.partition_by), rows="true"
        )
        return counts["rows"]

    def _rewrite(
        self, staging_dir: str, partitions: Sequence[PartitionValue], rows: DataFrame
    ) -> None:
        target_dirs = sorted(map(self._folder_of, partitions))
        files.write_text(
            self.output.spark,
            f"{staging_dir}/{_PARTITIONS_FILE}",
            json.dumps(target_dirs),
        )
        self._publish(staging_dir, _staged(rows, f"{staging_dir}/rows"))

    def _publish(self, staging_dir: str, rows: DataFrame) -> None:
        self.output.replace_partitions(self.name, rows, self.partition_by)
        target_dirs = set(
            json.loads(
                files.read_text(self.output.spark, f"{staging_dir}/{_PARTITIONS_FILE}")
            )
        )
        for stale_dir in (target_dirs & self._stored_folders()) - set(
            map(self._folder_of, self.partitions_of(rows))
        ):
            self.output.write(
                f"{self.name}/{stale_dir}", rows.drop(self.partition_by).limit(0)
            )

    def _record_columns(self, rows: DataFrame) -> None:
        """Save the merged schema of all batches in a sidecar file, so reads need not open every file to infer it."""
        spark = self.output.spark
        stored_schema = self._stored_schema()
        merged_schema = (
            union_all([create_empty_df(spark, stored_schema), rows])
            if stored_schema
            else rows
        ).schema.toNullable()
        if merged_schema != stored_schema:
            files.write_text(
                spark,
                self.output.path(f"{self.name}/{_SCHEMA_FILE}"),
                merged_schema.json(),
            )

    def _stored_schema(self) -> StructType | None:
        spark = self.output.spark
        path = self.output.path(f"{self.name}/{_SCHEMA_FILE}")
        schema_json = files.exists(spark, path) and files.read_text(spark, path)
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    @property
    def _staging(self) -> str:
        return self.output.path(f"_staging/{self.name}")

    def _folder_of(self, partition: PartitionValue) -> str:
        return f"{self.partition_by}={partition}"

    def _stored_folders(self) -> set[str]:
        entries = files.list_dir(self.output.spark, self.output.path(self.name))
        return {entry for entry in entries if entry.startswith(f"{self.partition_by}=")}


def _staged(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
