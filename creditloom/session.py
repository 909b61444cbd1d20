"""Spark session setup, shared scratch directories and parallel execution of independent actions."""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which generated code for wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. Jobs also run on any user-provided session."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = f"{_checkpoint_root(spark).rstrip('/')}/creditloom-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder under ``spark.checkpoint.dir`` for large tables that are needed only within the block."""
    with files.staging_folder(spark, create_scratch_dir(spark)) as temp_dir:
        yield temp_dir


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory if all executors can access it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/scratch"


def materialize(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``directory`` (a new scratch directory by default) and read it back.

    Unlike a cache, the result survives executor loss, has a known size and supports column pruning.
    """
    path = f"{directory or create_scratch_dir(df.sparkSession)}/table"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_dir(df.sparkSession))
    return df.checkpoint()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` from plan statistics, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
