"""Helpers for running vectorised Python functions over Arrow batches in size-bounded chunks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.sql import quote
from creditloom.llm.arrays import lengths_to_bounds, run_bounds
from creditloom.session import create_scratch_dir
from creditloom.sources import files

CHUNK_BYTES = 2**19
CHUNK_ROWS = 1024

# Column-oriented output, where each column is a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]

_ARCHIVE = "creditloom-tasks.zip"
_SHIP_LOCK = threading.Lock()


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(quote(name)).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def annotate(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_scale: int = 1,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``func`` to chunks of ``text_col``.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    result_col = temp_column_name()

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            _batch(func(chunk), arrow_schema).to_struct_array()
            for chunk in text_chunks(texts, chunk_scale)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    result_df = df.withColumn(
        result_col,
        F.arrow_udf(process_texts, spark_schema).asNondeterministic()(
            sanitized_text(text_col)
        ),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition."""
    _ship_package(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, Sequence[int]], Columns],
    schema: str | StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch along with its group offsets.

    The caller must bound the group size. ``key`` must be a non-null integer column. If ``tasks`` is set, keys are
    assigned round-robin to that many partitions, which avoids skew when groups are few and expensive.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            yield func(batch, run_bounds(batch[key].to_numpy()))

    partitioned_df = (
        df.repartitionById(tasks, (F.col(key) % tasks).cast("int"))
        if tasks
        else df.repartition(key)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order_by), process_partition, schema
    )


def text_chunks(texts: pa.Array, scale: int = 1) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each about ``scale * CHUNK_BYTES`` bytes and at most ``scale * CHUNK_ROWS`` rows."""
    texts = texts.cast(pa.string())
    weights = pc.binary_length(texts).to_numpy().clip(min=CHUNK_BYTES // CHUNK_ROWS)
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(weights)[:-1] // (scale * CHUNK_BYTES))
    ):
        yield texts[start:stop]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        if last_group_start := run_bounds(batch[key].to_numpy())[-2]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, where module-level caches persist across tasks."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was loaded from an archive that the executors already have.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_dir(spark)}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
