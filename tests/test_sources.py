"""Tests for file I/O: CSV extracts, versioned tables, upserts and failure recovery."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from creditloom.session import run_in_parallel, materialize, create_scratch_dir
from creditloom.sources import upsert
from creditloom.sources.extract import read_extract, write_extract
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, layout
from creditloom.sources.tables import (
    TableValidationError,
    conform_to_schema,
    require_columns,
)
from creditloom.sources.upsert import UpsertTable
from tests.helpers import list_parquet_files, create_df, rows

LOANS_SCHEMA = layout(amount=DOUBLE, title=TEXT, issued=DATE, term=BIGINT)
VERSIONED_SCHEMA = layout(day=INT, loan=TEXT, revision=INT, value=TEXT)


@pytest.fixture
def table(output):
    return UpsertTable(
        output, "table", VERSIONED_SCHEMA, ("day", "loan"), "day", ("revision",)
    )


def stored(table):
    return rows(table.read(), *VERSIONED_SCHEMA.names)


def test_extract_round_trip(spark, output, tmp_path):
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "Ñandú",
        "NULL",
        "#",
        '"',
        "",
        None,
    ]
    numbers = [
        0.12345,
        0.12355,
        0.0001,
        1e-9,
        12345678.9,
        -2.5,
        1e40,
        0.0,
        None,
        0.00025,
        3.0,
    ]
    rounded = [
        0.1234,
        0.1236,
        0.0001,
        0.0,
        12345678.9,
        -2.5,
        1e40,
        0.0,
        None,
        0.0002,
        3.0,
    ]
    data = [
        (n, text, number, date(2024, 3, 1))
        for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    source_df = create_df(
        spark, "id int, text string, number double, day date", data
    ).repartition(2)
    write_extract(output, "extract", source_df.union(source_df))
    write_extract(output, "extract", source_df)

    expected = [
        (n, text or None, number, "2024-03-01")
        for n, (text, number) in enumerate(zip(texts, rounded))
    ]
    assert rows(read_extract(output, "extract", source_df.schema)) == expected
    contents = [file.read_bytes() for file in (tmp_path / "extract").glob("*.csv")]
    assert len(contents) == 2 and all(
        text.startswith(b"\xef\xbb\xbfid,text,") for text in contents
    )
    assert b"E-" not in b"".join(contents) and b"E7" not in b"".join(contents)


def test_schema_conformance_adds_columns_and_defaults(spark):
    input_df = create_df(
        spark, "term int, extra string, title string", [(None, "x", "t")]
    )
    assert rows(
        conform_to_schema(input_df, LOANS_SCHEMA, {"term": 12, "amount": 0})
    ) == [(0.0, "t", None, 12)]
    with pytest.raises(
        TableValidationError, match="loans lacks required columns: amount, issued"
    ):
        require_columns(input_df, LOANS_SCHEMA.names, "loans")


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/"])
def test_write_rejects_paths_at_or_outside_output_root(spark, output, name):
    with pytest.raises(ValueError):
        output.write(name, spark.range(1))


def test_incomplete_version_is_ignored(spark, output, tmp_path):
    assert output.published("dimension") is None
    output.publish("dimension", spark.range(1))
    (tmp_path / "dimension" / "v000002").mkdir()
    assert output.published("dimension").count() == 1
    output.publish("dimension", spark.range(3))
    assert (
        output.current_version("dimension") == "dimension/v000003"
        and output.published("dimension").count() == 3
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)


def test_merge_rewrites_only_changed_partitions(spark, table, tmp_path):
    assert stored(table) == []
    assert table.merge(
        create_df(
            spark,
            VERSIONED_SCHEMA,
            [(1, "a", 1, "old"), (2, "a", 5, "old"), (3, "a", 1, "old")],
        )
    ) == (3, 0)
    unchanged_files = list_parquet_files(
        tmp_path / "table" / "day=2"
    ) | list_parquet_files(tmp_path / "table" / "day=3")

    updates_df = create_df(
        spark,
        VERSIONED_SCHEMA,
        [
            (1, "a", 2, None),
            (1, "b", 1, "new"),
            (2, "a", 4, "late"),
            (2, "a", 5, "tie"),
        ],
    )
    assert table.merge(updates_df) == (1, 1)
    assert stored(table) == [
        (1, "a", 2, None),
        (1, "b", 1, "new"),
        (2, "a", 5, "old"),
        (3, "a", 1, "old"),
    ]
    written_files = list_parquet_files(tmp_path)
    assert unchanged_files < written_files
    assert (
        table.merge(updates_df) == (0, 0)
        and list_parquet_files(tmp_path) == written_files
    )
    assert rows(table.read([3, 99]), "day") == [(3,)]


def test_merge_stages_only_changed_data(spark, table, tmp_path, monkeypatch):
    def stage_and_count(df, path, stage=upsert._staged):
        staged_counts.append((staged_df := stage(df, path)).count())
        return staged_df

    staged_counts = []
    loans = [(day, str(loan), 1, "old") for day in (1, 2) for loan in range(50)]
    table.merge(create_df(spark, VERSIONED_SCHEMA, loans))
    monkeypatch.setattr(upsert, "_staged", stage_and_count)
    files_before = list_parquet_files(tmp_path)
    assert table.merge(create_df(spark, VERSIONED_SCHEMA, loans)) == (
        0,
        0,
    ) and staged_counts == [0]
    assert table.merge(
        create_df(spark, VERSIONED_SCHEMA, [*loans, (1, "new", 1, "")])
    ) == (1, 0) and staged_counts == [0, 1]
    assert files_before < list_parquet_files(tmp_path)
    assert table.merge(
        create_df(spark, VERSIONED_SCHEMA, [*loans, (2, "7", 2, "")])
    ) == (0, 1) and staged_counts == [0, 1, 1, 50]


def test_merge_result_is_independent_of_batching(spark, table):
    rng = random.Random(5)
    data = [
        (rng.randint(1, 3), rng.choice("abcd"), revision, str(revision))
        for revision in range(60)
    ]
    expected = sorted({row[:2]: row for row in data}.values())
    rng.shuffle(data)
    for batch in ([], data[:10], data[5:45], data[40:]):
        table.merge(create_df(spark, VERSIONED_SCHEMA, batch))
    assert stored(table) == expected


def test_merge_supports_schema_evolution(spark, table):
    table.merge(
        create_df(spark, VERSIONED_SCHEMA, [(1, "a", 1, "old"), (2, "a", 1, "old")])
    )
    table.merge(
        create_df(
            spark, "day int, loan string, revision int, added int", [(2, "b", 1, 7)]
        )
    )
    assert rows(table.read(), "day", "value", "added") == [
        (1, "old", None),
        (2, None, 7),
        (2, "old", None),
    ]


def test_merge_recovers_from_interrupted_partition_overwrite(spark, table, monkeypatch):
    table.merge(
        create_df(
            spark,
            VERSIONED_SCHEMA,
            [(1, "a", 1, "only stored"), (1, "b", 0, "old"), (2, "a", 1, "old")],
        )
    )

    def truncate_partition_and_fail(output, name, *_):
        for file in list_parquet_files(Path(output.path(name)) / "day=1"):
            file.unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputFolder, "replace_partitions", truncate_partition_and_fail)
        table.merge(create_df(spark, VERSIONED_SCHEMA, [(1, "b", 1, "interrupted")]))
    table.merge(create_df(spark, VERSIONED_SCHEMA, [(2, "a", 2, "new")]))
    assert stored(table) == [
        (1, "a", 1, "only stored"),
        (1, "b", 1, "interrupted"),
        (2, "a", 2, "new"),
    ]
