"""Test the LLM jobs on the sample tables against simple reference implementations."""

import hashlib
import html
import re
import zlib
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creditloom.cli import get_module_jobs, main
from creditloom.llm import jobs
from creditloom.llm.tokens import get_tokenizer_path
from tests.helpers import assert_same_rows, run_jobs_concurrently, rows, write_table

EXPECTED_SCHEMAS = {
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "near_duplicate_groups": "doc_id bigint, group_id bigint, kept boolean",
    "stored_tokens": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "hilbert_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "embedding_components": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "packed_sequences": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
    "offset bigint",
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    futures = run_jobs_concurrently(
        {
            name: partial(job, spark, data_dir)
            for name, job in get_module_jobs(jobs).items()
        }
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def documents(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize("job", get_module_jobs(jobs))
def test_schema_matches_and_plan_has_no_unscalable_operators(results, job):
    assert ", ".join(map(" ".join, results(job).dtypes)) == EXPECTED_SCHEMAS[job]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", results(job).plan
    )


def test_page_text_matches_article_element(results, data_dir):
    pages = pd.read_parquet(f"{data_dir}/pages.parquet").merge(
        results("page_texts").table, how="left"
    )
    for page in pages.itertuples():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == " ".join(
            html.unescape(article).split()
        ) and page.n_chars == len(page.text)


def test_contamination_matches_reference_sql(results, data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    actual = results("benchmark_contamination")
    assert_same_rows(
        actual.rows, connection.sql(jobs.BENCHMARK_CONTAMINATION_SQL).fetchall()
    )
    assert actual.table.contaminated.any()


def test_language_detection_is_accurate_on_held_out_documents(results, documents):
    actual = documents.merge(results("document_languages").table, how="left")
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98


def test_small_training_set_detects_most_held_out_toxic_documents(results, data_dir):
    actual = results("toxicity_scores").table
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.doc_id
    ]
    predictions_by_label = (
        actual[actual.held_out]
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[0] < 0.05 and predictions_by_label.mean()[1] > 0.6
    )


def test_groups_all_exact_duplicates_and_some_near_duplicates(results, documents):
    actual = documents.merge(results("near_duplicate_groups").table, how="left")
    assert (actual.groupby("text").group_id.nunique() == 1).all()
    assert actual.kept.sum() == actual.group_id.nunique() < actual.text.nunique()


def test_stored_and_packed_ids_match_tokenizer(results, documents):
    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        list(documents.text), add_special_tokens=False
    )
    expected_stored = []
    expected_pieces = []
    start = 0
    for doc_id, ids in zip(documents.doc_id, (encoding.ids for encoding in encodings)):
        expected_stored.append((doc_id, start, len(ids) + 1, checksum([*ids, 2])))
        expected_pieces += [
            (doc_id, offset, checksum([*ids, 1][offset : offset + 4096]))
            for offset in range(0, len(ids) + 1, 4096)
        ]
        start += len(ids) + 1
    assert_same_rows(results("stored_tokens").rows, expected_stored)
    packed_rows = results("packed_sequences").rows
    assert_same_rows(
        [(row.doc_id, row.start, row.ids_crc32) for row in packed_rows], expected_pieces
    )
    assert len({row.sequence_id for row in packed_rows}) == -(-start // 4096)


def test_shards_are_balanced_with_correct_sizes_and_checksums(results, documents):
    actual = documents.merge(results("hilbert_shards").table, how="left")
    assert list(zip(actual["size"], actual.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in map(str.encode, actual.text)
    ]
    assert (
        set(actual.shard) == set(range(24)) and np.ptp(actual.shard.value_counts()) <= 1
    )


def test_secret_spans_have_correct_offsets_and_digests(results, documents):
    actual = documents.merge(results("secret_spans").table, how="left")
    for row in actual.itertuples():
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{16,}", row.text)
        ]
        assert re.findall("hex[^,]+", row.spans) == hex_spans and row.n_hex == len(
            hex_spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert actual.n_assign.sum() > 0


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [
        'é😀 Token = "0123456789abcdef"',
        "password=too.short.1",
        "api_key%3Dmade.up.value",
        None,
    ]
    write_table(
        tmp_path, "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    base_spans = "assign:3:28,hex:12:28"
    base_digest, empty_digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in (base_spans, "")
    )
    assert rows(jobs.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 1, base_digest, base_spans),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, "assign:0:23"),
        (3, 0, 0, 0, empty_digest, ""),
    ]


def test_job_runs_from_cli(spark, tiny_dir, output):
    main(
        ["secret_spans", "--input", tiny_dir, "--output", output.root],
        get_module_jobs(jobs),
    )
    assert (
        output.read("results/secret_spans").count()
        == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )
