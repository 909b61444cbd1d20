"""Jobs that run each operator on its full input table and return compact results for storage and comparison."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.decontamination import find_contamination
from creditloom.llm.embedding_duplicates import find_embedding_duplicates
from creditloom.llm.ftrl import SparseWeights
from creditloom.llm.html_examples import generate_example_pages
from creditloom.llm.html_extraction import extract_main_text, train_block_classifier
from creditloom.llm.language import identify_languages, train_language_model
from creditloom.llm.near_duplicates import find_near_duplicates
from creditloom.llm.packing import split_into_pieces, pack_pieces
from creditloom.llm.secret_scan import RULES, find_secrets
from creditloom.llm.sharding import assign_shards
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.tokens import get_tokenizer_path, with_token_ids
from creditloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from creditloom.session import materialize
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import read_table

SHARDS = 24
STORED_END_ID = 2
PACKED_END_ID = 1

# Holdout sets, excluded from training to measure each classifier's accuracy. Rows with a null id are never held out.
IS_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"
IS_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 4 <=> 2"

# DuckDB SQL equivalent of ``benchmark_contamination``.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_tables (is_item, id, text)
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) || ' ' AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT *, concat(
        word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w,
        lead(word, 5) OVER w, lead(word, 6) OVER w, lead(word, 7) OVER w, lead(word, 8) OVER w,
        lead(word, 9) OVER w, lead(word, 10) OVER w, lead(word, 11) OVER w, lead(word, 12) OVER w
    ) AS run
    FROM placed WINDOW w AS (PARTITION BY is_item, id ORDER BY place)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + least(item.n, 13))) AS hit
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND starts_with(doc.run, item.run)
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.n - 13, 0)
), totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, dropping menus, adverts, comments and other boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_classifier(generate_example_pages(spark)),
    )
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 13-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({IS_LANGUAGE_HOLDOUT})"))
    return identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{IS_LANGUAGE_HOLDOUT} AS held_out",
        "lang_pred",
        "lang_score AS score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 0.8 similarity threshold on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as compressed token files, then read back each document's offset and checksum."""
    tokens_dir = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        get_tokenizer_path(),
        STORED_END_ID,
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, clustered by source, language and size."""
    metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "lang",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "monotonically_increasing_id() AS row",
    )
    sharded = assign_shards(
        materialize(metadata),
        ["source", "lang", "size"],
        SHARDS,
        ["doc_id", "text_crc32", "row"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the rejection threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    ).selectExpr(
        "doc_id",
        f"{IS_TOXICITY_HOLDOUT} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {THRESHOLD}D) AS predicted",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> SparseWeights:
    """Train the toxicity classifier on the 75% of labels outside the holdout set."""
    return train_toxicity(docs, labels.filter(f"NOT ({IS_TOXICITY_HOLDOUT})"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's links and connected component within its label, at a 0.93 cosine similarity threshold."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the plaintext ones.

    Spans cover the whole match, so the span of an assignment starts at the variable name.
    """
    rules = [rule._replace(whole_match=True) for rule in RULES]
    scanned_docs = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), rules=rules
    )
    spans_expr = "array_join(transform({}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')".format
    return scanned_docs.selectExpr(
        "doc_id", "secrets", "filter(secrets, s -> size(s.encodings) = 0) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({spans_expr('plain')}, 256) AS base_sha256",
        f"{spans_expr('secrets')} AS spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position."""
    return pack_pieces(
        document_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a sequence, with a checksum and token ids as the last columns."""
    pieces = split_into_pieces(
        with_token_ids(
            docs.select("doc_id", "text"), get_tokenizer_path(), PACKED_END_ID
        )
    )
    return pieces.selectExpr(
        "* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32", "token_ids"
    )
