"""Pipeline that turns raw documents into packed training sequences.

Drops toxic, near-duplicate and benchmark-contaminated documents, redacts secrets, and packs the remaining text.
Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Null and empty texts are treated as empty documents and deduplicated to one row. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.batches import temp_column_name
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.jobs import document_pieces, toxicity_model
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import pack_pieces
from creditloom.llm.secret_scan import redact_secrets
from creditloom.llm.toxicity import drop_toxic
from creditloom.session import materialize, passing_folder
from creditloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the ``labels`` table. Without labels, keep all rows."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_hash_col = temp_column_name()
    masked_df = redact_secrets(docs.withColumn(original_hash_col, F.xxhash64("text")))
    length = F.when(
        F.xxhash64("text") == F.col(original_hash_col), F.col("n_chars")
    ).otherwise(F.length("text"))
    return masked_df.withColumn("n_chars", length).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4,096-token sequence, including those of null texts and duplicate rows.

    Each chunk keeps its ``token_ids``, which ``packing.assemble_sequences`` combines into one row per sequence.
    """
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted once the next is written, so the scratch space
    never holds more than two copies of the corpus.
    """

    def run_stages(num_stages: int, output_dir: str | None) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with passing_folder(spark) as temp_dir:
            return materialize(
                stage(spark, run_stages(num_stages - 1, temp_dir), sf_dir), output_dir
            )

    return run_stages(len(STAGES), None)
