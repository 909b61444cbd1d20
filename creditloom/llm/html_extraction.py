"""Extract the main text of web pages, using a decision tree to classify blocks as article or boilerplate."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from creditloom.llm.batches import Columns, annotate, map_batches, sanitized_text
from creditloom.llm.html_blocks import extract_text_blocks
from creditloom.session import materialize, create_scratch_dir
from creditloom.sources.tables import TableValidationError


class Node(NamedTuple):
    """A decision tree node. Leaves have a negative ``left``; splits go left if ``feature`` is at most ``threshold``."""

    feature: int
    threshold: float | None
    left: int
    right: int
    is_main: bool


class BlockClassifier(NamedTuple):
    """A decision tree over ``html_blocks.FEATURES``, with the root at index 0."""

    nodes: tuple[Node, ...]

    def is_main(self, features: Sequence[float]) -> bool:
        """Predict whether a block belongs to the article."""
        node = self.nodes[0]
        while node.left >= 0:
            node = self.nodes[
                node.left if features[node.feature] <= node.threshold else node.right
            ]
        return node.is_main

    def main_text(self, html: str) -> str:
        """Return the article's blocks in page order, joined by single spaces."""
        return " ".join(
            block.text
            for block in extract_text_blocks(html)
            if self.is_main(block.features)
        )


def train_block_classifier(
    labelled_pages: DataFrame, max_depth: int = 8
) -> BlockClassifier:
    """Fit a decision tree to all blocks of pages with ``html`` and ``main_blocks`` (the text of each article block).

    A null ``main_blocks`` means the page has no article. Raises ``TableValidationError`` if no page has any blocks.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            blocks, main_texts = extract_text_blocks(page["html"]), set(
                page["main_blocks"] or ()
            )
            yield [list(map(float, block.features)) for block in blocks], [
                int(block.text in main_texts) for block in blocks
            ]

    pages = labelled_pages.select(sanitized_text("html").alias("html"), "main_blocks")
    blocks = materialize(
        map_batches(pages, label_blocks, "features array<double>, label int")
    )
    if blocks.isEmpty():
        raise TableValidationError("the labelled pages have no text")
    examples = blocks.select(array_to_vector("features").alias("features"), "label")
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=20, seed=0
    ).fit(examples)

    # MLlib exposes tree nodes through the saved model. Evaluating them directly avoids exploding and regrouping pages.
    model_dir = f"{create_scratch_dir(pages.sparkSession)}/tree"
    tree.save(model_dir)
    model_data = pages.sparkSession.read.parquet(f"{model_dir}/data")
    threshold_expr = "get(split.leftCategoriesOrThreshold, 0)"
    nodes = model_data.selectExpr(
        "id",
        "split.featureIndex",
        threshold_expr,
        "leftChild",
        "rightChild",
        "prediction = 1",
    )
    return BlockClassifier(tuple(Node(*node[1:]) for node in sorted(nodes.collect())))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, in a single scan with no shuffle.

    Pages that are null, empty or have no article produce an empty string. Long pages are processed in full, and
    malformed or truncated HTML is accepted. Each row is processed independently, regardless of its other columns.
    """
    return annotate(
        pages,
        html_col,
        lambda chunk: [list(map(classifier.main_text, chunk.to_pylist()))],
        "text string",
    )
