"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

The features are the word count and link density of each block and its two neighbours (following
Kohlschütter et al., "Boilerplate Detection Using Shallow Text Features", 2010). These alone cannot
always distinguish a user comment from an article paragraph, so the tree also uses markup features
that describe where the block appears in the page.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from rentledger.llm.decision_tree import Tree, classify, fit_tree
from rentledger.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    parse_text_blocks,
)
from rentledger.llm.sample_pages import generate_sample_blocks
from rentledger.llm.tasks import make_batched_udf, whole_text

MAX_EXAMPLES = 100_000
MAX_DEPTH = 8
MIN_SAMPLES_LEAF = 4

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string()} | dict.fromkeys(FEATURES, pa.float64()))
)


def extract_page_blocks(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``blocks`` column with each block's ``text`` and features, for labelling your own pages."""
    extract_udf = make_batched_udf(
        pages.sparkSession, _extract_blocks_batch, _BLOCKS_TYPE
    )
    return pages.withColumn("blocks", extract_udf(whole_text(html_column)))


def build_training_sample(spark: SparkSession) -> DataFrame:
    """Return the built-in training set: features and ``is_content`` labels for about 3,000 blocks."""
    features, labels = zip(*generate_sample_blocks())
    columns = dict(zip(FEATURES, np.array(features).T.copy()))
    return spark.createDataFrame(pa.table(columns | {"is_content": list(labels)}))


def fit_block_classifier(
    labelled_blocks: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = MIN_SAMPLES_LEAF,
) -> Tree:
    """Fit a tree to predict ``is_content`` on a hash-based sample of up to ``max_examples`` blocks.

    Rows containing nulls are dropped. A tree fitted on empty input classifies every block as content.
    """
    examples = labelled_blocks.select(
        *(col(name).cast("double") for name in (*FEATURES, "is_content"))
    )
    sample = examples.dropna().orderBy(xxhash64(*examples.columns)).take(max_examples)
    matrix = np.array(sample).reshape(-1, len(examples.columns))
    return fit_tree(matrix[:, :-1], matrix[:, -1] > 0, max_depth, min_leaf)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks that ``tree`` classifies as content.

    Blocks are joined in page order, separated by blank lines. The text is empty if the page is null
    or has no content blocks. Malformed HTML is parsed on a best-effort basis. Pages are never
    truncated, duplicate rows each get a result, empty input produces empty output, and an existing
    ``text`` column is overwritten.
    """
    extract_udf = make_batched_udf(
        pages.sparkSession,
        functools.partial(_extract_main_text_batch, tree),
        pa.string(),
    )
    return pages.withColumn("text", extract_udf(whole_text(html_column)))


def _featurize_page(html: str) -> list[tuple[str, list[float]]]:
    blocks = parse_text_blocks(html)
    return list(
        zip((block.text for block in blocks), compute_block_features(blocks).tolist())
    )


def _extract_blocks_batch(pages: pa.Array) -> pa.Array:
    featurized = map(_featurize_page, pages.to_pylist())
    return pa.array(
        [[(text, *row) for text, row in blocks] for blocks in featurized], _BLOCKS_TYPE
    )


def _extract_main_text_batch(tree: Tree, pages: pa.Array) -> pa.Array:
    featurized = map(_featurize_page, pages.to_pylist())
    content_texts = (
        (text for text, row in blocks if classify(tree, row)) for blocks in featurized
    )
    return pa.array(["\n\n".join(texts) for texts in content_texts], pa.string())
