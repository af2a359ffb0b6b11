"""Extract the main content of a web page by classifying its text blocks with a decision tree.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010). The features
are the word count and link density of a block and its two neighbours, and the type of its enclosing element.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, xxhash64

from wickline.llm.corpus import limit_arrow_batch_size, encode_utf8
from wickline.llm.decision_tree import Tree, fit_tree, predict
from wickline.llm.html_blocks import FEATURES, extract_text_blocks
from wickline.llm.page_layouts import generate_labelled_blocks

_BLOCKS_SPARK_TYPE = (
    f"array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())})
)
_PAGES_PER_BATCH = 256


def extract_page_blocks(html: Column | str) -> Column:
    """Return a page's blocks as structs of ``text`` and features. Explode and label them to train a classifier."""

    @arrow_udf(_BLOCKS_SPARK_TYPE)
    def extract_blocks_udf(pages: pa.Array) -> pa.Array:
        page_batches = (
            pages.slice(start, _PAGES_PER_BATCH).to_pylist()
            for start in range(0, len(pages) + 1, _PAGES_PER_BATCH)
        )
        block_batches = (
            [extract_text_blocks(page.decode(errors="replace")) for page in batch]
            for batch in page_batches
        )
        return pa.concat_arrays(
            [pa.array(batch, _BLOCKS_ARROW_TYPE) for batch in block_batches]
        )

    return extract_blocks_udf(encode_utf8(html))


def built_in_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return a small training set of block features and ``is_main`` labels, generated from common page layouts."""
    return spark.createDataFrame(
        pa.table(list(zip(*generate_labelled_blocks())), names=[*FEATURES, "is_main"])
    )


def train_block_classifier(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 8,
) -> Tree:
    """Fit a decision tree to predict ``is_main`` on up to ``max_rows`` hash-sampled blocks, skipping rows with nulls."""
    non_null_df = labelled_df.select(
        *(col(name).cast("double") for name in (*FEATURES, "is_main"))
    ).dropna()
    sample = (
        non_null_df.orderBy(xxhash64(*non_null_df.columns)).limit(max_rows).toArrow()
    )
    *features, labels = (column.to_numpy() for column in sample.columns)
    return fit_tree(
        np.column_stack(features), labels > 0, FEATURES, max_depth, min_leaf
    )


def extract_main_text(pages_df: DataFrame, classifier: Tree) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of ``html``, in page order and separated by blank lines.

    The text is empty if the page is null, empty or has no article. Pages are never truncated, and malformed markup is
    parsed on a best-effort basis. All rows are preserved, including duplicates, and no shuffle is required.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    main_blocks = F.filter(
        extract_page_blocks("html"), lambda block: predict(classifier, block)
    )
    return pages_df.withColumn("text", array_join(main_blocks["text"], "\n\n"))
