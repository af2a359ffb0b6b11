"""Shared helpers for the text operators: reading tables, counting words and joining results back to the input."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_count

from wickline.sources.folders import escape_glob_path

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{folder.rstrip('/')}/{name}.parquet"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already configured.

    The JVM and Python each hold several copies of a batch and retain that memory, so Spark's 64 MB default can exhaust
    a small executor. The setting is read at execution time, so it cannot be scoped to the call that builds the plan.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is collected on the driver. Use when both sides grow with the corpus.

    Spark estimates size from the compressed source and ignores rows added by an explode or a Python step.
    """
    return df.hint("merge")


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(coalesce_empty(text), lit(_WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` on its ``key`` column. Its other columns replace columns of the same name in ``df``."""
    key_column = unique_column_name(df, "_key")
    result_columns = [column for column in results_df.columns if column != "key"]
    return (
        df.withColumn(key_column, key)
        .drop(*result_columns)
        .join(results_df.withColumnRenamed("key", key_column), key_column, how)
        .drop(key_column)
    )


def apply_preserving_columns(
    df: DataFrame,
    input_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that reads only ``input_columns`` and return just the original columns of ``df``."""
    aliases = [
        name if name in input_columns else f"_carried{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)
