"""Distributed prefix sums within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from wickline.llm.corpus import get_shuffle_partitions, unique_column_name


def with_offsets(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[Column | str],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add each row's start offset: the exclusive prefix sum of ``size`` per group, ordered by a hash of ``key_cols``.

    Groups are bucketed by the hash's leading bits. Buckets are sorted in parallel, and only their totals go to a single
    task. The result is independent of the bucket count. ``group_col`` must not contain nulls; ``df`` is read twice.
    """
    bucket_col = unique_column_name(df, "_stretch")
    base_offset_col = unique_column_name(df, "_base")
    sort_key = xxhash64(*key_cols)
    df = df.withColumn(
        bucket_col, shiftright(sort_key, 64 - get_shuffle_partitions(df).bit_length())
    )

    def exclusive_prefix_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    bucket_totals_df = df.groupBy(group_col, bucket_col).agg(
        F.sum(size).alias(base_offset_col)
    )
    bucket_offsets_df = bucket_totals_df.withColumn(
        base_offset_col,
        exclusive_prefix_sum(
            col(base_offset_col), Window.partitionBy(group_col).orderBy(bucket_col)
        ),
    )
    local_offset = exclusive_prefix_sum(
        size,
        Window.partitionBy(group_col, bucket_col).orderBy(sort_key, F.hash(*key_cols)),
    )
    return (
        df.join(bucket_offsets_df, [group_col, bucket_col])
        .withColumn(output_col, col(base_offset_col) + local_offset)
        .drop(bucket_col, base_offset_col)
    )
