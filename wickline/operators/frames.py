"""Small helpers for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``join_keys``, allowing Spark to split a skewed key across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle, but a join normally reuses the aggregate's
    partitioning. Adding a redundant join key derived from the others forces a reshuffle of the small aggregate.
    """
    left_df, right_df = (
        side_df.withColumn("_implied", xxhash64(*join_keys))
        for side_df in (df, summary_df)
    )
    return left_df.join(right_df, ["_implied", *join_keys], how).drop("_implied")


def with_pushdown_barrier(
    df: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Catalyst inlines a regular column's expression into every pushed-down predicate, but does not inline generators.
    """
    return df.withColumn(name, explode(array(expensive_expr)))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
