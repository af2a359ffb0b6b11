"""Version resolution for append-only tables.

Raw and wide rows are deduplicated by keeping the latest row per key. Events are partial updates, so each column takes
its latest non-null value. Write time ties are broken by the greatest value, which makes both strategies independent of
row order and task retries. Both reduce on the map side before the shuffle, so even a heavily skewed key sends only one
row per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, lower

from wickline.feeds import Feed
from wickline.operators.frames import top_n_per_key
from wickline.schemas import WRITE_TIME


def with_write_time(df: DataFrame, write_time: int) -> DataFrame:
    """Set the write time column, which versions each row, to ``write_time``."""
    return df.withColumn(WRITE_TIME, lit(write_time).cast("bigint"))


def get_latest_rows(
    df: DataFrame, keys: Sequence[Column | str], needed: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per key by write time, breaking ties by descending values in column order, nulls last.

    Columns after the last ``needed`` column cannot affect the needed values, so they are pruned from the scan, the
    sort and the result.
    """
    columns = [name for name in df.columns if name != WRITE_TIME]
    if needed is not None:
        columns = columns[: max(map(columns.index, needed)) + 1]
    sort_order = [expr(name).desc_nulls_last() for name in (WRITE_TIME, *columns)]
    return top_n_per_key(df, keys, sort_order, 1, "_rank").selectExpr(
        *columns, WRITE_TIME
    )


def latest_row(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the latest row as a struct, using the ordering of :func:`get_latest_rows`.

    Use this in streaming queries or alongside other aggregates.
    """
    return expr(f"max(struct({', '.join(dict.fromkeys([WRITE_TIME, *columns]))}))")


def latest_value(column: str, condition: str = "true") -> Column:
    """Build an aggregate for the column's latest non-null value by write time, breaking ties by the greatest value.

    Only rows matching the SQL predicate ``condition`` are considered.
    """
    return expr(
        f"max(IF({column} IS NOT NULL AND ({condition}), struct({WRITE_TIME}, {column}), NULL)).{column}"
    )


def get_latest_raw_rows(
    feed: Feed, raw_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each raw row.

    The result contains the exchange, lowercase symbol, ``source_timestamp``, ``columns`` and write time.
    """
    time_column = feed.table.time
    latest_df = get_latest_rows(
        raw_df, [time_column, lower("symbol")], needed=[time_column, *columns]
    )
    key_exprs = [
        f"'{feed.exchange}' AS exchange",
        "lower(symbol) AS symbol",
        f"{time_column} AS source_timestamp",
    ]
    return latest_df.selectExpr(*key_exprs, *columns, WRITE_TIME)


def lower_case_names(raw_df: DataFrame) -> DataFrame:
    """Lowercase symbol, base and quot. Apply this after deduplication, since their original case breaks ties."""
    return raw_df.withColumns(
        {name: lower(name) for name in ("symbol", "base", "quot")}
    )
