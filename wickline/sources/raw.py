"""Read multiple raw tables as a single DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.feeds import FEEDS, Feed
from wickline.operators.frames import union_all
from wickline.schemas import WRITE_TIME
from wickline.sources.tables import Warehouse


def read_raw_timestamps(
    source: Warehouse, feeds: Sequence[Feed] = FEEDS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the exchange, kind, lowercase symbol, raw ``time``, write time and ``extra_cols`` of each row version."""
    return union_all(
        source.read(feed.table).selectExpr(
            f"'{feed.exchange}' AS exchange",
            f"'{feed.kind}' AS kind",
            "lower(symbol) AS symbol",
            f"{feed.table.time} AS time",
            WRITE_TIME,
            *extra_cols,
        )
        for feed in feeds
    )
