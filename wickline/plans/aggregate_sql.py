"""DuckDB reference queries for the aggregation jobs."""

from wickline.operators import fragments_sql
from wickline.operators.fragments_sql import HOUR_MS_SQL, format_each, wide_rows_sql

CURRENT_AGGREGATES = f"SELECT * FROM {fragments_sql.CURRENT_AGGREGATES}"

AGGREGATE_HOURLY = (
    f"SELECT * EXCLUDE (updated_timestamp) FROM {wide_rows_sql('exchange_events_1h')}"
)


def _upsert_sql(recomputed_sql: str) -> str:
    return f"""
        WITH recomputed AS ({recomputed_sql}), old AS ({CURRENT_AGGREGATES})
        SELECT *, 'updated' AS action FROM recomputed SEMI JOIN old USING (agg_timestamp, exchange, market)
        UNION ALL SELECT *, 'inserted' FROM recomputed ANTI JOIN old USING (agg_timestamp, exchange, market)
        UNION ALL SELECT *, 'kept' FROM old ANTI JOIN recomputed USING (agg_timestamp, exchange, market)
    """


AGGREGATE_LOOKBACK_UPSERT = _upsert_sql(f"""
    SELECT * REPLACE (epoch_ms(TIMESTAMP '2024-03-01 06:10') AS updated_timestamp) FROM {wide_rows_sql("exchange_events_1h")}
    WHERE agg_timestamp BETWEEN epoch_ms(TIMESTAMP '2024-03-01 04:00') AND epoch_ms(TIMESTAMP '2024-03-01 06:00')
""")

AGGREGATE_CATCH_UP = _upsert_sql(f"""
    SELECT * FROM {wide_rows_sql("exchange_events_1h")}
    WHERE coalesce(updated_timestamp > (SELECT max(updated_timestamp) FROM aggregates_1h), true)
""")

AGGREGATES_POINT_IN_TIME = f"""
    SELECT early.* EXCLUDE (updated_timestamp),
        {format_each("early.{0} IS DISTINCT FROM final.{0}", separator=" OR ")} AS was_revised
    FROM {wide_rows_sql(f"(FROM exchange_events_1h WHERE updated_timestamp < event_timestamp + 2 * {HOUR_MS_SQL})")} AS early
    JOIN {wide_rows_sql("exchange_events_1h")} AS final USING (agg_timestamp, exchange, market)
"""
