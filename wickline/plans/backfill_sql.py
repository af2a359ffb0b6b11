"""DuckDB reference queries for the backfill planning jobs."""

from wickline.operators.fragments_sql import HOUR_MS_SQL, floor_to_hour
from wickline.plans.ingest_sql import DATA_PAGES

PAGE_LIMIT = "CASE exchange WHEN 'binance' THEN 1000 WHEN 'bybit' THEN 200 END"

_TASKS = f"""(
    SELECT *, {PAGE_LIMIT} * {HOUR_MS_SQL} AS step FROM fetch_tasks WHERE start_timestamp <= end_timestamp AND step IS NOT NULL
)"""

_PAGES = f"""(
    SELECT *, len(records)::INTEGER AS record_count,
        coalesce({floor_to_hour("list_min(times)")}, asked_start) AS page_start,
        coalesce({floor_to_hour("list_max(times)")}, asked_end) AS page_end,
        kind <> 'open_interest' AND len(records) >= {PAGE_LIMIT} AS is_full
    FROM {DATA_PAGES}
)"""

TILE_FETCH_TASKS = f"""
    SELECT task_id, exchange, kind, symbol, tile::INTEGER AS tile_index, start_timestamp + tile * step AS tile_start,
        least(tile_start + step - 1, end_timestamp) AS tile_end
    FROM (SELECT *, unnest(generate_series((end_timestamp - start_timestamp) // step)) AS tile FROM {_TASKS})
"""

SPLIT_FETCH_TASKS = f"""
    WITH RECURSIVE pieces AS (
        SELECT task_id, exchange, kind, symbol, start_timestamp AS piece_start, end_timestamp AS piece_end,
            0 AS depth, step
        FROM {_TASKS}
        UNION ALL
        SELECT task_id, exchange, kind, symbol, unnest([piece_start, middle + 1]), unnest([middle, piece_end]),
            depth + 1, step
        FROM (SELECT *, piece_start + (piece_end - piece_start) // 2 AS middle FROM pieces)
        WHERE piece_start + 2 * step < piece_end
    )
    SELECT * EXCLUDE (step) FROM pieces WHERE piece_start + 2 * step >= piece_end
"""

PAGE_EXTENTS = f"""
    SELECT page_id, task_id, exchange, kind, symbol, record_count, page_start, page_end, NOT is_full AS is_last
    FROM {_PAGES} WHERE kind <> 'open_interest' AND records IS NOT NULL
"""

RESUME_FETCH_QUEUE = f"""
    WITH landed AS {_PAGES}, remainders AS (
        SELECT task_id, asked_start AS s, page_start - 1 AS e, s + (e - s) // 2 AS m,
            e - s > 2 * {PAGE_LIMIT} * {HOUR_MS_SQL} AS is_long
        FROM landed WHERE is_full AND asked_start < page_start
    ), wanted AS (
        SELECT task_id, start_timestamp AS s, end_timestamp AS e FROM fetch_tasks WHERE start_timestamp <= end_timestamp
        UNION SELECT task_id, s, IF(is_long, m, e) FROM remainders
        UNION SELECT task_id, m + 1, e FROM remainders WHERE is_long
    )
    SELECT task.task_id, task.exchange, task.kind, task.symbol, s AS start_timestamp, e AS end_timestamp,
        count(page_id) AS failed_calls
    FROM wanted JOIN fetch_tasks AS task USING (task_id)
    LEFT JOIN landed ON landed.task_id = task.task_id AND asked_start = s AND asked_end = e
    GROUP BY ALL HAVING count(records) = 0
"""

FETCH_PROGRESS = f"""
    WITH clipped AS (
        SELECT task_id, greatest(start_timestamp, asked_start, IF(is_full, page_start, asked_start)) AS s,
            least(end_timestamp, asked_end) AS e
        FROM {_PAGES} JOIN fetch_tasks USING (task_id) WHERE records IS NOT NULL AND s <= e
    ), covered AS (
        SELECT task_id, sum(greatest(e - greatest(s - 1, reached), 0)) AS ms
        FROM (
            SELECT *, max(e) OVER (
                PARTITION BY task_id ORDER BY s, e ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
            ) AS reached
            FROM clipped
        )
        GROUP BY task_id
    )
    SELECT run_timestamp, exchange, kind, count(*) AS task_count,
        count(*) FILTER (ms = end_timestamp - start_timestamp + 1) AS complete_tasks,
        sum(end_timestamp - start_timestamp + 1)::BIGINT AS requested_ms, coalesce(sum(ms), 0)::BIGINT AS fetched_ms,
        (100 * fetched_ms::HUGEINT // requested_ms)::INTEGER AS percent_done
    FROM fetch_tasks LEFT JOIN covered USING (task_id) WHERE start_timestamp <= end_timestamp GROUP BY 1, 2, 3
"""
