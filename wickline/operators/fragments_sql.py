"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations of the jobs, written for clarity rather than scale, over views named after
the tables. Tests compare job output against them. They share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from wickline.schemas import EVENT_MEASURES, MEASURES

HOUR_MS_SQL = "3600000::BIGINT"

RAW_TIME_COLUMNS = {
    "kline": "kline_timestamp",
    "funding": "funding_timestamp",
    "open_interest": "oi_timestamp",
}


def format_each(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union_raw_tables(
    template: str, kinds: Iterable[str] = tuple(RAW_TIME_COLUMNS)
) -> str:
    """Union ``template`` over the raw tables, substituting ``{exchange}``, ``{kind}``, ``{table}`` and ``{time}``."""
    return " UNION ALL ".join(
        template.format(
            exchange=exchange,
            kind=kind,
            table=f"raw_{exchange}_{kind}",
            time=RAW_TIME_COLUMNS[kind],
        )
        for exchange in ("binance", "bybit")
        for kind in kinds
    )


def floor_to_hour(timestamp: str) -> str:
    return f"({timestamp} - (({timestamp} % {HOUR_MS_SQL}) + {HOUR_MS_SQL}) % {HOUR_MS_SQL})"


def date_of(timestamp: str) -> str:
    return f"CAST(epoch_ms({timestamp}) AS DATE)"


def parse_double(text: str) -> str:
    """Build SQL that parses a numeric string as a double, yielding null if it is invalid."""
    hex_pattern = r"'(?i)([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?[0-9]+)'"
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {hex_pattern}, {group})" for group in (1, 2, 3, 4)
    )
    return f"""CASE
        WHEN regexp_full_match({text}, '(?i)nan|[+-]?inf(inity)?') THEN TRY_CAST({text} AS DOUBLE)
        WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN {finite_or_null(f"TRY_CAST({text} AS DOUBLE)")}
        WHEN regexp_full_match({text}, {hex_pattern})
            THEN IF({sign} = '-', -1, 1) * TRY_CAST('0x' || {integer_part} || {fraction} AS UBIGINT)::DOUBLE
                * pow(2, TRY_CAST({exponent} AS INTEGER) - 4 * length({fraction}))
    END"""


def finite_or_null(value: str) -> str:
    return f"IF(isfinite({value}), {value}, NULL)"


def parse_finite_double(text: str) -> str:
    return finite_or_null(parse_double(text))


def latest_raw_rows(table: str, time_column: str) -> str:
    """Build SQL for the latest row per lowercased symbol and timestamp, breaking ties by the greatest row value."""
    return f"""(
        SELECT * FROM {table} AS version
        QUALIFY row_number() OVER (PARTITION BY lower(symbol), {time_column} ORDER BY updated_timestamp DESC, version DESC) = 1
    )"""


def latest_values(condition: str = "true") -> str:
    """Build SQL for the latest non-null value of base, quot and each measure among rows matching ``condition``."""
    latest_template = "first({0} ORDER BY updated_timestamp DESC, {0} DESC)"
    return format_each(
        f"{latest_template} FILTER ({{0}} IS NOT NULL AND {condition}) AS {{0}}",
        ("base", "quot", *MEASURES),
    )


def wide_rows_sql(events: str) -> str:
    """Build SQL that aggregates events into wide rows, each with the latest write time of its events."""
    return f"""(
        SELECT event_timestamp AS agg_timestamp, exchange, market, {latest_values()},
            max(updated_timestamp) AS updated_timestamp
        FROM {events} GROUP BY 1, 2, 3
    )"""


CURRENT_AGGREGATES = f"""(
    SELECT * FROM aggregates_1h
    QUALIFY row_number() OVER (
        PARTITION BY agg_timestamp, exchange, market
        ORDER BY updated_timestamp DESC, base DESC, quot DESC, {format_each("{0} DESC NULLS LAST")}
    ) = 1
)"""

BARS = f"""(
    SELECT exchange, market, agg_timestamp, {date_of("agg_timestamp")} AS utc_date,
        {format_each("IF(isfinite({0}::DOUBLE), {0}, NULL) AS {0}")}
    FROM {CURRENT_AGGREGATES}
)"""

RETURNS = f"""(
    WITH priced AS (SELECT * FROM {BARS} WHERE price_close > 0)
    SELECT now.exchange, now.market, now.agg_timestamp, ln(now.price_close / earlier.price_close) AS log_return
    FROM priced AS now JOIN priced AS earlier
        ON now.exchange = earlier.exchange AND now.market = earlier.market
        AND now.agg_timestamp = earlier.agg_timestamp + {HOUR_MS_SQL}
)"""

_JSON_TYPES = {
    "text": "'VARCHAR'",
    "integer": "'BIGINT', 'UBIGINT'",
    "number": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "object": "'OBJECT'",
}


def json_type_matches(document: str, path: str, expected_type: str) -> str:
    """Build a SQL predicate that checks whether a JSON field is missing, null or of the expected type."""
    return f"coalesce(json_type({document}, '$.{path}'), 'NULL') IN ('NULL', {_JSON_TYPES[expected_type]})"


def decoded_deliveries(queue: str) -> str:
    """Build SQL that decodes the messages in ``queue`` into events, setting ``reason`` where decoding fails."""
    text_fields = ("exchange", "market", "base", "quot")
    type_checks = [json_type_matches("doc", name, "text") for name in text_fields]
    type_checks += [
        json_type_matches("doc", name, "integer")
        for name in ("event_timestamp", "processed_timestamp")
    ]
    measure_exprs = []
    for event, measures in EVENT_MEASURES.items():
        type_checks.append(json_type_matches("doc", event, "object"))
        for measure in measures:
            path = f"{event}.{measure.replace('trades_', '')}"
            is_count = measure.endswith("_count")
            type_checks.append(
                json_type_matches("doc", path, "integer" if is_count else "number")
            )
            measure_exprs.append(
                f"TRY_CAST(doc ->> '$.{path}' AS {'BIGINT' if is_count else 'DOUBLE'}) AS {measure}"
            )
    return f"""(
        SELECT message_id, publish_timestamp, body,
            CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN NOT ({" AND ".join(type_checks)}) THEN 'wrong_type' END AS reason,
            CASE {format_each("WHEN json_type(doc, '$.{0}') = 'OBJECT' THEN '{0}'", reversed(EVENT_MEASURES), " ")}
                ELSE 'price' END AS event,
            coalesce(TRY_CAST(doc ->> '$.event_timestamp' AS BIGINT), 0) AS event_timestamp,
            {format_each("coalesce(doc ->> '$.{0}', '') AS {0}", text_fields)},
            {", ".join(measure_exprs)},
            publish_timestamp AS updated_timestamp,
            json_type(doc, '$.price') = 'OBJECT' AS has_price
        FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM {queue})
    )"""


def collected_events(queue: str) -> str:
    delivery_columns = "message_id, publish_timestamp, body, reason, has_price"
    return f"(SELECT * EXCLUDE ({delivery_columns}) FROM {decoded_deliveries(queue)} WHERE reason IS NULL)"


DELIVERIES = decoded_deliveries("event_queue")
COLLECTED_EVENTS = collected_events("event_queue")
