"""Serialize events to queue messages and deserialize them back.

A message body is a JSON object with the event header and a payload object keyed by event type. Infinity is encoded as a
number that overflows a double. JSON cannot represent NaN, so NaN measures are listed in the ``nan_measures`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from wickline.functions.strict_json import (
    is_object,
    unwrap_envelope,
    parse_envelope,
    parse_object,
)
from wickline.operators.frames import with_pushdown_barrier
from wickline.schemas import (
    DOUBLE,
    EVENT_HEADER,
    EVENT_MEASURES,
    LONG,
    MEASURE_TYPES,
    MEASURES,
    REJECTED_DELIVERIES,
    TEXT,
    WRITE_TIME,
    make_schema,
)

# Payload fields are named after their measures, except for the trade count.
_MESSAGE_FIELD_NAMES = {
    name: "count" if name == "trades_count" else name for name in MEASURES
}
_DOUBLE_MEASURES = [name for name in MEASURES if MEASURE_TYPES[name] == DOUBLE]
_QUOTED_INFINITY_PATTERN = f'("(?:{"|".join(_DOUBLE_MEASURES)})":)"(?<sign>-?)Infinity"'

MESSAGE_SCHEMA = make_schema(
    **EVENT_HEADER,
    processed_timestamp=LONG,
    **{
        event: make_schema(
            **{_MESSAGE_FIELD_NAMES[name]: MEASURE_TYPES[name] for name in names}
        )
        for event, names in EVENT_MEASURES.items()
    },
)


def encode_events(events_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Encode each event row as a message, using its write time as the publish time.

    The message ID is a hash of ``id_columns`` and the write time, so a retried task publishes identical messages.
    """
    field_exprs = {
        name: f"{f'nanvl({name}, NULL)' if name in _DOUBLE_MEASURES else name} AS {_MESSAGE_FIELD_NAMES[name]}"
        for name in MEASURES
    }
    payloads = [
        expr(
            f"IF(event = '{event}', struct({', '.join(field_exprs[name] for name in names)}), NULL) AS {event}"
        )
        for event, names in EVENT_MEASURES.items()
    ]
    message = struct(
        *EVENT_HEADER, col(WRITE_TIME).alias("processed_timestamp"), *payloads
    )
    json_text = to_json(message, {"ignoreNullFields": "true"})
    # Infinite values are rare, so only run the regex replacement on events that contain one.
    has_infinity = expr(
        " OR ".join(f"abs({name}) = double('inf')" for name in _DOUBLE_MEASURES)
    )
    body = when(
        has_infinity,
        regexp_replace(json_text, _QUOTED_INFINITY_PATTERN, "$1${sign}1e999"),
    ).otherwise(json_text)
    nan_measures = ", ".join(
        f"IF(isnan({name}), '{name}', '')" for name in _DOUBLE_MEASURES
    )
    return events_df.select(
        xxhash64(*id_columns, WRITE_TIME).alias("message_id"),
        col(WRITE_TIME).alias("publish_timestamp"),
        body.alias("body"),
        expr(f"array_remove(array({nan_measures}), '') AS nan_measures"),
    )


def decode_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Decode each delivery into event columns, using its publish time as the write time.

    A delivery that cannot be decoded has a ``reason``: ``malformed`` or ``wrong_type``.
    Missing header fields default to ``''`` or 0. Each payload populates its own measures. The last one sets the event
    type, which defaults to ``price`` if there is none. ``has_price`` indicates whether a price payload was present.
    """
    envelopes_df = with_pushdown_barrier(
        deliveries_df, "envelope", expr(parse_envelope("body", MESSAGE_SCHEMA))
    )
    parsed_df = envelopes_df.withColumn(
        "message", expr(unwrap_envelope("envelope", "body", MESSAGE_SCHEMA))
    )
    event_cases = " ".join(
        f"WHEN message.{event} IS NOT NULL THEN '{event}'"
        for event in reversed(EVENT_MEASURES)
    )
    return parsed_df.selectExpr(
        "message_id",
        "publish_timestamp",
        "body",
        f"IF(message IS NULL, IF({is_object('body')}, 'wrong_type', 'malformed'), NULL) AS reason",
        f"CASE {event_cases} ELSE 'price' END AS event",
        "coalesce(message.event_timestamp, 0) AS event_timestamp",
        *(
            f"coalesce(string(message.{name}), '') AS {name}"
            for name, data_type in EVENT_HEADER.items()
            if data_type == TEXT
        ),
        *(
            f"{_decode_measure_sql(event, name)} AS {name}"
            for event, names in EVENT_MEASURES.items()
            for name in names
        ),
        f"publish_timestamp AS {WRITE_TIME}",
        "message.price IS NOT NULL AS has_price",
    )


def is_decodable(body_column: str) -> Column:
    """Check whether :func:`decode_deliveries` would accept the text in ``body_column``."""
    return expr(parse_object(body_column, MESSAGE_SCHEMA)).isNotNull()


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return decoded_df.filter("reason IS NULL").drop("reason", "body")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the deliveries that have a rejection reason, including their message bodies."""
    return decoded_df.filter("reason IS NOT NULL").select(*REJECTED_DELIVERIES.columns)


def _decode_measure_sql(event: str, measure: str) -> str:
    field_path = f"message.{event}.{_MESSAGE_FIELD_NAMES[measure]}"
    if measure not in _DOUBLE_MEASURES:
        return field_path
    return f"IF(array_contains(nan_measures, '{measure}'), double('nan'), {field_path})"
