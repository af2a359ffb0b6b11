"""Tests for the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import HOUR, T0, assert_same_rows, values, write_table
from tests.rows import make_event, make_price_message
from wickline.analytics import cross_market
from wickline.analytics.bars import read_bars
from wickline.feeds import BINANCE_OPEN_INTEREST, FEEDS
from wickline.functions.clock import TimeRange
from wickline.operators.frames import join_summary
from wickline.operators.messages import filter_accepted, decode_deliveries
from wickline.operators.pages import decode_pages, find_skipped_records
from wickline.operators.wide import build_wide_rows
from wickline.plans import aggregate, chain, maintenance, reconcile
from wickline.plans.generate import load_readings
from wickline.schemas import AGGREGATES, EVENT_QUEUE, EVENTS, FETCH_PAGES
from wickline.session import session_settings
from wickline.sources.tables import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def source(spark, sample_dir):
    return Warehouse(spark, sample_dir)


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""

    def explain(df, settings=NO_BROADCAST_CONF):
        with session_settings(
            df.sparkSession, {**settings, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.collect()
            capsys.readouterr()
            df.explain()
        return re.sub(
            r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0]
        )

    return explain


@pytest.fixture
def one_core(spark):
    """Return a new session that splits files as if it had one core, simulating a very large table on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def many_event_files(tmp_path):
    """Write 28 event files that, at Spark's 4 MB open cost per file, total just under the default 128 MB split size."""
    return write_table(
        tmp_path,
        EVENTS,
        [make_event(T0, T0 + i, price_close=float(i)) for i in range(28)],
        28,
    )


@pytest.fixture
def large_splits(one_core):
    """Return a session that simulates a cluster explicitly configured with a large split size."""
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    return one_core


@pytest.fixture
def sorted_shares(spark, monkeypatch):
    """Record the row count of the largest input partition each time events are grouped by market during the test."""
    max_counts = []
    group_by = type(spark.range(0)).groupBy

    def group_by_spy(df, *keys):
        if df.columns == list(EVENTS.columns) and "market" in map(str, keys):
            max_counts.append(
                max(
                    row["count"]
                    for row in group_by(df, spark_partition_id()).count().collect()
                )
            )
        return group_by(df, *keys)

    monkeypatch.setattr(type(spark.range(0)), "groupBy", group_by_spy)
    return max_counts


def max_files_per_task(session, data_dir):
    partition_ids_df = (
        Warehouse(session, data_dir)
        .read(EVENTS)
        .select(spark_partition_id().alias("task"))
    )
    return partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]


def test_aggregate_hourly_uses_small_partitions(one_core, many_event_files):
    assert values(
        aggregate.aggregate_hourly(one_core, many_event_files), "price_close"
    ) == [(27.0,)]
    assert max_files_per_task(one_core, many_event_files) <= 4


def test_point_in_time_aggregation_uses_small_partitions(one_core, many_event_files):
    result_df = aggregate.aggregates_point_in_time(one_core, many_event_files)
    assert values(result_df, "price_close", "was_revised") == [(27.0, False)]
    assert max_files_per_task(one_core, many_event_files) <= 4


def test_collect_and_aggregate_uses_small_partitions(
    one_core, many_event_files, tmp_path
):
    write_table(tmp_path, EVENT_QUEUE, [make_price_message(T0 + HOUR, 99.0)])
    assert values(
        chain.collect_and_aggregate(one_core, many_event_files), "price_close"
    ) == [(99.0,)]
    assert max_files_per_task(one_core, many_event_files) <= 4


def test_user_configured_split_size_is_preserved(one_core, many_event_files):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    aggregate.aggregate_hourly(one_core, many_event_files)
    assert max_files_per_task(one_core, many_event_files) == 28


@pytest.mark.parametrize(
    ("chosen", "share"),
    [("128m", 4), ("1GB", 4), ("134217728", 4), ("1m", 1), ("2048b", 1)],
)
def test_point_in_time_partitions_stay_small_for_any_split_size(
    one_core, many_event_files, sorted_shares, chosen, share
):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    result_df = aggregate.aggregates_point_in_time(one_core, many_event_files)
    assert values(result_df, "price_close", "was_revised") == [(27.0, False)]
    assert sorted_shares == [share]
    assert (
        result_df.sparkSession is one_core
        and one_core.conf.get("spark.sql.files.maxPartitionBytes") == chosen
    )


def test_collect_and_aggregate_partitions_stay_small_with_large_split_size(
    large_splits, many_event_files, sorted_shares, tmp_path
):
    write_table(tmp_path, EVENT_QUEUE, [make_price_message(T0 + HOUR, 99.0)])
    assert values(
        chain.collect_and_aggregate(large_splits, many_event_files), "price_close"
    ) == [(99.0,)]
    assert sorted_shares == [4]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (aggregate.aggregate_hourly, ()),
        (aggregate.aggregate_lookback_upsert, (T0 + HOUR,)),
        (aggregate.aggregate_catch_up, ()),
        (maintenance.latest_events_per_kind, ()),
        (reconcile.reconcile_raw_to_events, ()),
        (reconcile.reconcile_events_to_aggregates, ()),
    ],
)
def test_event_aggregation_partitions_stay_small_with_large_split_size(
    large_splits, many_event_files, sorted_shares, tmp_path, job, arguments
):
    for spec in (AGGREGATES, *(feed.table for feed in FEEDS)):
        write_table(tmp_path, spec, [])
    job(large_splits, many_event_files, *arguments)
    assert sorted_shares == [4]


def test_read_for_sorting_preserves_session_conf_pushdown_and_pruning(
    large_splits, many_event_files, final_plan
):
    events_table = Warehouse(large_splits, many_event_files).table(EVENTS)
    # Add a synthetic corrupt file.
    Path(events_table.path, "corrupt.parquet").write_text("not Parquet")
    large_splits.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    events_df = events_table.read_for_sorting([TimeRange(T0, T0 + HOUR)])
    assert_same_rows(events_df, events_table.read())
    plan = final_plan(events_df.select("price_close"))
    assert f"GreaterThanOrEqual(event_timestamp,{T0})" in plan
    assert not re.search("Union|volume_base", plan)


def test_wide_rows_use_one_shuffle_with_partial_aggregation_and_pushdown(
    source, final_plan
):
    plan = final_plan(build_wide_rows(source.read(EVENTS, TimeRange(T0, T0 + HOUR))))
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    assert "partial_max" in pre_shuffle and "partial_max" not in post_shuffle
    assert (
        f"GreaterThanOrEqual(event_timestamp,{T0}), LessThanOrEqual(event_timestamp,{T0 + HOUR})"
        in pre_shuffle
    )


def test_old_versions_and_unused_columns_are_pruned_before_shuffle(
    spark, source, final_plan
):
    for df, unused_column in [
        (load_readings(source, [BINANCE_OPEN_INTEREST]), "long_account"),
        (read_bars(spark, source.root, "price_close"), "volume_base"),
    ]:
        _, pre_shuffle = final_plan(df).split("Exchange hashpartitioning")
        assert re.search("WindowGroupLimit.*Partial", pre_shuffle)
        assert unused_column not in pre_shuffle


def test_payloads_are_scanned_and_parsed_once(source, final_plan):
    assert (
        final_plan(filter_accepted(decode_deliveries(source.read(EVENT_QUEUE)))).count(
            "StructField(market,String"
        )
        == 1
    )
    plan = final_plan(
        find_skipped_records(
            decode_pages(source.read(FETCH_PAGES), [feed.reply for feed in FEEDS])
        )
    )
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, len(FEEDS))


def test_short_version_histories_shuffle_once_before_explode(
    spark, hostile_dir, final_plan
):
    reduce_side, map_side = final_plan(
        maintenance.event_version_history(spark, hostile_dir), {}
    ).split("Exchange hash")
    assert "posexplode" in reduce_side and "posexplode" not in map_side


def test_join_summary_uses_skew_join_for_hot_key(spark, final_plan):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 500) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined_df.agg(F.sum(col("id") * col("count"))), AGGRESSIVE_SKEW_JOIN_CONF
    )


def test_daily_ranking_uses_skew_join_for_day_with_many_markets(
    spark, work, final_plan
):
    bars = spark.range(0, 30_000, 1, 8).selectExpr(
        f"{T0} + IF(id % 2 = 0, 0, id % 200) * {24 * HOUR} AS agg_timestamp",
        "'bybit' AS exchange",
        "string(id div 2) AS market",
        "double(id + 1) AS volume_quot",
    )
    work.store(AGGREGATES, bars.to(AGGREGATES.schema))
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        ranks = cross_market.top_markets_daily(spark, work.root)
    assert re.search(
        r"skew=true\) \[exchange, utc_date\].*rival",
        final_plan(ranks, AGGRESSIVE_SKEW_JOIN_CONF),
    )


def test_write_from_many_tasks_avoids_small_files(spark, tmp_path):
    events_df = spark.range(0, 4000, 1, 20).selectExpr(
        f"{T0} + id % 90 * {24 * HOUR} AS event_timestamp"
    )
    table = Warehouse(spark, str(tmp_path)).store(EVENTS, events_df.to(EVENTS.schema))
    assert (
        len(list(Path(table.path).glob("*/*/*.parquet"))),
        table.read().count(),
    ) == (3, 4000)
