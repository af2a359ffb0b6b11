"""Test the read and write semantics of tables, the event queue and replay."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import HOUR, T0, arrow_table, values, write_table
from wickline.functions.clock import ALL_TIME, TimeRange
from wickline.schemas import EVENT_QUEUE, LONG, TEXT, TableSpec, make_schema
from wickline.session import run_concurrently
from wickline.sources import tables
from wickline.sources.folders import Folder
from wickline.sources.queue import kafka_records_to_deliveries, publish, subscribe
from wickline.sources.replay import replay
from wickline.sources.tables import Warehouse, build_upsert_action
from wickline.streaming.runner import start_stream

NOTES = TableSpec(
    "notes",
    make_schema(name=TEXT, time=LONG, note=TEXT),
    "time",
    key=("lower(name)", "time"),
)


@pytest.fixture
def notes(spark):
    def make_df(*rows):
        return spark.createDataFrame(
            arrow_table(
                NOTES, (dict(zip(NOTES.columns, row, strict=True)) for row in rows)
            )
        )

    return make_df


def collect_micro_batches(stream, work):
    batches, stream = [], stream.drop("nan_measures")
    query = start_stream(
        stream,
        lambda batch_df, _: batches.append(values(batch_df)),
        work.checkpoint("test"),
        None,
    )
    query.awaitTermination()
    return batches


def test_labelled_append_is_idempotent(work, notes):
    table = work.table(NOTES)
    for label in ("run_1", "run_1", "1"):
        table.append(notes(("a", T0, label)), label)
    assert values(table.read(), "note") == [("1",), ("run_1",)]
    assert work.spark.read.parquet(table.path).count() == 2


def test_upsert_replaces_and_deletes_only_matching_keys(work, notes):
    table = work.table(NOTES)
    table.append(
        notes(
            ("a", T0, "old"),
            ("A", T0, "older"),
            ("a", T0 + HOUR, "same day"),
            ("b", T0, "doomed"),
        )
    )
    changes_df = notes(("A", T0, "new"), ("b", T0, None), ("c", 0, "first"))
    table.upsert(changes_df.select("*", build_upsert_action(col("note").isNotNull())))
    table.upsert(notes(("c", 0, "second")))
    table.append(notes(("c", 0, "appended later")))
    expected = [
        ("A", T0, "new"),
        ("a", T0 + HOUR, "same day"),
        ("c", 0, "appended later"),
        ("c", 0, "second"),
    ]
    assert values(table.read()) == expected
    assert values(table.read(TimeRange(T0, T0))) == expected[:1]

    table.compact()
    assert values(table.read()) == expected
    assert [Path(path).is_dir() for path in table.obsolete_paths()] == [True] * 4


def test_small_writes_are_compacted_without_changing_results(work, notes, monkeypatch):
    monkeypatch.setattr(tables, "_FOLD_WIDTH", 3)
    table, rng, expected = work.table(NOTES), Random(1), []
    for i in range(22):
        row = (rng.choice("ab"), T0 + i // 12 * HOUR, str(i))
        action = rng.choice(["append", "keep", "delete"])
        if action == "append":
            table.append(notes(row), f"run_{i}")
        else:
            table.upsert(
                notes(row).select("*", build_upsert_action(lit(action == "keep"))),
                f"run_{i}",
            )
            expected = [
                existing_row for existing_row in expected if existing_row[:2] != row[:2]
            ]
        expected += [row] * (action != "delete")
    table.append(notes(("c", T0, "a repeated run")), "run_0")

    monkeypatch.delattr(Folder, "names")
    table.append(notes())
    assert table.is_written()
    assert values(table.read()) == sorted(expected)
    for time_range, expected_dir_count in {ALL_TIME: 4, TimeRange(0, 1): 1}.items():
        assert (
            len({Path(file).parents[1] for file in table.read(time_range).inputFiles()})
            == expected_dir_count
        )


def test_table_supports_concurrent_appends(work, notes, monkeypatch):
    monkeypatch.setattr(tables, "_FOLD_WIDTH", 3)
    table = work.table(NOTES)
    rows = [("a", T0 + i, "") for i in range(8)]
    run_concurrently(work.spark, *(partial(table.append, notes(row)) for row in rows))
    assert (
        values(table.read())
        == values(work.spark.read.parquet(table.path), *NOTES.columns)
        == rows
    )


def test_uncommitted_write_is_not_visible_and_can_be_retried(
    work, notes, stop_before_commit
):
    table = work.store(NOTES, notes(("a", T0, "stored")))
    with stop_before_commit("notes.parquet"):
        table.replace(notes(("a", T0, "new")), "run")
    assert values(table.read(), "note") == [("stored",)]
    table.replace(notes(("a", T0, "new")), "run")
    assert values(table.read(), "note") == [("new",)]


def test_empty_write_reads_as_empty_table(work, notes):
    table = work.store(NOTES, notes())
    table.upsert(notes())
    assert values(table.read(TimeRange(0, T0))) == []


def test_range_read_is_inclusive_and_prunes_month_partitions(work, notes):
    timestamps = (-1, T0 - 1, T0, T0 + HOUR, T0 + HOUR + 1, 2**63 - 1)
    table = work.store(
        NOTES, notes(*(("a", timestamp, "") for timestamp in timestamps))
    )
    for file in Path(table.path).glob("*/utc_month=202402/*.parquet"):
        file.write_bytes(b"made unreadable by the test")
    assert values(table.read(TimeRange(T0, T0 + HOUR)), "time") == [(T0,), (T0 + HOUR,)]


def test_external_table_is_read_only_and_working_copy_is_writable(
    spark, tmp_path, notes
):
    external_rows = [{"name": name, "time": T0, "note": "theirs"} for name in "ab"]
    source = Warehouse(spark, write_table(tmp_path, NOTES, external_rows))
    with pytest.raises(ValueError, match="written by something else"):
        source.table(NOTES).append(notes())

    working_copy = source.working_copy(NOTES).table(NOTES)
    assert values(working_copy.read()) == values(source.read(NOTES))
    working_copy.upsert(notes(("a", T0, "ours")))
    assert values(working_copy.read_with_actions()) == [
        ("a", T0, "ours", "upserted"),
        ("b", T0, "theirs", "kept"),
    ]
    working_copy.compact()
    assert values(working_copy.read(), "note") == [("ours",), ("theirs",)]
    assert values(source.read(NOTES), "note") == [("theirs",)] * 2


@pytest.mark.parametrize("name", ["with space", "a[1]{b,c}", "key=value", "50%"])
def test_warehouse_path_supports_special_characters(spark, tmp_path, notes, name):
    table = Warehouse(spark, str(tmp_path / name)).store(NOTES, notes(("a", T0, "x")))
    table.upsert(notes(("a", T0, "y")))
    assert values(table.read()) == [("a", T0, "y")]


def test_sink_partitions_batches_by_month_in_one_compaction(work, notes):
    sink = work.sink(NOTES)
    next_month = T0 + 31 * 24 * HOUR
    batch_df = work.store(
        replace(NOTES, name="source"), notes(("a", T0, "x"), ("a", next_month, "y"))
    ).read()
    for _ in range(64):
        sink.append(batch_df)
    partitions = sorted(
        path.name for path in Path(sink.path).glob("_folded/*/utc_month=*")
    )
    assert (partitions, len(sink.obsolete_paths())) == (
        ["utc_month=202403", "utc_month=202404"],
        64,
    )
    assert values(sink.read()) == [("a", T0, "x")] * 64 + [("a", next_month, "y")] * 64


def test_non_sink_writer_compacts_all_pending_sink_writes(work, notes):
    for i in range(9):
        work.sink(NOTES).upsert(notes(("a", T0, str(i))))
    table = work.table(NOTES)
    table.upsert(notes(("b", T0, "x")))
    assert (values(table.read()), len(table.obsolete_paths())) == (
        [("a", T0, "8"), ("b", T0, "x")],
        10,
    )


def test_label_with_path_traversal_is_rejected(work, notes):
    with pytest.raises(ValueError, match="label"):
        work.table(NOTES).append(notes(), "../elsewhere")


def test_subscription_limits_in_flight_messages(work):
    queue = work.table(EVENT_QUEUE)
    messages_df = work.spark.range(0, 50, 1, 2).selectExpr(
        "id AS message_id", "id AS publish_timestamp", "'{}' AS body"
    )
    publish(messages_df, queue, messages_per_file=10)
    batches = collect_micro_batches(
        subscribe(queue, max_in_flight=25, messages_per_file=10), work
    )
    assert max(map(len, batches)) <= 25
    assert sorted(row for batch in batches for row in batch) == values(messages_df)
    with pytest.raises(ValueError, match="cannot be read"):
        subscribe(queue, max_in_flight=5, messages_per_file=10)


def test_replay_preserves_rows_and_order_within_batch_size_limit(spark, work, tmp_path):
    rows = [
        {"message_id": i, "publish_timestamp": i * 7919 % 50, "body": ""}
        for i in range(9000)
    ]
    backlog = Warehouse(spark, write_table(tmp_path, EVENT_QUEUE, rows)).table(
        EVENT_QUEUE
    )
    batches = collect_micro_batches(
        replay(backlog, work, order_by=["publish_timestamp"], max_rows=2500), work
    )

    timestamps = [
        timestamp for batch in batches for timestamp in sorted(row[1] for row in batch)
    ]
    assert timestamps == sorted(row["publish_timestamp"] for row in rows)
    assert max(map(len, batches)) <= 2500
    assert (
        collect_micro_batches(
            replay(backlog, work, order_by=["publish_timestamp"], max_rows=2500), work
        )
        == []
    )


def test_replay_reads_small_files_in_place(spark, work, tmp_path):
    data_dir = write_table(
        tmp_path, EVENT_QUEUE, [{"message_id": i} for i in range(6)], files=6
    )
    batches = collect_micro_batches(
        replay(Warehouse(spark, data_dir).table(EVENT_QUEUE), work), work
    )
    assert list(map(len, batches)) == [2, 2, 2]
    assert not list(Path(work.root).glob("*.parquet"))


def test_replay_splits_only_oversized_files(spark, work):
    backlog = work.table(EVENT_QUEUE)
    for start, end in [(0, 500), (500, 510), (510, 520), (520, 530)]:
        ids_df = spark.range(start, end, 1, 1)
        publish(
            ids_df.selectExpr(
                "id AS message_id", "id AS publish_timestamp", "'' AS body"
            ),
            backlog,
        )
    batches = collect_micro_batches(replay(backlog, work, max_rows=160), work)
    assert sorted(row[0] for batch in batches for row in batch) == list(range(530))
    assert max(map(len, batches)) <= 160
    assert (
        spark.read.parquet(f"{work.root}/event_queue_segments.parquet").count() == 500
    )


def test_kafka_records_are_converted_to_deliveries(spark):
    records_df = spark.sql("""
        SELECT partition, offset, timestamp_millis(5) AS timestamp, CAST(value AS BINARY) AS value
        FROM VALUES (0, 7L, '{}'), (1, 7L, NULL) AS records(partition, offset, value)
    """)
    assert values(kafka_records_to_deliveries(records_df).drop("nan_measures")) == [
        (7, 5, "{}"),
        (2**47 + 7, 5, ""),
    ]
