"""End-to-end test of the hourly jobs through the CLI."""

from tests.helpers import assert_same_rows, run_sql, values
from wickline import schemas
from wickline.cli import main
from wickline.plans import aggregate, ingest_sql
from wickline.schemas import AGGREGATES, WRITE_TIME


def test_cli_runs_pipeline_from_plan_to_export(
    spark, hostile_dir, work, tmp_path, capsys
):
    def run_cli(command):
        table_args = ["--table", "fetch_pages", f"{hostile_dir}/fetch_pages.parquet"]
        main([*command.split(), "--warehouse", work.root, *table_args])

    run_cli("plan --feeds bybit_kline --symbols ABCUSDT --run-time 2024-03-01T00:10")
    assert values(work.read(schemas.FETCH_TASKS), "exchange", "kind", "symbol") == [
        ("bybit", "kline", "ABCUSDT")
    ]

    run_cli("ingest --feeds bybit_kline")
    assert_same_rows(
        work.read(schemas.RAW_BYBIT_KLINE),
        run_sql(hostile_dir, ingest_sql.INGEST_BYBIT_KLINE),
    )

    run_cli("generate --feeds bybit_kline --sink queue --run-time 2024-03-01T00:10")
    run_cli("stream collector")
    run_cli("aggregate --run-time 2024-03-01T00:20")
    initial_aggregates = work.read(AGGREGATES).toArrow()
    assert len(set(values(initial_aggregates, "agg_timestamp"))) == 3

    run_cli("aggregate --upsert --run-time 2024-03-01T00:30")
    run_cli("catch-up")
    run_cli("compact aggregates_1h")
    assert_same_rows(
        work.read(AGGREGATES).drop(WRITE_TIME),
        initial_aggregates.drop_columns(WRITE_TIME),
    )
    assert_same_rows(
        aggregate.current_aggregates(spark, work.root), work.read(AGGREGATES)
    )

    capsys.readouterr()
    run_cli(f"export {tmp_path}/export --start 2024-02-29")
    exported_df = spark.read.parquet(capsys.readouterr().out.splitlines()[0])
    assert_same_rows(exported_df.drop("utc_date"), work.read(schemas.EVENTS))
