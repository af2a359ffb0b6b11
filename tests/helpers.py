"""Helpers for writing small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wickline.schemas import TableSpec

HOUR = 3_600_000
MINUTE = 60_000
T0 = 1_709_251_200_000  # 2024-03-01 00:00 UTC


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def write_table(
    data_dir: Path, spec: TableSpec, rows: Sequence[Mapping], files: int = 1
) -> str:
    """Write rows round-robin across a table's Parquet files under ``data_dir``, and return ``data_dir``."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True)
    for file_index in range(files):
        pq.write_table(
            arrow_table(spec, rows[file_index::files]),
            table_dir / f"{file_index}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return all or selected columns as sorted row tuples. Sort by floats last so rounding does not affect order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, in any row order, with float tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_values(values(actual), values(expected))


def assert_same_values(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, with float tolerance."""
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected, strict=True):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
