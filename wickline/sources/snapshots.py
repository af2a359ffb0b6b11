"""Snapshots for external consumers: plain Parquet at a fixed path, replaced on each write."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from wickline.schemas import TableSpec
from wickline.sources.folders import Folder
from wickline.sources.tables import build_partitioned_writer

_CURRENT_DIR = "current"


def write_snapshot(df: DataFrame, spec: TableSpec, target: str) -> str:
    """Replace ``<target>/current`` with ``df`` and return that path. Readers never see a partial or mixed snapshot.

    The previous snapshot is retained in a sibling ``_earlier-<id>`` directory, which readers ignore.
    """
    folder = Folder(df.sparkSession, target)
    run_id = uuid4().hex
    build_partitioned_writer(df, spec).parquet(f"{target}/_staging-{run_id}")
    if folder.has(_CURRENT_DIR):
        folder.rename(_CURRENT_DIR, f"_earlier-{run_id}")
    folder.rename(f"_staging-{run_id}", _CURRENT_DIR)
    return f"{target}/{_CURRENT_DIR}"
