"""Test helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import io
import random
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an ber co del é fu gra hin is jo ka lü mor ne op pra qui ros ta un ve wy ñu 漢".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
