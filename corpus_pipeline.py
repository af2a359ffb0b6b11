"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. See each operator's docstring for how it handles nulls, empty text and duplicate
rows. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wickline.llm import queries as recipe
from wickline.llm.corpus import read_table, apply_preserving_columns
from wickline.llm.mixing import mix_sources, assign_cyclic_weights
from wickline.llm.simhash import drop_near_duplicates
from wickline.llm.suffix_dedup import remove_duplicate_spans
from wickline.llm.toxicity import drop_toxic, train_toxicity
from wickline.session import build_session, new_scratch_path
from wickline.sources.folders import Folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents classified as toxic."""
    return drop_toxic(
        docs, train_toxicity(docs, recipe.read_training_labels(spark, sf_dir))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents using SimHash, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate spans, drop documents left empty as a result, and recompute ``n_chars``."""
    deduped_df = remove_duplicate_spans(docs, recipe.MIN_DUPLICATE_BYTES)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into shuffled shards to match the source weights. Upsampled copies keep their ID."""
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return apply_preserving_columns(
        docs,
        ("doc_id", "source", "text"),
        lambda df: mix_sources(
            df, weights, recipe.MIX_BUDGET_RATIO, recipe.MAX_EPOCHS
        ).rows,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing plan: one row per chunk of each document occurrence, with its sequence ID and offset."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written to a table named after its stage, under ``output`` (default: the shared scratch directory),
    and read back. Stages whose output table already exists are skipped.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = _materialize_table(
            spark, output_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, then assemble token IDs from the packing plan and write them to the ``sequences`` table."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; give the same one to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    plan_df = run(spark, args.tables, args.output)
    mixed_df = read_table(spark, args.output, STAGES[-2][0])
    _materialize_table(
        spark,
        args.output,
        "sequences",
        partial(recipe.planned_sequences, mixed_df, plan_df),
    )


def _materialize_table(
    spark: SparkSession, path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    folder = Folder(spark, path)
    staging_name = f"_staging-{uuid4().hex}"
    if not folder.has(f"{name}.parquet"):
        compute().write.parquet(f"{path}/{staging_name}")
        folder.rename(staging_name, f"{name}.parquet")
    return read_table(spark, path, name)


if __name__ == "__main__":
    main()
