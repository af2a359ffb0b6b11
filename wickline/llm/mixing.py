"""Mix sources according to target weights and distribute the result across shuffled output shards.

Each source's documents are concatenated in random order for as many epochs as its target requires, and this stream is
split into blocks. A binary tree over the shards divides the per-source block quotas: each node splits its quotas
between its children with one multivariate hypergeometric draw. Quotas are therefore met exactly, block counts are
balanced across shards, and each shard has the source distribution of a global block shuffle. A shard needs only the
draws on its own root-to-leaf path, and takes a disjoint slice of a permutation of each stream's blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickline.llm.corpus import join_results, word_count
from wickline.llm.offsets import with_offsets
from wickline.session import materialize_scratch_table

Source = str | None

#: Limits the number of sources, since one row per source is collected and broadcast.
MAX_SOURCES = 100_000
#: NumPy's sampler requires fewer than a billion items. The block size is increased to stay below that limit.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class ShardingConfig:
    """Output sharding settings. Sizes use the same unit as document size. Does not affect which documents are sampled."""

    block_size: int = 4096
    shard_size: int = 1 << 20
    min_shards: int = 64


@dataclass(frozen=True)
class Mixture:
    #: Sampled rows, one per occurrence, with a zero-based ``epoch``, ``shard`` and the in-shard sort key ``position``.
    rows: DataFrame
    #: ``source``, ``source_size`` and ``target``: at most ``MAX_SOURCES`` rows.
    sources: DataFrame


def assign_cyclic_weights(
    docs_df: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign the weights in ``pattern`` to sources round-robin, in code point order with nulls last."""
    source_names = [
        row.source for row in _collect_source_rows(docs_df.select("source").distinct())
    ]
    return dict(zip(sorted(source_names, key=_nulls_last_key), cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``share`` of the total size by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_size = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            remaining_size * positive_weights[source] / remaining_weight,
        )
        remaining_size -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    sharding: ShardingConfig = ShardingConfig(),
    seed: int = 0,
) -> Mixture:
    """Sample whole documents from each ``source`` until it is within half a document of its target size.

    ``size`` defaults to the word count of ``text``. Documents repeat only after a full epoch of their source.
    Null is a valid source; sources with no weight and documents with no size are excluded. Rows with the same
    ``doc_id``, source and size, including null ids, all count and are sampled together. Added columns overwrite existing
    ones of the same name. The result is deterministic for given rows and seed, regardless of order or partitioning.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    join_key = struct("doc_id", "source", size.alias("size"))
    doc_sizes_df = docs_df.select(join_key.alias("key")).groupBy("key").count()
    doc_sizes_df = materialize_scratch_table(
        doc_sizes_df.selectExpr("key", "key.source", "key.size * count AS size"),
        "sizes",
    )

    source_sizes = dict(
        _collect_source_rows(doc_sizes_df.groupBy("source").agg(F.sum("size")))
    )
    targets = compute_capped_targets(source_sizes, weights, share, max_epochs)
    source_names = sorted(source_sizes, key=_nulls_last_key)
    sources_df = docs_df.sparkSession.createDataFrame(
        pa.table(
            {
                "number": pa.array(range(len(source_names)), pa.int64()),
                "source": pa.array(source_names, pa.string()),
                "source_size": pa.array(
                    [source_sizes[name] for name in source_names], pa.int64()
                ),
                "target": pa.array(
                    [float(targets[name]) for name in source_names], pa.float64()
                ),
            }
        )
    )

    total_target = sum(targets.values())
    block_size = max(sharding.block_size, math.ceil(total_target / _MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(targets[name] / block_size) for name in source_names], np.int64
    )
    shards = max(sharding.min_shards, math.ceil(total_target / sharding.shard_size))
    block_assignments_df = docs_df.sparkSession.range(shards).mapInArrow(
        partial(_sample_blocks, quotas, shards, seed),
        "number long, block long, shard long",
    )

    doc_sizes_df = doc_sizes_df.filter("size > 0").join(
        broadcast(sources_df), doc_sizes_df.source.eqNullSafe(sources_df.source)
    )
    samples_df = _build_source_streams(
        doc_sizes_df.select("key", "size", "number", "source_size", "target"), seed
    )
    # Force a sort-merge join: Spark estimates the assignments' size from the shard range and would broadcast any size.
    samples_df = samples_df.withColumn("block", expr(f"start div {block_size}")).join(
        block_assignments_df.hint("merge"), ["number", "block"]
    )
    plan_df = samples_df.select(
        "key", "epoch", "shard", xxhash64(lit(seed), "key", "epoch").alias("position")
    )
    mixed_df = (
        join_results(docs_df, join_key, plan_df, "inner")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    return Mixture(mixed_df, sources_df.drop("number"))


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the quota tree and return the per-source block counts for all preceding shards and for this shard."""
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        sample_size = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, sample_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _sample_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield block assignments for the given shards. A stride coprime to its quota permutes each source's blocks."""
    rng = np.random.default_rng(seed)
    shifts, candidate_strides = rng.integers(quotas + 1, size=(2, len(quotas)))
    strides = np.array(
        [
            _next_coprime(candidate, quota)
            for candidate, quota in zip(candidate_strides, quotas)
        ],
        np.int64,
    )
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quotas(quotas, shards, shard, seed)
            source_ids = np.arange(len(quotas)).repeat(shard_quotas)
            positions = (
                np.arange(len(source_ids))
                + (offsets + shard_quotas - shard_quotas.cumsum())[source_ids]
            )
            block_ids = (positions * strides[source_ids] + shifts[source_ids]) % quotas[
                source_ids
            ]
            yield pa.record_batch(
                {
                    "number": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(source_ids), shard),
                }
            )


def _next_coprime(start: int, modulus: int) -> int:
    return next(
        candidate
        for candidate in count(int(start))
        if math.gcd(candidate, modulus) == 1
    )


def _build_source_streams(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per document occurrence: ``key``, source ``number``, ``epoch`` and ``start`` offset in the stream.

    The final epoch includes the documents that fit, plus the one that most reduces the distance to the target, if any.
    """
    offsets_df = materialize_scratch_table(
        with_offsets(doc_sizes_df, "number", [lit(seed), "key"], col("size"), "offset"),
        "tape",
    )
    full_epochs = floor(col("target") / col("source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    fits_last_epoch = col("offset") + col("size") <= remainder

    overflow_df = offsets_df.filter(~fits_last_epoch)
    filled_sizes_df = overflow_df.groupBy("number").agg(F.min("offset").alias("filled"))
    gap = remainder - col("filled")
    best_fit_df = (
        overflow_df.join(broadcast(filled_sizes_df), "number")
        .filter(col("size") < 2 * gap)
        .groupBy("number", "filled")
        .agg(
            F.min(struct(F.abs(col("size") - gap), "offset"))["offset"].alias("offset")
        )
    )
    num_epochs = (
        full_epochs + (fits_last_epoch | col("filled").isNotNull()).cast("int")
    ).cast("int")
    offset = when(col("epoch") == full_epochs, coalesce("filled", "offset")).otherwise(
        col("offset")
    )
    return (
        offsets_df.join(broadcast(best_fit_df), ["number", "offset"], "left")
        .withColumn(
            "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
        )
        .select(
            "key",
            "number",
            "epoch",
            (col("epoch") * col("source_size") + offset).alias("start"),
        )
    )


def _collect_source_rows(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before giving them weights."
        )
    return rows


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
