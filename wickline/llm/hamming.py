"""Exact Hamming-distance similarity join for 64-bit fingerprints, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into ``m`` parts and assign them
any thresholds of -1 or more that sum to ``distance - m + 1``. Two fingerprints within the distance are then within the
threshold in at least one part. Thresholds are chosen per fingerprint to minimize the estimated number of candidates,
which avoids probing parts where its value is common.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
)

from wickline.llm.components import spanning_forest
from wickline.llm.corpus import prevent_broadcast, get_shuffle_partitions
from wickline.operators.frames import join_summary

BITS = 64

#: Maximum width of the slices that a part's values are counted in. Bounds the histogram size.
_SLICE_BITS = 11
#: Approximate cost of shuffling and joining one probe, relative to verifying one candidate.
_PROBE_COST = 50
#: Maximum number of hot keys to salt per part. Bounds the size of their broadcast.
_MAX_HOT_VALUES = 100_000
_ROWS_PER_BATCH = 500_000


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    parts: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect two of the distinct ``fingerprint`` values iff a path of near pairs does.

    Every pair within ``max_distance`` is found, but each task emits only a spanning forest, so a dense cluster never
    yields all its pairs. Fingerprints that share a join key are verified in blocks of about ``block_size`` by separate
    tasks. The input is read several times. ``parts`` and ``block_size`` affect only performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be between 0 and {BITS - 1} bits.")
    co_occurrences = _count_bit_co_occurrences(fingerprints_df)
    total = int(co_occurrences[BITS, BITS])
    groups = group_bits(co_occurrences, parts or _choose_num_parts(total, max_distance))
    shares = fingerprints_df.sparkSession.sparkContext.broadcast(
        _compute_distance_distributions(fingerprints_df, groups, max_distance)
    )

    # Each fingerprint expands into dozens of probes, so partitions must not be sized by the input bytes.
    probes_df = fingerprints_df.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints_df), "fingerprint"
    )
    probes_df = probes_df.mapInArrow(
        partial(_generate_probes, groups, shares, total, max_distance),
        "value long, fingerprint long",
    )
    masks = [int(_bit_mask(group).view(np.int64)) for group in groups]
    values = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    index_df = fingerprints_df.select(explode(values).alias("value"), "fingerprint")
    candidates_df = _tiled_skew_join(
        probes_df, index_df, max(block_size, math.ceil(total / _MAX_HOT_VALUES))
    )
    return candidates_df.mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def group_bits(co_occurrences: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal-width parts, greedily adding the bit most correlated with those already in the part.

    This confines skew to a few parts, which threshold allocation can then avoid. ``co_occurrences`` counts how often
    two bits are both set, with an extra row and column for an always-set bit.
    """
    total = max(co_occurrences[BITS, BITS], 1)
    set_counts = co_occurrences[BITS, :BITS]
    covariance = co_occurrences[:BITS, :BITS] / total - np.outer(
        set_counts / total, set_counts / total
    )
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # A constant bit adds no information, so treat it as fully correlated.
    correlation = np.abs(
        np.divide(
            covariance,
            std_products,
            out=np.ones_like(std_products),
            where=std_products > 0,
        )
    )
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per fingerprint and part that guarantee full recall, by dynamic programming.

    ``costs[fingerprint, part, threshold + 1]`` covers the thresholds from -1 to the maximum distance.
    """
    num_rows, parts, num_choices = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, parts):
        candidate_costs = np.full((num_rows, num_choices, num_choices), np.inf)
        for choice in range(num_choices):
            candidate_costs[:, choice:, choice] = (
                min_costs[:, : num_choices - choice] + costs[:, part, choice, None]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining_budget = np.full(num_rows, num_choices - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.column_stack([remaining_budget, *reversed(allocations)]) - 1


def _choose_num_parts(total: int, max_distance: int) -> int:
    """Choose the cheapest part count for uniform fingerprints that leaves each part threshold budget to reallocate."""

    def estimate_cost(parts: int) -> float:
        thresholds = [(max_distance + 1 + part) // parts - 1 for part in range(parts)]
        num_probes = sum(
            _hamming_ball_size(BITS // parts, threshold) for threshold in thresholds
        )
        return num_probes * (_PROBE_COST + total / 2 ** (BITS // parts))

    return min(range(1, max_distance // 2 + 2), key=estimate_cost)


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


def _bit_mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _split_bit_group(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / _SLICE_BITS))


def _bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def _slice_values(bits: np.ndarray, bit_slice: np.ndarray) -> np.ndarray:
    return bits[:, bit_slice] @ (1 << np.arange(len(bit_slice)))


def _count_bit_co_occurrences(fingerprints_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        co_occurrences = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.column_stack([_bit_matrix(batch), np.ones(len(batch))])
            co_occurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(co_occurrences.size), "count": co_occurrences.ravel()}
        )

    counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        count_partition, "cell long, count double"
    )
    return _sum_counts(counts_df, (BITS + 1) ** 2).reshape(BITS + 1, BITS + 1)


def _compute_distance_distributions(
    fingerprints_df: DataFrame, groups: list[list[int]], max_distance: int
) -> list[np.ndarray]:
    """For each bit slice, compute the fraction of fingerprints at each exact distance from each possible value."""
    slices = [bit_slice for group in groups for bit_slice in _split_bit_group(group)]
    cell_exprs = []
    for slice_idx, bit_slice in enumerate(slices):
        value_expr = " + ".join(
            f"int(getbit(fingerprint, {bit})) * {1 << offset}"
            for offset, bit in enumerate(bit_slice)
        )
        cell_exprs.append(f"{slice_idx << _SLICE_BITS} + {value_expr}")
    counts_df = fingerprints_df.selectExpr(
        f"explode(array({', '.join(cell_exprs)})) AS cell", "1 AS count"
    )
    histograms = _sum_counts(counts_df, len(slices) << _SLICE_BITS).reshape(
        len(slices), -1
    )

    distributions = []
    for histogram, bit_slice in zip(histograms, slices):
        values = np.arange(1 << len(bit_slice))
        shares = np.zeros((len(values), max_distance + 1))
        shares[:, 0] = histogram[values] / max(histogram.sum(), 1)
        for bit in range(len(bit_slice)):
            shares[:, 1:] += shares[values ^ (1 << bit), :-1]
        distributions.append(shares)
    return distributions


def _sum_counts(counts_df: DataFrame, num_cells: int) -> np.ndarray:
    totals = np.zeros(num_cells)
    for cell, count in counts_df.groupBy("cell").sum("count").collect():
        totals[cell] = count
    return totals


def _estimate_costs(
    bits: np.ndarray, groups: list[list[int]], shares: list[np.ndarray], total: int
) -> np.ndarray:
    """Estimate candidate and probe cost per fingerprint, part and threshold, assuming slices are independent."""
    num_distances = shares[0].shape[1]
    costs = np.zeros((len(bits), len(groups), num_distances + 1))
    distributions = iter(shares)
    for part, group in enumerate(groups):
        distance_pmf, *slice_pmfs = (
            next(distributions)[_slice_values(bits, bit_slice)]
            for bit_slice in _split_bit_group(group)
        )
        for slice_pmf in slice_pmfs:
            convolved = [
                (distance_pmf[:, : distance + 1] * slice_pmf[:, distance::-1]).sum(
                    axis=1
                )
                for distance in range(num_distances)
            ]
            distance_pmf = np.column_stack(convolved)
        probe_counts = np.array(
            [
                _hamming_ball_size(len(group), threshold)
                for threshold in range(num_distances)
            ],
            float,
        )
        costs[:, part, 1:] = (
            total * distance_pmf.cumsum(axis=1) + _PROBE_COST * probe_counts
        )
    return costs


def _generate_probes(
    groups: list[list[int]],
    shares: Broadcast,
    total: int,
    max_distance: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and part, yield every value within the allocated Hamming threshold."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(
            _estimate_costs(_bit_matrix(batch), groups, shares.value, total)
        )
        for group, part_thresholds in zip(groups, thresholds.T):
            for threshold in np.intersect1d(part_thresholds, range(max_distance + 1)):
                flip_masks = np.array(
                    [
                        _bit_mask(bits)
                        for distance in range(threshold + 1)
                        for bits in combinations(group, distance)
                    ]
                )
                selected = fingerprints[part_thresholds == threshold]
                for chunk in np.array_split(
                    selected,
                    math.ceil(len(selected) * len(flip_masks) / _ROWS_PER_BATCH),
                ):
                    values = (
                        (chunk.view(np.uint64) & _bit_mask(group))[:, None] ^ flip_masks
                    ).view(np.int64)
                    yield pa.record_batch(
                        {
                            "value": values.ravel(),
                            "fingerprint": chunk.repeat(len(flip_masks)),
                        }
                    )


def _tiled_skew_join(
    probes_df: DataFrame, index_df: DataFrame, block_size: int
) -> DataFrame:
    """Join each probe to every block of fingerprints with the same ``value``, salting hot keys on both sides."""
    hot_counts_df = index_df.groupBy("value").count().filter(col("count") > block_size)
    hot_keys_df = broadcast(
        hot_counts_df.select(
            "value", ceil(col("count") / block_size).cast("int").alias("cuts")
        )
    )
    num_salts = coalesce("cuts", lit(1))
    salt = pmod(F.hash("fingerprint"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    blocks_df = (
        index_df.join(hot_keys_df, "value", "left")
        .groupBy("value", "cuts", salt.alias("block"))
        .agg(collect_list("fingerprint").alias("candidates"))
        .select("value", "block", all_salts.alias("lane"), "candidates")
    )
    probes_df = probes_df.join(hot_keys_df, "value", "left")
    probes_df = probes_df.select(
        "value", all_salts.alias("block"), salt.alias("lane"), "fingerprint"
    )
    return join_summary(
        probes_df, prevent_broadcast(blocks_df), ["value", "block", "lane"]
    ).select("fingerprint", "candidates")


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = np.empty((0, 2), np.int64)
    for near_pairs in _find_near_pairs(max_distance, batches):
        edges = np.concatenate([edges, near_pairs])
        if (
            len(edges) > _ROWS_PER_BATCH
            and len(edges := spanning_forest(edges)) > _ROWS_PER_BATCH // 2
        ):
            yield pa.record_batch(list(edges.T), ["a", "b"])
            edges = edges[:0]
    yield pa.record_batch(list(spanning_forest(edges).T), ["a", "b"])


def _find_near_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        chunk_size = max(
            1,
            _ROWS_PER_BATCH
            // int(batch["candidates"].value_lengths().to_numpy().max(initial=1)),
        )
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            candidates = chunk["candidates"].flatten().to_numpy()
            queries = (
                chunk["fingerprint"]
                .to_numpy()
                .repeat(chunk["candidates"].value_lengths().to_numpy())
            )
            # Each pair is found in both directions, so emit it only from the larger fingerprint.
            is_match = (candidates < queries) & (
                np.bitwise_count((candidates ^ queries).view(np.uint64)) <= max_distance
            )
            yield np.column_stack([queries[is_match], candidates[is_match]])
