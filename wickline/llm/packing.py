"""Bin-pack document pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length histogram, whose
size is bounded by the capacity. The solution is a short list of packing patterns, each with the number of sequences
that use it. Each piece is assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from wickline.llm.offsets import with_offsets
from wickline.session import materialize_scratch_table

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, repeat count)`` pairs that pack every piece in the length histogram.

    Each sequence is filled greedily with the longest pieces that fit. If it has more than one, the shortest is replaced
    by the pair of unpacked pieces that best fills the resulting free space, provided that this improves utilization.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must be between 1 and {capacity} long.")
    unpacked_counts = np.zeros(capacity + 1, np.int64)
    unpacked_counts[list(histogram)] = list(histogram.values())
    while unpacked_counts.any():
        available_counts, pattern, free_space = (
            unpacked_counts.copy(),
            Counter(),
            capacity,
        )
        while len(
            candidate_lengths := np.flatnonzero(available_counts[: free_space + 1])
        ):
            length = int(candidate_lengths[-1])
            pattern[length] = min(int(available_counts[length]), free_space // length)
            available_counts[length] -= pattern[length]
            free_space -= length * pattern[length]
        min_length = min(pattern)
        if (
            pattern.total() > 1
            and sum(
                pair := _find_best_fit_pair(available_counts, free_space + min_length)
            )
            > min_length
        ):
            pattern = pattern + Counter(pair) - Counter([min_length])
        repeats = min(
            int(unpacked_counts[length]) // count for length, count in pattern.items()
        )
        unpacked_counts[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def place_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``. Both are zero-based with no gaps.

    Existing columns with those names are overwritten; others are preserved. Duplicate rows each get a slot. Raises
    ``ValueError`` for lengths that are null or outside 1 to ``capacity``. Deterministic; evaluates ``pieces_df`` once.
    """
    pieces_df = materialize_scratch_table(
        pieces_df.drop("sequence_id", "offset"), "pieces"
    )
    # Group all out-of-range lengths under null so that the collected histogram's size is bounded by the capacity.
    length = when(col("length").between(1, capacity), col("length"))
    slots = _build_slot_table(
        dict(pieces_df.groupBy(length).count().collect()), capacity
    )

    ranked_df = with_offsets(
        pieces_df.select("length", struct("*").alias("piece")),
        "length",
        ["piece"],
        lit(1),
        "rank",
    )
    joined_df = ranked_df.join(
        broadcast(pieces_df.sparkSession.createDataFrame(slots)), "length"
    )
    return joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` concatenated in order and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", col("ids").cast("string").alias("ids")))
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            array_join("pieces.ids", "").cast("binary").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_fit_pair(
    unpacked_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``, or ``()``. Ties save short pieces, which are easy to pack."""
    lengths = np.flatnonzero(unpacked_counts[:free_space])
    short_lengths = lengths[lengths <= free_space // 2][::-1]
    long_lengths = lengths[
        np.searchsorted(lengths, free_space - short_lengths, "right") - 1
    ]
    totals = np.where(
        (long_lengths > short_lengths) | (unpacked_counts[short_lengths] > 1),
        short_lengths + long_lengths,
        0,
    )
    return (
        (int(long_lengths[totals.argmax()]), int(short_lengths[totals.argmax()]))
        if totals.any()
        else ()
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping rank ranges to sequences and offsets, with one row per pattern and length.

    Each pattern leaves too few pieces of some length to repeat, so the row count is bounded by the capacity alone.
    """
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * count
        next_sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
