"""Exact substring deduplication using a distributed suffix merge sort that tracks longest common prefixes (LCPs).

1. Sample the suffixes to choose splitters that define range partitions of bounded size.
2. Each task sorts its suffixes in batches, partitions each batch at the splitters and shuffles the front-coded runs.
3. Each range partition merges its runs with a loser tree. This yields its part of the sparse suffix array and the
   LCP array, which identifies the duplicates.

Sampling only affects load balancing: any splitters give the same result. Exact copies are resolved before the shuffle,
and suffixes with a hot (very frequent) prefix are spread across several ranges, so skew cannot overload a single task.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wickline.llm.corpus import (
    limit_arrow_batch_size,
    apply_preserving_columns,
    get_shuffle_partitions,
    unique_column_name,
    encode_utf8,
    join_results,
)
from wickline.llm.sorted_runs import (
    SuffixEntry,
    decode_run,
    encode_run,
    merge_runs,
    sort_suffixes,
)
from wickline.llm.suffix_windows import (
    SLICE_WINDOWS,
    Span,
    SuffixBatch,
    iter_anchored_suffixes,
    prefix_length,
    find_duplicate_windows,
    deduplicate_entries,
)
from wickline.operators.frames import with_pushdown_barrier
from wickline.session import checkpoint_dataframe

_SAMPLES_PER_RANGE = 64
_SPANS_PER_BATCH = 50_000
_SPAN_COLUMNS = ("id", "text_hash", "start", "end")
_SPANS_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
# ``settled`` carries already resolved duplicate spans through the shuffle, flattened and spread evenly across runs.
_RUNS_SCHEMA = "target int, run binary, settled array<long>"
_RUNS_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "run": pa.binary(), "settled": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SortLimits:
    """Memory limits for the sort. None of them affects the result."""

    #: Bytes of text per merge task. The suffixes need about three times as much memory.
    range_bytes: int = 12 << 20
    #: Number of suffixes a task sorts per batch.
    batch_suffixes: int = 90_000
    #: Maximum runs per batch. With more ranges than this, multiple shuffle rounds are used to keep runs long.
    fan_out: int = 4096
    #: Caps the number of splitters collected and broadcast. Past this limit, ranges grow instead.
    max_ranges: int = 1 << 20


def mark_duplicate_spans(
    docs: DataFrame, window: int = 200, sizes: SortLimits = SortLimits()
) -> DataFrame:
    """Mark every byte of ``text`` covered by a ``window``-byte substring that also occurs at another position.

    Texts are encoded as UTF-8, with null treated as empty. Matches may overlap or occur within one document, but never
    cross document boundaries. All occurrences are marked, including the first. Each row is a separate document, even
    if its ``doc_id`` is null or repeated, so identical rows are duplicates of each other. Adds or replaces two columns:

    - ``removed``: the sorted, maximal duplicate spans, as byte offsets ``start`` and exclusive ``end``;
    - ``kept``: the remaining bytes, which may start or end in the middle of a character.
    """
    if not 1 <= window <= SLICE_WINDOWS:
        raise ValueError(f"The window must be between 1 and {SLICE_WINDOWS} bytes.")
    limit_arrow_batch_size(docs.sparkSession)
    join_key = struct(
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("id"),
        F.hash("text").cast("long").bitwiseAND(0xFFFFFFFF).alias("text_hash"),
    )
    texts = docs.select(
        join_key.alias("key"), encode_utf8("text").alias("text")
    ).select("key.*", "text")
    spans = _find_duplicate_spans(texts.filter(length("text") >= window), window, sizes)
    marked = join_results(docs, join_key, _merge_overlapping_spans(spans))
    return _with_kept_bytes(
        marked.withColumn("removed", coalesce("removed", array())),
        whole_characters=False,
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = 200, sizes: SortLimits = SortLimits()
) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from ``text``, preserving the input columns.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. Documents that become empty are
    dropped. Documents without duplicates, including null and empty ones, are returned unchanged.
    """

    def remove_spans(df: DataFrame) -> DataFrame:
        marked = _with_kept_bytes(
            mark_duplicate_spans(df, window, sizes), whole_characters=True
        )
        is_unchanged = F.size("removed") == 0
        remaining_text = when(is_unchanged, col("text")).otherwise(
            col("kept").cast("string")
        )
        return with_pushdown_barrier(marked, "text", remaining_text).filter(
            is_unchanged | (col("text") != "")
        )

    return apply_preserving_columns(docs, ("doc_id", "text"), remove_spans)


def _find_duplicate_spans(
    texts: DataFrame, window: int, sizes: SortLimits
) -> DataFrame:
    splitters, hot_prefixes = _choose_splitters(texts, window, sizes)
    num_ranges = len(splitters) + 1
    sc = texts.sparkSession.sparkContext
    splitters = sc.broadcast(splitters)
    hot_prefixes = sc.broadcast(hot_prefixes)
    first_stride, *remaining_strides = _compute_shuffle_strides(
        num_ranges, sizes.fan_out
    )

    # Sort for determinism: a retried task must build the same batches and send the same rows to the same ranges.
    runs = texts.sortWithinPartitions("id", "text_hash").mapInArrow(
        partial(
            _sort_locally,
            window,
            sizes.batch_suffixes,
            hot_prefixes,
            splitters,
            first_stride,
        ),
        _RUNS_SCHEMA,
    )
    for stride in remaining_strides:
        runs = runs.repartitionById(num_ranges, "target").mapInArrow(
            partial(_merge_and_partition, splitters, stride), _RUNS_SCHEMA
        )
    return runs.repartitionById(num_ranges, "target").mapInArrow(
        partial(_merge_and_find_duplicates, window), _SPANS_SCHEMA
    )


def _compute_shuffle_strides(num_ranges: int, fan_out: int) -> list[int]:
    """Return the number of ranges a run spans in each shuffle round. The last stride is always 1."""
    num_rounds = max(1, math.ceil(math.log(num_ranges, fan_out)))
    branching_factor = math.ceil(num_ranges ** (1 / num_rounds))
    return [
        branching_factor**remaining_rounds
        for remaining_rounds in reversed(range(num_rounds))
    ]


def _choose_splitters(
    texts: DataFrame, window: int, sizes: SortLimits
) -> tuple[list[bytes], frozenset[bytes]]:
    """Return the range boundaries and the hot prefixes (those that fill a range). Only hot prefixes span ranges."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0]
    if not total_bytes:
        return [], frozenset()

    def estimate_num_ranges(text_bytes: float) -> float:
        return min(
            max(get_shuffle_partitions(texts), text_bytes / sizes.range_bytes),
            sizes.max_ranges,
        )

    prefix_len = prefix_length(window)
    excerpt_stride = 8 * window
    bytes_per_anchor = (window - prefix_len + 2) / 2
    sample_fraction = min(
        1.0,
        estimate_num_ranges(total_bytes)
        * _SAMPLES_PER_RANGE
        * bytes_per_anchor
        / total_bytes,
    )
    starts = F.filter(
        sequence(lit(1), length("text"), lit(excerpt_stride)),
        lambda start: pmod(xxhash64("id", start), lit(1 << 40))
        < sample_fraction * (1 << 40),
    )
    excerpts = texts.withColumn("start", explode(starts)).select(
        "id",
        "text_hash",
        substring("text", col("start"), excerpt_stride + window - 1).alias("text"),
    )
    excerpts = checkpoint_dataframe(excerpts.hint("rebalance"))

    hot_prefixes: frozenset[bytes] = frozenset()
    # Hot prefixes expand into many more suffixes, so recompute the boundaries once with those included.
    for _ in range(2):
        sample = excerpts.mapInArrow(
            partial(_list_suffixes, window, sizes.batch_suffixes, hot_prefixes),
            "suffix binary",
        )
        sample = checkpoint_dataframe(sample)
        sample_size = sample.count()
        boundaries = _collect_every_nth(
            sample,
            math.ceil(
                sample_size
                / estimate_num_ranges(sample_size * bytes_per_anchor / sample_fraction)
            ),
        )
        repeated_prefixes = {
            prefix
            for prefix, count in Counter(
                boundary[:prefix_len] for boundary in boundaries
            ).items()
            if count > 1
        }
        if repeated_prefixes <= hot_prefixes:
            break
        hot_prefixes |= repeated_prefixes
    return (
        sorted(
            {
                (
                    boundary
                    if boundary[:prefix_len] in hot_prefixes
                    else boundary[:prefix_len]
                )
                for boundary in boundaries
            }
        ),
        hot_prefixes,
    )


def _collect_every_nth(sample: DataFrame, step: int) -> list[bytes]:
    # Each partition's ids start at a multiple of a power of two. An odd step avoids bias towards any row offset.
    step = max(step, _SAMPLES_PER_RANGE) | 1
    numbered = sample.orderBy("suffix").withColumn(
        "number", monotonically_increasing_id()
    )
    return [
        bytes(row.suffix)
        for row in numbered.filter(col("number") % step == step - 1).collect()
    ]


def _iter_suffix_batches(
    window: int, size: int, crowded: frozenset[bytes], texts: Iterable[pa.RecordBatch]
) -> Iterator[SuffixBatch]:
    batch = SuffixBatch(window, crowded)
    for record_batch in texts:
        for doc_id, text_hash, text in zip(
            record_batch["id"].to_pylist(),
            record_batch["text_hash"].to_pylist(),
            record_batch["text"],
        ):
            for suffix, left_context, offset in iter_anchored_suffixes(
                text.as_py(), window
            ):
                batch.add(suffix, left_context, (doc_id, text_hash, offset))
                if len(batch) >= size:
                    yield batch
                    batch.clear()
    if batch:
        yield batch


def _list_suffixes(
    window: int, size: int, crowded: frozenset[bytes], texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_suffix_batches(window, size, crowded, texts):
        yield pa.record_batch(
            {
                "suffix": pa.array(
                    [suffix for suffix, _, _ in batch.suffixes], pa.binary()
                )
            }
        )


def _sort_locally(
    window: int,
    size: int,
    crowded: Broadcast,
    splitters: Broadcast,
    stride: int,
    texts: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_suffix_batches(window, size, crowded.value, texts):
        yield _partition_into_runs(
            sort_suffixes(batch.suffixes), batch.repeats, splitters.value, stride
        )


def _merge_and_partition(
    splitters: Broadcast, stride: int, received: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, resolved_spans = _merge_received_runs(received)
    yield _partition_into_runs(
        deduplicate_entries(entries, resolved_spans),
        resolved_spans,
        splitters.value,
        stride,
    )


def _merge_and_find_duplicates(
    window: int, received: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, resolved_spans = _merge_received_runs(received)
    for spans in batched(
        chain(resolved_spans, find_duplicate_windows(entries, window)), _SPANS_PER_BATCH
    ):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*spans)], _SPAN_COLUMNS
        )


def _merge_received_runs(
    received: Iterable[pa.RecordBatch],
) -> tuple[Iterator[SuffixEntry], list[Span]]:
    """Return a partition's merged entries and resolved spans in a deterministic order, regardless of arrival order."""
    runs, resolved_spans = [], []
    for record_batch in received:
        runs += record_batch["run"].to_pylist()
        resolved_spans += batched(
            record_batch["settled"].flatten().to_numpy().tolist(), len(_SPAN_COLUMNS)
        )
    return merge_runs([decode_run(run) for run in sorted(runs)]), sorted(resolved_spans)


def _partition_into_runs(
    entries: Iterable[SuffixEntry],
    resolved_spans: list[Span],
    splitters: list[bytes],
    stride: int,
) -> pa.RecordBatch:
    """Encode one run per group of ``stride`` ranges and assign it to a target partition within that group."""
    boundaries = splitters[stride - 1 :: stride]
    targets, runs = [], []
    for bucket, bucket_entries in groupby(
        entries, lambda entry: bisect(boundaries, entry[1])
    ):
        runs.append(encode_run(list(bucket_entries)))
        first_range = bucket * stride
        targets.append(
            first_range
            + zlib.crc32(runs[-1]) % min(stride, len(splitters) + 1 - first_range)
        )
    spans_by_run = [
        list(chain.from_iterable(resolved_spans[run_index :: len(runs)]))
        for run_index in range(len(runs))
    ]
    return pa.record_batch([targets, runs, spans_by_run], schema=_RUNS_ARROW_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(struct("id", "text_hash").alias("key"), "start", "end")
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("stretch", count_if("after_gap").over(window_spec))
        .groupBy("key", "stretch")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _with_kept_bytes(marked: DataFrame, whole_characters: bool) -> DataFrame:
    """Set ``kept`` to the bytes outside the removed spans."""
    temp_column = unique_column_name(marked, "_bytes")
    text_bytes = col(temp_column)
    removed = col("removed")

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        if not whole_characters:
            return offset
        candidates = [offset + direction * distance for distance in range(4)]
        return coalesce(
            *(
                when(~substring(text_bytes, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    def extract_segment(start: Column, end: Column) -> Column:
        start = align_to_char_boundary(start, 1)
        end = align_to_char_boundary(end, -1)
        return substring(text_bytes, start + 1, end - start).cast("string")

    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], length(text_bytes).cast("long"))
    # Joining the segments as strings copies each byte once and skips UTF-8 validation.
    kept_bytes = array_join(zip_with(starts, ends, extract_segment), "").cast("binary")
    return (
        with_pushdown_barrier(marked, temp_column, encode_utf8("text"))
        .withColumn("kept", kept_bytes)
        .drop(temp_column)
    )
