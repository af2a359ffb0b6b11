import hashlib
import os
import random
from bisect import bisect
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import make_documents_df, make_documents_df_with_ids, random_text
from wickline.llm import sorted_runs, suffix_dedup
from wickline.llm.corpus import read_table
from wickline.llm.queries import repeated_passages
from wickline.llm.sorted_runs import decode_run, encode_run, merge_runs, sort_suffixes
from wickline.llm.suffix_dedup import (
    SortLimits,
    mark_duplicate_spans,
    remove_duplicate_spans,
)
from wickline.llm.suffix_windows import (
    SuffixBatch,
    iter_anchored_suffixes,
    prefix_length,
    find_duplicate_windows,
)


def brute_force_duplicate_mask(texts: list[bytes], window: int) -> list[list[bool]]:
    window_starts = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        hash(text[i : i + window])
        for text, offsets in zip(texts, window_starts)
        for i in offsets
    )
    masks = [[False] * len(text) for text in texts]
    for text, offsets, mask in zip(texts, window_starts, masks):
        for i in offsets:
            if counts[hash(text[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
    return masks


def brute_force_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    for text, mask in zip(encoded, brute_force_duplicate_mask(encoded, window)):
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), mask.__getitem__)
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in duplicate_runs], kept_bytes))
    return results


def collect_dedup_results(marked_df):
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in marked_df.orderBy("doc_id").collect()
    ]


def make_sorted_run(strings):
    return list(
        sort_suffixes(
            (string, string[:2], (-i, 7, i)) for i, string in enumerate(strings)
        )
    )


two_letter_strings = st.text("ab", max_size=40).map(str.encode)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(two_letter_strings, max_size=12), max_size=9))
def test_merge_runs_returns_sorted_entries_with_common_prefix_lengths(groups):
    runs = [
        decode_run(encode_run(make_sorted_run(group))) if group else iter(())
        for group in groups
    ]
    merged = list(merge_runs(runs))
    expected = sorted(string for group in groups for string in group)
    assert [entry[1] for entry in merged] == expected
    assert [entry[0] for entry in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert sorted(entry[1:] for entry in merged) == sorted(
        entry[1:] for group in groups for entry in make_sorted_run(group)
    )


def test_merge_runs_does_not_rescan_known_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [
        make_sorted_run(b"x" * 150 + rng.randbytes(4) for _ in range(50))
        for _ in range(16)
    ]
    original_common_prefix = sorted_runs.common_prefix
    scanned_lengths = []

    def spy_common_prefix(left, right, known=0):
        scanned_lengths.append(original_common_prefix(left, right, known) - known)
        return scanned_lengths[-1] + known

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    merged = list(merge_runs([iter(run) for run in runs]))
    assert sum(scanned_lengths) == sum(entry[0] for entry in merged) - sum(
        entry[0] for run in runs for entry in run
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(two_letter_strings, max_size=8),
    st.integers(1, 14),
    st.sets(two_letter_strings, max_size=2),
)
def test_duplicate_windows_from_anchored_suffixes_match_brute_force(
    texts, window, hot_prefixes
):
    batch = SuffixBatch(
        window, frozenset(prefix[: prefix_length(window)] for prefix in hot_prefixes)
    )
    for doc_id, text in enumerate(texts):
        for suffix, left_context, offset in iter_anchored_suffixes(text, window):
            batch.add(suffix, left_context, (doc_id, 0, offset))
    masks = [[False] * len(text) for text in texts]
    for doc_id, _, start, end in [
        *batch.repeats,
        *find_duplicate_windows(sort_suffixes(batch.suffixes), window),
    ]:
        masks[doc_id][start:end] = [True] * (end - start)
    assert masks == brute_force_duplicate_mask(texts, window)


def make_adversarial_texts():
    rng = random.Random(2)
    passage = random_text(rng, 70)
    line = random_text(rng, 20)
    original = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    boundary_text = bytes(rng.choices(range(97, 123), k=399)).decode()
    return [
        *(
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
            for _ in range(150)
        ),
        *(f"{random_text(rng, 30)} {line} {random_text(rng, 30)}" for _ in range(150)),
        *[original] * 60,
        *(f"{original[:offset]}#{original[offset:]}" for offset in range(0, 800, 37)),
        f"1{boundary_text[:200]}2",
        f"3{boundary_text[:200]}4",
        f"5{boundary_text[200:]}6",
        f"7{boundary_text[200:]}8",
        long_text,
        long_text[29_000:36_000],
        "a" * 70_000,
        "b" * 200,
        "c" * 201,
        "short",
        "",
        None,
    ]


@pytest.mark.parametrize(
    "sizes", [SortLimits(), SortLimits(range_bytes=8000, batch_suffixes=500, fan_out=5)]
)
def test_duplicate_spans_match_brute_force_with_single_or_multiple_shuffles(
    spark, sizes
):
    texts = make_adversarial_texts()
    assert collect_dedup_results(
        mark_duplicate_spans(
            make_documents_df(spark, texts).repartition(5), sizes=sizes
        )
    ) == brute_force_dedup(texts, 200)


def test_boilerplate_line_does_not_skew_range_partitions(spark):
    rng = random.Random(3)
    line = random_text(rng, 25)
    texts = [
        f"{random_text(rng, 12)} {line} {random_text(rng, 12)}" for _ in range(600)
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "doc_id AS id", "0L AS text_hash", "binary(text) AS text"
    )
    splitters, hot_prefixes = suffix_dedup._choose_splitters(docs_df, 200, SortLimits())
    assert any(prefix in line.encode() for prefix in hot_prefixes)

    batch = SuffixBatch(200, hot_prefixes)
    for doc_id, text in enumerate(texts):
        for suffix, left_context, offset in iter_anchored_suffixes(text.encode(), 200):
            batch.add(suffix, left_context, (doc_id, 0, offset))
    partition_sizes = Counter(
        bisect(splitters, suffix) for suffix, _, _ in batch.suffixes
    )
    assert len(partition_sizes) >= 8
    assert max(partition_sizes.values()) < 1.5 * len(batch.suffixes) / 8


def test_rows_with_null_or_duplicate_ids_are_treated_as_separate_documents(spark):
    rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (2, "12345-x"),
        (2, "unrelated"),
        (None, "y+12345"),
        (None, "zzzz"),
    ]
    marked_df = mark_duplicate_spans(make_documents_df_with_ids(spark, rows), window=5)
    assert Counter(
        (row.doc_id, bytes(row.kept)) for row in marked_df.collect()
    ) == Counter(
        [
            (1, b""),
            (1, b""),
            (2, b"-x"),
            (2, b"unrelated"),
            (None, b"y+"),
            (None, b"zzzz"),
        ]
    )


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    texts = ["1é-same-é2", "3ĩ-same-è4", "-same-", "alone", "", None]
    conflicting_columns = {
        name: lit(name)
        for name in ("removed", "kept", "_key", "_bytes", "others", "left", "a.b")
    }
    docs_df = make_documents_df(spark, texts).withColumns(conflicting_columns)
    deduped_df = remove_duplicate_spans(docs_df, window=6)
    assert deduped_df.columns == docs_df.columns
    assert [tuple(row) for row in deduped_df.orderBy("doc_id").collect()] == [
        (doc_id, text, *conflicting_columns)
        for doc_id, text in [(0, "12"), (1, "34"), (3, "alone"), (4, ""), (5, None)]
    ]
    assert collect_dedup_results(
        mark_duplicate_spans(docs_df, window=6)
    ) == brute_force_dedup(texts, 6)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).count() == 0


def test_repeated_passages_match_brute_force_on_sample(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_dedup([doc.text for doc in docs], 200)
        )
    ]
    assert [
        tuple(row)
        for row in repeated_passages(spark, sample_dir).orderBy("doc_id").collect()
    ] == expected
