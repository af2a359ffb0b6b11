"""Select the suffixes needed to find every duplicate window, and detect duplicates from their sorted order.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the start of its *minimizer*, the k-gram
inside it with the smallest hash. Equal windows have their anchors at equal offsets, so it is enough to sort the suffixes
that start at anchors, each with the bytes that its windows cover on either side. Hashes only select the suffixes;
window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from wickline.llm.rolling import compute_rolling_hashes
from wickline.llm.sorted_runs import SuffixEntry, SuffixLocation, common_prefix

#: Document id, text hash, and the start and exclusive end of a duplicate byte range.
Span = tuple[int, int, int, int]

#: Texts are scanned in slices of this many windows, so that a hash and a position can be packed into 32 bits.
SLICE_WINDOWS = 1 << 15


def prefix_length(window: int) -> int:
    """Return the minimizer length: short enough for sparse anchors, long enough that unrelated suffixes rarely collide."""
    return max(1, window // 6)


def iter_anchored_suffixes(
    text: bytes, window: int
) -> Iterator[tuple[bytes, bytes, int]]:
    """Yield each anchor's suffix (through its last window), reversed left context (to its first window) and offset."""
    prefix_len = prefix_length(window)
    kgrams_per_window = window - prefix_len + 1
    for chunk_start in range(0, len(text) - window + 1, SLICE_WINDOWS):
        chunk = text[chunk_start : chunk_start + SLICE_WINDOWS + window - 1]
        minimizers = compute_rolling_hashes(chunk, prefix_len) & np.uint32(0xFFFF0000)
        minimizers |= np.arange(len(minimizers), dtype=np.uint32)
        covered = 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        last_windows = [
            *np.flatnonzero(minimizers[1:] != minimizers[:-1]).tolist(),
            len(minimizers) - 1,
        ]
        first_window = 0
        for last_window, anchor in zip(
            last_windows, (minimizers[last_windows] & 0xFFFF).tolist()
        ):
            yield chunk[anchor : last_window + window], chunk[first_window:anchor][
                ::-1
            ], chunk_start + anchor
            first_window = last_window + 1


class SuffixBatch:
    """Buffers the suffixes of one run. Exact duplicates are recorded immediately, and only the first is kept.

    To mitigate skew, an anchor whose prefix is in ``hot_prefixes`` is expanded to one suffix per window. Those either
    differ early or are exact duplicates, so they can be distributed across many tasks.
    """

    def __init__(self, window: int, hot_prefixes: frozenset[bytes]) -> None:
        self.suffixes: list[tuple[bytes, bytes, SuffixLocation]] = []
        self.repeats: list[Span] = []
        self._unreported: dict[tuple[bytes, bytes], SuffixLocation | None] = {}
        self._window = window
        self._head = prefix_length(window)
        self._crowded = hot_prefixes

    def __len__(self) -> int:
        return len(self._unreported) + len(self.repeats)

    def clear(self) -> None:
        self.suffixes, self.repeats, self._unreported = [], [], {}

    def add(self, suffix: bytes, left_context: bytes, location: SuffixLocation) -> None:
        first_location = self._unreported.setdefault((suffix, left_context), location)
        if first_location is not location:
            self._report(location, len(left_context), len(suffix))
            if first_location:
                self._report(first_location, len(left_context), len(suffix))
                self._unreported[suffix, left_context] = None
        elif left_context and suffix[: self._head] in self._crowded:
            doc_id, text_hash, anchor = location
            span_bytes = left_context[::-1] + suffix
            for start in range(len(span_bytes) - self._window + 1):
                self.add(
                    span_bytes[start : start + self._window],
                    b"",
                    (doc_id, text_hash, anchor - len(left_context) + start),
                )
        else:
            self.suffixes.append((suffix, left_context, location))

    def _report(self, location: SuffixLocation, left_len: int, right_len: int) -> None:
        span = _make_span(location, left_len, right_len)
        last_span = self.repeats[-1] if self.repeats else None
        if (
            last_span
            and last_span[:2] == span[:2]
            and last_span[2] <= span[2] <= last_span[3]
        ):
            self.repeats[-1] = (*last_span[:3], max(last_span[3], span[3]))
        else:
            self.repeats.append(span)


def deduplicate_entries(
    entries: Iterable[SuffixEntry], duplicate_spans: list[Span]
) -> Iterator[SuffixEntry]:
    """Deduplicate sorted entries, adding the spans of duplicates and their first occurrences to ``duplicate_spans``."""
    seen: dict[bytes, SuffixLocation | None] = {}
    for entry in entries:
        lcp, suffix, left_context, location = entry
        if lcp < len(suffix):
            seen.clear()
        if left_context in seen:
            duplicate_spans.extend(
                _make_span(loc, len(left_context), len(suffix))
                for loc in (location, seen[left_context])
                if loc
            )
            seen[left_context] = None
        else:
            seen[left_context] = location
            yield entry


def find_duplicate_windows(
    entries: Iterable[SuffixEntry], window: int
) -> Iterator[Span]:
    """For each sorted entry, yield the span of the windows it shares with another entry, if any.

    Two entries share a window if their left and right match lengths sum to at least the window length. Intervals of the
    longest common prefix (LCP) array are closed bottom-up, which fixes the right match length. Within an interval,
    entries are sorted by reversed left context, so only neighbours need comparing rather than all pairs.
    """
    prefix_len = prefix_length(window)
    open_intervals: list[tuple[int, list]] = []
    group: list[tuple[bytes, SuffixLocation]] = []
    extents: dict[SuffixLocation, tuple[int, int]] = {}
    for lcp, _, left_context, location in chain(entries, [(0, b"", b"", None)]):
        while open_intervals and open_intervals[-1][0] >= lcp:
            right_len, previous_group = open_intervals.pop()
            group = _merge_groups(
                previous_group, group, right_len, window - right_len, extents
            )
        if lcp >= prefix_len:
            open_intervals.append((lcp, group))
        elif extents:
            yield from (
                _make_span(match_location, *extent)
                for match_location, extent in extents.items()
            )
            extents.clear()
        group = [(left_context, location)]


def _merge_groups(
    first: list,
    second: list,
    right_len: int,
    min_left_len: int,
    extents: dict[SuffixLocation, tuple[int, int]],
) -> list:
    """Merge the smaller group into the larger, updating ``extents`` for neighbours whose left match reaches ``min_left_len``."""
    smaller, larger = (first, second) if len(first) < len(second) else (second, first)
    for member in smaller:
        left_context, location = member
        if len(left_context) < min_left_len:
            continue
        position = bisect(larger, member)
        for other_context, other_location in larger[
            max(position - 1, 0) : position + 1
        ]:
            left_len = common_prefix(left_context, other_context)
            if left_len >= min_left_len:
                for match_location in (location, other_location):
                    max_left, max_right = extents.get(match_location, (0, 0))
                    extents[match_location] = max(max_left, left_len), max(
                        max_right, right_len
                    )
        larger.insert(position, member)
    return larger


def _make_span(location: SuffixLocation, left_len: int, right_len: int) -> Span:
    doc_id, text_hash, anchor = location
    return doc_id, text_hash, anchor - left_len, anchor + right_len
