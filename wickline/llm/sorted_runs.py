"""Sorted suffix runs: front coding for the shuffle, and a k-way merge that reuses longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

#: Document id, text hash and byte offset of the suffix.
SuffixLocation = tuple[int, int, int]
#: LCP length with the previous suffix in the run, the suffix, its reversed left context and its location.
SuffixEntry = tuple[int, bytes, bytes, SuffixLocation]

_INTS_PER_ENTRY = 6
_EXHAUSTED = -1
_EMPTY_NODE = sys.maxsize


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length. The first ``known`` bytes are assumed equal and skipped."""
    end = min(len(left), len(right))
    if known == end or left[known] != right[known]:
        return known
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def sort_suffixes(
    suffixes: Iterable[tuple[bytes, bytes, SuffixLocation]],
) -> Iterator[SuffixEntry]:
    """Yield the suffixes in sorted order, each with its LCP length relative to the previous one."""
    previous = b""
    for suffix, left_context, location in sorted(suffixes):
        yield common_prefix(previous, suffix), suffix, left_context, location
        previous = suffix


def encode_run(entries: Sequence[SuffixEntry]) -> bytes:
    """Front-code consecutive entries into a compressed block, omitting the prefix shared with the previous suffix."""
    lcps, suffixes, left_contexts, locations = zip(*entries)
    lcps = (0, *lcps[1:])
    tails = [suffix[lcp:] for lcp, suffix in zip(lcps, suffixes)]
    metadata = np.array(
        [lcps, list(map(len, tails)), list(map(len, left_contexts)), *zip(*locations)],
        "<i8",
    )
    # Group bytes by significance so that the high-order bytes form long runs of zeros.
    byte_planes = metadata.view(np.uint8).reshape(-1, 8).T.tobytes()
    header = zstandard.compress(byte_planes, 1)
    return (
        len(header).to_bytes(4)
        + header
        + zstandard.compress(b"".join(tails) + b"".join(left_contexts)[::-1], 3)
    )


def decode_run(block: bytes) -> Iterator[SuffixEntry]:
    """Decode a compressed block, yielding one entry at a time."""
    header_end = 4 + int.from_bytes(block[:4])
    byte_planes = np.frombuffer(zstandard.decompress(block[4:header_end]), np.uint8)
    metadata = (
        byte_planes.reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(_INTS_PER_ENTRY, -1)
        .astype(np.int64)
    )
    payload = zstandard.decompress(block[header_end:])
    suffix = b""
    tail_start = 0
    context_end = len(payload)
    for lcp, tail_length, context_length, doc_id, text_hash, offset in zip(
        *map(memoryview, metadata)
    ):
        suffix = suffix[:lcp] + payload[tail_start : tail_start + tail_length]
        yield lcp, suffix, payload[context_end - context_length : context_end][::-1], (
            doc_id,
            text_hash,
            offset,
        )
        tail_start += tail_length
        context_end -= context_length


def merge_runs(runs: Sequence[Iterator[SuffixEntry]]) -> Iterator[SuffixEntry]:
    """Merge sorted runs with a loser tree, yielding each entry with its LCP length relative to the previous one.

    Each node stores the losing run and the LCP of its head with the winner. After the overall winner is emitted, its
    LCP is therefore known for every node on its path and for the next entry in its run. The string with the longer
    LCP sorts first, so bytes are compared only when the LCPs are equal, starting at that offset.
    """
    num_runs = len(runs)
    heads: list[SuffixEntry | None] = [None] * num_runs
    # Empty-node sentinels beat every run. Each one that reaches the root loads another run, initializing the tree.
    losers = list(range(num_runs))
    loser_lcps = [_EMPTY_NODE] * num_runs
    winner = 0
    while num_runs:
        head = heads[winner] = next(runs[winner], None)
        lcp = head[0] if head else _EXHAUSTED
        node = (winner + num_runs) >> 1
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = node_lcp, lcp
            elif node_lcp == lcp and _EXHAUSTED < lcp < _EMPTY_NODE:
                winner_suffix = heads[winner][1]
                node_suffix = heads[losers[node]][1]
                match_length = loser_lcps[node] = common_prefix(
                    winner_suffix, node_suffix, lcp
                )
                if (
                    node_suffix[match_length : match_length + 1]
                    < winner_suffix[match_length : match_length + 1]
                ):
                    winner, losers[node] = losers[node], winner
            node >>= 1
        if lcp == _EXHAUSTED:
            return
        if lcp != _EMPTY_NODE:
            _, suffix, left_context, location = heads[winner]
            yield lcp, suffix, left_context, location
