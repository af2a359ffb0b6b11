"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A piece ends wherever the rolling hash of the last seven bytes falls below a threshold, so an edit changes only the
pieces it touches. Each piece contributes one signature character. The fingerprint format is
``block size:signature:signature``, where the second signature uses twice the block size. Fingerprints are not
compatible with other fuzzy hashing tools, which use different hash functions.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split,
    when,
)

from wickline.functions.columns import as_column
from wickline.llm.corpus import encode_utf8
from wickline.llm.rolling import compute_rolling_hashes

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_PIECES = 64

#: Shorter signatures match by chance too often, so their similarity is normalized by this length instead.
_MIN_SIGNIFICANT_LENGTH = 8
_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)


def piecewise_hash(text: Column | str) -> Column:
    """Compute the fingerprint of a text of any length. Null is treated as empty, which hashes to ``3::``.

    The block size is the smallest of 3, 6, 12 and so on that produces at most 64 pieces, so the text is never truncated
    and pieces are never merged.
    """

    @arrow_udf("string")
    def piecewise_hash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data.as_py()) for data in texts], pa.string()
        )

    return piecewise_hash_udf(encode_utf8(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein similarity of two fingerprints, from 0 to 1, normalized by the longer signature's length.

    Only signatures with the same block size are compared; if both pairs qualify, the higher score is used. Returns 0
    if the fingerprints share no block size, 1 if they are equal, and null if either is null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        when(as_column(left) == as_column(right), 1.0)
        .when(
            left_size == right_size,
            greatest(
                _signature_similarity(left_fine, right_fine),
                _signature_similarity(left_coarse, right_coarse),
            ),
        )
        .when(
            2 * left_size == right_size, _signature_similarity(left_coarse, right_fine)
        )
        .when(
            left_size == 2 * right_size, _signature_similarity(left_fine, right_coarse)
        )
        .when(left_size != right_size, 0.0)
    )


def _compute_fingerprint(data: bytes) -> str:
    if not data:
        return f"{MIN_BLOCK_SIZE}::"
    # Invert the hashes because a run of zero bytes hashes to zero and would trigger a boundary at every block size.
    hashes = ~compute_rolling_hashes(bytes(CONTEXT_BYTES - 1) + data, CONTEXT_BYTES)
    block_size = MIN_BLOCK_SIZE
    if len(data) > MAX_PIECES:
        max_threshold = int(np.partition(hashes[:-1], MAX_PIECES - 1)[MAX_PIECES - 1])
        while max_threshold < _trigger_threshold(block_size):
            block_size *= 2
    return f"{block_size}:{_compute_signature(hashes, block_size)}:{_compute_signature(hashes, 2 * block_size)}"


def _trigger_threshold(block_size: int) -> int:
    return (1 << 32) // block_size


def _compute_signature(hashes: np.ndarray, block_size: int) -> str:
    piece_starts = np.append(
        0, np.flatnonzero(hashes[:-1] < _trigger_threshold(block_size)) + 1
    )
    piece_hashes = np.add.reduceat(hashes, piece_starts, dtype=np.uint32)
    return (
        _ALPHABET[(piece_hashes ^ (piece_hashes >> 16)) % len(_ALPHABET)]
        .tobytes()
        .decode()
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    fields = split(fingerprint, ":")
    return fields[0].cast("long"), fields[1], fields[2]


def _signature_similarity(left: Column, right: Column) -> Column:
    max_length = greatest(length(left), length(right))
    return (max_length - levenshtein(left, right)) / greatest(
        max_length, lit(_MIN_SIGNIFICANT_LENGTH)
    )
