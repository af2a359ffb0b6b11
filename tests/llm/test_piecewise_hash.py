import random

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import make_documents_df, random_text
from wickline.llm.piecewise_hash import fingerprint_similarity, piecewise_hash
from wickline.llm.rolling import compute_rolling_hashes

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def reference_piecewise_hash(text):
    padded = bytes(6) + (text or "").encode()
    rolling_hashes = [
        2**32 - 1 - int(compute_rolling_hashes(padded[pos : pos + 7], 7)[0])
        for pos in range(len(padded) - 6)
    ]

    def compute_signature(block_size):
        signature, chunk_hash = "", 0
        for pos, rolling_hash in enumerate(rolling_hashes, 1):
            chunk_hash = (chunk_hash + rolling_hash) % 2**32
            if rolling_hash < 2**32 // block_size or pos == len(rolling_hashes):
                signature = signature + ALPHABET[(chunk_hash ^ chunk_hash >> 16) % 64]
                chunk_hash = 0
        return signature

    size = next(
        3 << level for level in range(40) if len(compute_signature(3 << level)) <= 64
    )
    return f"{size}:{compute_signature(size)}:{compute_signature(2 * size)}"


def test_fingerprints_match_bytewise_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "é",
        "a" * 65,
        "\x00" * 500,
        "ab" * 400,
        *(random_text(rng, count) for count in (5, 30, 30, 900)),
    ]
    actual = (
        make_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(piecewise_hash("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        reference_piecewise_hash(text) for text in texts
    ]
    assert make_documents_df(spark, []).select(piecewise_hash("text")).collect() == []


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng, rows = random.Random(2), []
    for count in [60, 400, 3000] * 10 + [100_000]:
        text = random_text(rng, count)
        unrelated = random_text(rng, count)
        edit_start = rng.randrange(len(text) * 9 // 10)
        edit_length = len(text) // 10
        rows.append(
            (
                text,
                text[:edit_start]
                + unrelated[: edit_length + 3]
                + text[edit_start + edit_length :],
                unrelated,
            )
        )
    fingerprints_df = spark.createDataFrame(
        rows, "text string, edited string, other string"
    )
    fingerprints_df = fingerprints_df.select(
        *(piecewise_hash(name).alias(name) for name in fingerprints_df.columns)
    )
    for edited, unrelated in fingerprints_df.select(
        fingerprint_similarity("text", "edited"),
        fingerprint_similarity("text", "other"),
    ).collect():
        assert unrelated < 0.25 < 0.5 < edited < 1


def test_compares_only_signatures_with_matching_block_size(spark):
    cases = [
        ("3::", "3::", 1),
        ("3::", "3:A:A", 0),
        ("3:AB:C", "3:AD:C", 1 / 8),
        ("6:ABCDEFGHIJ:KLMNO", "6:ABCDEFGHxJ:vwxyz", 0.9),
        ("6:xxxxxxxxxxxx:ABCDEFGHIJ", "12:ABCDEFGH:y", 0.8),
        ("6:ABCDEFGHIJ:ABCDEFGHIJ", "24:ABCDEFGHIJ:ABCDEFGHIJ", 0),
        (None, "3::", None),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "left string, right string"
    )
    actual = pairs_df.select(
        fingerprint_similarity("left", "right"),
        fingerprint_similarity(col("right"), col("left")),
    ).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx((case[2],) * 2) for case in cases
    ]
