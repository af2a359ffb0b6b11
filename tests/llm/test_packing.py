import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import make_documents_df, make_documents_df_with_ids, random_text
from wickline.llm import tokens
from wickline.llm.corpus import read_table
from wickline.llm.packing import assemble_sequences, best_two_fit, place_pieces
from wickline.llm.queries import TOKENIZER_FILENAME, packed_pieces, build_packing_plan
from wickline.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def assert_contiguous(placements, capacity):
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_swaps_shortest_chunk_for_pair_when_greedy_packing_is_suboptimal():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_pattern_fill_matches_brute_force_reference(lengths):
    unpacked = Counter(lengths)
    for pattern, repeats in best_two_fit(Counter(lengths), 30):
        greedy, remaining = [], []
        for length in sorted(unpacked.elements(), reverse=True):
            (greedy if sum(greedy) + length <= 30 else remaining).append(length)
        swap_totals = [
            sum(greedy[:-1]) + sum(pair)
            for pair in combinations(remaining, 2)
            if len(greedy) > 1
        ]
        assert sum(pattern.elements()) == max(
            total for total in [sum(greedy), *swap_totals] if total <= 30
        )
        unpacked.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert set(unpacked.values()) == {0}


def test_pattern_count_stays_bounded_for_billions_of_chunks():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**8) * 300 // (300 + length)
        for length in range(1, 2049)
    }
    patterns = list(best_two_fit(histogram, 2048))
    assert len(patterns) < 3 * 2048
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(repeats for _, repeats in patterns) < 1.001 * total_tokens / 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer_before_and_after_assembly(spark, name):
    # The special token in this text is synthetic test input.
    edge_case_text = (
        "İ ΣΑΣ é ́a b\x1cc\x00 d\x0b\x0ce <|endoftext|>'s  it 's 😀 123\r\n"
    )
    rows = [
        (1, edge_case_text),
        (1, edge_case_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "x " * 15),
        (5, "x " * 16),
    ]
    rows.append((6, random_text(random.Random(2), 3000)))
    chunks_df = tokenize_and_chunk(
        make_documents_df_with_ids(spark, rows).withColumn("length", lit("own")),
        resolve_tokenizer_path(name),
        16,
        0,
    )
    placements_df = place_pieces(
        chunks_df.withColumns({"rank": lit("own"), "offset": lit("own")}), 16
    )
    placements = placements_df.collect()
    assert Counter(row[:5] for row in placements) == Counter(
        reference_chunks(rows, name, 16)
    )
    assert {row.rank for row in placements} == {"own"}
    assert_contiguous(placements, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(placements_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in placements
    )


def test_word_cache_preserves_token_ids_across_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", 500)
    encoder = tokens._CachingEncoder(
        resolve_tokenizer_path(TOKENIZER_FILENAME).read_text("utf-8")
    )
    rng = random.Random(3)
    fragments = [*" \t\n\r\x0b\x0c\x1c\x85\xa0\u2028aAJΣé\u030c\u0301.,'1<|漢", "'s"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "größe", "the", *'ÿÉ!"#$%&)*:;?']
    texts = pa.array(
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    )
    assert encoder._word_by_word
    actual = [
        ids
        for start in range(0, 3000, 50)
        for ids in encoder.encode(texts.slice(start, 50)).to_pylist()
    ]
    assert actual == [
        chunk[4][:-4]
        for chunk in reference_chunks(
            enumerate(texts.to_pylist()), TOKENIZER_FILENAME, 2048
        )
    ]


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_chunk_length_raises_value_error(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        place_pieces(spark.createDataFrame([(length,)], "length long"), 16)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(make_documents_df(spark, [])).count() == 0


def test_packs_sample_data_within_one_percent_of_lower_bound(spark, sample_dir):
    placements = packed_pieces(spark, sample_dir).collect()
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(docs, TOKENIZER_FILENAME, 2048)
    ]
    assert sorted(row[:5] for row in placements) == sorted(expected)
    assert assert_contiguous(placements, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in placements) / 2048
    )
