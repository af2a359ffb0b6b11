import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.texts import (
    make_documents_df,
    make_documents_df_with_ids,
    get_physical_plan,
    random_text,
)
from wickline.llm.components import connected_components, spanning_forest
from wickline.llm.corpus import read_table
from wickline.llm.hamming import allocate_thresholds, group_bits, find_hamming_edges
from wickline.llm.queries import simhash_groups
from wickline.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from wickline.session import materialize_scratch_table, session_settings

HIGH_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1g"}


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, repeat=2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    long_text = random_text(random.Random(1), 70_000)
    texts = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "One",
        "A b  C",
        "É é x y z",
        "a b c d a b c d a",
        long_text,
    ]
    actual = (
        make_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(simhash("text"))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == [
        reference_simhash(text) for text in texts
    ]


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((50, 3, 6)).cumsum(axis=2) ** 3
    valid_allocations = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for query_costs, actual in zip(costs, allocate_thresholds(costs)):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda choice: query_costs[range(3), np.add(choice, 1)].sum(),
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(2).integers(2, size=(2000, 65)).astype(float)
    bits[:, 64] = 1
    bits[:, 0:64:4] = bits[:, [0]]
    groups = group_bits(bits.T @ bits, 3)
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert set(range(0, 64, 4)) <= set(groups[0])


@pytest.mark.parametrize(("distance", "parts"), [(4, None), (4, 6), (0, None)])
def test_hamming_edge_components_match_brute_force_on_skewed_and_dense_data(
    spark, distance, parts
):
    rng = random.Random(3)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    seeds = [rng.getrandbits(64) for _ in range(150)] + [
        rng.getrandbits(30) << 20 for _ in range(150)
    ]
    values = {
        *seeds,
        *(flip_bits(seed, rng.randint(3, 5)) for seed in seeds),
        *(flip_bits(centre, 2) for _ in range(400)),
    }
    signed_values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, parts, block_size=32
    ).collect()
    pairs = brute_force_near_pairs(dict(zip(signed_values, signed_values)), distance)
    assert reference_components(signed_values, edges) == reference_components(
        signed_values, pairs
    )
    assert len(edges) < 8 * len(signed_values)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(-1, -leaf) for leaf in range(2, 300)]
        + [(999, 999)]
    )
    expected = reference_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    labels = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).collect()
    assert sorted(row.node for row in labels) == sorted(expected)
    assert len({row.component for row in labels}) == 2
    assert reference_components(expected, labels) == expected
    assert dict(spanning_forest(np.array(edges)).tolist()) == {
        a: b for a, b in expected.items() if a != b
    }


def test_dedup_keeps_one_row_per_group_regardless_of_ids_and_column_names(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 4000)
    duplicate_text = random_text(rng, 50)
    unique_text = random_text(rng, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (None, long_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, unique_text),
    ]
    rows += [(9, None), (8, " "), (None, "x")]
    docs_df = make_documents_df_with_ids(spark, rows).withColumns(
        {name: lit(1) for name in ("key", "rank", "fingerprint")}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(deduped_df).split("SortMergeJoin")[0]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [(*rows[i], 1, 1, 1) for i in (1, 3, 5, 7, 8)], key=str
    )


def test_hamming_join_does_not_broadcast_probes_or_index(spark):
    fingerprints_df = materialize_scratch_table(
        spark.range(300).select(xxhash64("id").alias("fingerprint")), "prints"
    )
    with session_settings(spark, HIGH_BROADCAST_THRESHOLD_CONF):
        edges_df = find_hamming_edges(fingerprints_df, 4)
        edges_df.collect()
        assert not re.search("BroadcastHashJoin.*Inner", get_physical_plan(edges_df))


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_groups_are_joined_to_documents_without_broadcast(spark, operator):
    with session_settings(spark, HIGH_BROADCAST_THRESHOLD_CONF):
        result_df = operator(make_documents_df(spark, ["one", "one", "two"]))
        result_df.collect()
        assert "Broadcast" not in get_physical_plan(result_df)


def test_components_are_labelled_without_broadcast(spark):
    with session_settings(spark, HIGH_BROADCAST_THRESHOLD_CONF):
        labels_df = connected_components(
            spark.range(8).selectExpr("id AS a", "id + 1 AS b")
        )
        assert len({row.component for row in labels_df.collect()}) == 1
        assert "Broadcast" not in get_physical_plan(labels_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_simhash_groups_match_brute_force_on_sample(spark, sample_dir):
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text)
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
