import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from wickline.llm.corpus import read_table
from wickline.llm.mixing import (
    ShardingConfig,
    compute_capped_targets,
    mix_sources,
    assign_cyclic_weights,
    compute_shard_quotas,
)
from wickline.llm.queries import source_mix

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 150, "c": 840, "empty": 0}
    targets = compute_capped_targets(sizes, dict.fromkeys(sizes, 1), 0.9, 2)
    assert targets == {"a": 20, "b": 300, "c": pytest.approx(580), "empty": 0}
    assert compute_capped_targets(sizes, {"a": 1}, 1, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "empty": 0,
    }


def test_shard_quotas_are_exact_and_disjoint_with_hypergeometric_variance():
    quotas = np.array([40_000, 0, 7, 20_000])
    num_shards = 601
    offsets, shard_quotas = map(
        np.array,
        zip(
            *(
                compute_shard_quotas(quotas, num_shards, shard, 1)
                for shard in range(num_shards)
            )
        ),
    )
    assert (shard_quotas.sum(axis=0) == quotas).all()
    assert (offsets == shard_quotas.cumsum(axis=0) - shard_quotas).all()
    assert np.ptp(shard_quotas.sum(axis=1)) <= 1
    assert shard_quotas[:, 0].var() == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.2)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(1, source, "") for source in ("é", None, "a", "Z", "a")], DOCUMENT_SCHEMA
    )
    assert assign_cyclic_weights(docs, (3, 1, 2)) == {"Z": 3, "a": 1, "é": 2, None: 3}


def test_meets_source_targets_with_balanced_shards_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            rng.choice(["hot", "hot", "hot", "b", None]),
            "w " * rng.randint(1, 80),
        )
        for doc_id in range(3000)
    ]
    docs = spark.createDataFrame(
        [*rows, (3000, "b", None), (3001, "unweighted", "w")], DOCUMENT_SCHEMA
    )
    mix_kwargs = {
        "weights": {"hot": 1, "b": 5, None: 1},
        "sharding": ShardingConfig(50, 10_000, 4),
    }
    mix = mix_sources(docs, **mix_kwargs)
    sampled_pdf = mix.rows.toArrow().to_pandas().fillna("null")
    sampled_pdf["size"] = sampled_pdf.text.str.count("w")

    sizes = Counter()
    for _, source, text in rows:
        sizes[source or "null"] += text.count("w")
    uncapped_target = (sizes.total() + 1 - 2 * sizes["b"]) / 2
    targets = {"b": 2 * sizes["b"], "hot": uncapped_target, "null": uncapped_target}
    assert dict(sampled_pdf.groupby("source")["size"].sum()) == pytest.approx(
        targets, abs=1
    )
    copy_counts = sampled_pdf.groupby(["source", "doc_id"]).size()
    assert {source: set(copy_counts[source]) for source in sizes} == {
        "hot": {1},
        "b": {2},
        "null": {1, 2},
    }

    for _, shard in sampled_pdf.groupby("shard"):
        assert shard.position.is_monotonic_increasing
        assert 8000 < shard["size"].sum() < 12_000
        assert (shard.source == "b").mean() == pytest.approx(0.4, abs=0.15)
    assert (
        mix_sources(docs.repartition(3), **mix_kwargs)
        .rows.exceptAll(mix.rows)
        .isEmpty()
    )


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, "a", "x"),
        (2, "a", ""),
        (3, "wordless", None),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("own") for name in ("key", "size", "shard")}
    )
    sampled_rows = mix_sources(docs, {"a": 1, "wordless": 1}, share=2).rows.collect()
    assert Counter((row.doc_id, row.text) for row in sampled_rows) == {
        (1, "x y"): 4,
        (1, "z"): 2,
        (None, "x"): 2,
    }
    assert {(row.key, row.size, type(row.shard)) for row in sampled_rows} == {
        ("own", "own", int)
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], DOCUMENT_SCHEMA), {}).rows.count() == 0


def test_source_mix_reports_sizes_and_targets_for_sample_data(spark, sample_dir):
    report_pdf = source_mix(spark, sample_dir).toArrow().to_pandas()
    sizes = {
        doc.doc_id: len(doc.text.encode().split())
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    assert sorted(zip(report_pdf.doc_id, report_pdf["size"])) == sorted(sizes.items())
    assert (report_pdf.taken <= 2 * report_pdf["size"]).all()
    source_totals = report_pdf.groupby(
        ["source", "source_size", "target"], as_index=False
    )[["size", "taken"]].sum()
    assert (source_totals.source_size == source_totals["size"]).all()
    assert source_totals.target.sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.02
    )
