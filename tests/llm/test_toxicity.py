import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import make_documents_df, make_documents_df_with_ids, random_text
from wickline.llm.corpus import read_table
from wickline.llm.ftrl import Ftrl
from wickline.llm.queries import toxicity_scores
from wickline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


def test_ftrl_weights_match_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.4, l2=0.1, epochs=3, min_steps=0)
    rng = random.Random(1)
    examples = [
        (
            np.array(active_features := rng.sample(range(12), 3)),
            int(0 in active_features),
        )
        for _ in range(40)
    ]
    z = [0.0] * 12
    n = [0.0] * 12
    shuffle_rng = np.random.default_rng(0)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for example_index in np.concatenate(
        [shuffle_rng.permutation(40) for _ in range(3)]
    ):
        active_features, label = examples[example_index]
        gradient = (
            1 / (1 + math.exp(-sum(map(compute_weight, active_features)))) - label
        )
        for i in active_features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    assert learner.fit(examples, 12) == pytest.approx(
        [compute_weight(i) for i in range(12)], abs=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic skip-gram: "zorb" and "glim" are toxic only when separated by exactly one word.
    rng = random.Random(2)
    texts = [
        f"{random_text(rng, 20)} zorb {random_text(rng, 1 if doc_id % 3 == 0 else 4)} glim"
        for doc_id in range(900)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(900)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (-5, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_model_is_sparse_and_detects_skip_gram_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(3), 30_000)
    texts = [
        "ZORB, unseen: glim!",
        f"{long_text} zorb x glim",
        "zorb a b c glim",
        long_text,
        "",
        None,
    ]
    scores = [
        row.score
        for row in score_toxicity(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert 0 < scores[-1] == scores[-2]
    assert len(model.features) < 50


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs_df = make_documents_df_with_ids(
        spark, [(1, "zorb x glim"), (2, "fine"), (2, "fine"), (None, None)]
    )
    docs_df = docs_df.withColumn("score", lit("own"))
    assert [tuple(row) for row in drop_toxic(docs_df, model).collect()] == [
        (2, "fine", "own")
    ] * 2 + [(None, None, "own")]


def test_training_sample_is_deduplicated_and_respects_size_limits(spark):
    sampled_labels = []

    class RecordingFtrl(Ftrl):
        def fit(self, examples, features, seed=0):
            sampled_labels.append(sorted(label for _, label in examples))
            return np.zeros(1)

    docs_df = make_documents_df(
        spark, [f"text {doc_id:05}" for doc_id in range(100)] + ["same"] * 50
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") >= 100).alias("toxic"))
    train_toxicity(
        docs_df.union(docs_df), labels_df, max_rows=5, learner=RecordingFtrl()
    )
    train_toxicity(docs_df, labels_df, max_bytes=35, learner=RecordingFtrl())
    assert sampled_labels == [[0] * 5 + [1], [0] * 3 + [1]]


def test_model_trained_without_labels_scores_one_half_and_drops_nothing(spark):
    empty_model = train_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    docs_df = make_documents_df(spark, ["any"])
    assert score_toxicity(docs_df, empty_model).first().score == 0.5
    assert drop_toxic(docs_df, empty_model).count() == 1


def test_held_out_accuracy_on_large_sample(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) > 0.8
    assert np.mean(clean_preds) < 0.01
