"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, word stems, bigrams, and skip-grams with a one-word gap. Spark tokenizes and
hashes the words. The model is fitted by FTRL-proximal to a bounded sample, and only its few non-zero weights are
broadcast to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    crc32,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    xxhash64,
)

from wickline.llm.corpus import (
    limit_arrow_batch_size,
    coalesce_empty,
    apply_preserving_columns,
)
from wickline.llm.ftrl import Ftrl, sigmoid
from wickline.session import materialize_scratch_table

#: Features are hashed to this many bits, which bounds the model at 32 MB before L1 regularisation makes it sparse.
FEATURE_BITS = 22

#: A stem is a fixed-length word prefix, which lets inflected forms share a weight.
_STEM_LENGTH = 5
_PAIR_DISTANCES = (1, 2)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature indices and their non-zero weights. Feature 0 is the intercept and is present in every text."""

    features: np.ndarray
    weights: np.ndarray


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Deterministically flag one in ``folds`` documents as held out from training for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % folds == 0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 20 << 20,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from document ``text`` alone, joining on ``doc_id``.

    Whole texts are sampled by hash, up to ``max_rows`` and ``max_bytes`` per class, so that the minority class is not
    downsampled along with the majority class. Texts are deduplicated per label. Null ids and labels other than
    0 and 1 are ignored. With no training data, every score is 0.5.
    """

    @arrow_udf("array<int>")
    def extract_distinct_features(hashed_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.unique(features).astype(np.int32)
                for features in _extract_features(hashed_texts)
            ],
            pa.list_(pa.int32()),
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        xxhash64(coalesce_empty("text")).alias("digest"),
        coalesce_empty("text").alias("text"),
    )
    sample = texts.join(
        broadcast(_select_training_sample(texts, labels, max_rows, max_bytes)),
        ["doc_id", "digest"],
    )
    sample = sample.dropDuplicates(["digest", "toxic"]).withColumn(
        "features", extract_distinct_features(_hash_words("text"))
    )
    model = _fit(learner, sample.select("digest", "toxic", "features").toArrow())
    # Allocators would otherwise retain the sample's memory for the rest of the job.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1), computed from each row's full ``text``. Null text is scored as empty text."""
    limit_arrow_batch_size(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @arrow_udf("double")
    def score_batch(hashed_texts: pa.Array) -> pa.Array:
        known_features, weights = model_broadcast.value
        is_known = np.zeros(1 << FEATURE_BITS, bool)
        is_known[known_features] = True
        weight_indices = (
            known_features.searchsorted(np.unique(features[is_known[features]]))
            for features in _extract_features(hashed_texts)
        )
        return pa.array(
            [sigmoid(weights[indices].sum(dtype=float)) for indices in weight_indices],
            pa.float64(),
        )

    return docs.withColumn("score", score_batch(_hash_words("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. If the model has no weights, keep all rows."""
    if not len(model.features):
        return docs
    return apply_preserving_columns(
        docs,
        ("text",),
        lambda df: score_toxicity(df, model).filter(col("score") < threshold),
    )


def _fit(learner: Ftrl, sample: pa.Table) -> ToxicityModel:
    digests, labels, features = sample.columns
    rows = sorted(
        zip(digests.to_pylist(), labels.to_pylist(), features), key=lambda row: row[:2]
    )
    weights = learner.fit(
        [(indices.values.to_numpy(), label) for _, label, indices in rows],
        1 << FEATURE_BITS,
    )
    return ToxicityModel(
        np.flatnonzero(weights).astype(np.int32), weights[weights != 0]
    )


def _select_training_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the id, digest, size and label of up to ``max_rows`` documents per class, without shuffling any text."""
    labelled = texts.select(
        "doc_id", "digest", octet_length("text").alias("bytes")
    ).join(labels.select("doc_id", col("toxic").cast("int")), "doc_id")
    deduplicated = labelled.groupBy("digest", "bytes", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize_scratch_table(deduplicated, "labelled")
    class_samples = []
    for label in (0, 1):
        eligible = deduplicated.filter(
            (col("toxic") == label) & (col("bytes") <= max_bytes)
        )
        candidates = eligible.orderBy("digest").limit(max_rows).toArrow()
        class_samples.append(
            candidates.filter(candidates["bytes"].to_numpy().cumsum() <= max_bytes)
        )
    return texts.sparkSession.createDataFrame(pa.concat_tables(class_samples))


def _hash_words(text: Column | str) -> Column:
    """Return a flat array of alternating word and stem hashes."""
    words = regexp_extract_all(
        lower(coalesce_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    hashes = transform(
        words,
        lambda word: array(xxhash64(word), xxhash64(word.substr(1, _STEM_LENGTH))),
    )
    return flatten(hashes)


def _extract_features(hashed_texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the feature indices of each hashed text, including duplicates."""
    intercept = np.zeros(1, np.uint64)
    for hashed_text in hashed_texts:
        words, stems = hashed_text.values.to_numpy().view(np.uint64).reshape(-1, 2).T
        pairs = (
            words[:-distance] * _HASH_MULTIPLIER
            + words[distance:]
            + np.uint64(distance)
            for distance in _PAIR_DISTANCES
        )
        hashes = np.concatenate([intercept, words, ~stems, *pairs]) * _HASH_MULTIPLIER
        yield (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
