"""Detect near-duplicate documents by transitively clustering SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, to_json

from wickline.llm.components import connected_components
from wickline.llm.corpus import (
    limit_arrow_batch_size,
    prevent_broadcast,
    apply_preserving_columns,
    encode_utf8,
)
from wickline.llm.hamming import BITS, find_hamming_edges
from wickline.operators.frames import join_summary, top_n_per_key
from wickline.session import materialize_scratch_table

_SEED = 42
#: Keeps per-batch bit counts within 16 bits and limits memory use for long texts.
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts with no words hash to zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data.as_py(), shingle_words) for data in texts],
            pa.int64(),
        )

    return simhash_udf(encode_utf8(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) for each input row.

    Texts with no words are clustered like any other. Null ids sort last, so ``component_id`` is null only if every id
    in the cluster is null. Exact duplicates are searched only once, and no document pairs are generated.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    clustered = join_summary(
        fingerprints,
        prevent_broadcast(
            _find_cluster_representatives(fingerprints, max_distance).drop("key")
        ),
        ["fingerprint"],
    )
    return clustered.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row with the minimum id per cluster. Identical rows are deduplicated too."""

    def keep_representatives(df: DataFrame) -> DataFrame:
        representatives = _find_cluster_representatives(
            _fingerprint_documents(df, shingle_words), max_distance
        ).filter("key = leader")
        tie_breaker = to_json(struct(*(name for name in df.columns if name != "text")))
        # A plain column as the join key lets the ranking reuse the join's partitioning, so texts are shuffled once.
        keys = representatives.select(to_json("key").alias("key"))
        representative_docs = df.withColumn("key", to_json(_key())).join(
            prevent_broadcast(keys), "key"
        )
        return top_n_per_key(representative_docs, ["key"], [tie_breaker], 1)

    return apply_preserving_columns(docs, ("doc_id", "text"), keep_representatives)


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _key() -> Column:
    """Build a key that sorts documents by id and distinguishes different texts with the same id."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", F.hash("text").alias("text_hash")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = docs.select(
        _key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    return materialize_scratch_table(fingerprints, "simhashes")


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum document ``key`` and its cluster's minimum as ``leader``."""
    distinct = materialize_scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-simhashes",
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize_scratch_table(
        distinct.join(prevent_broadcast(components), "fingerprint"), "linked-simhashes"
    )
    representatives = members.groupBy("component").agg(F.min("key").alias("leader"))
    assignments = join_summary(
        members, prevent_broadcast(representatives), ["component"]
    ).select("fingerprint", "leader")
    with_representatives = distinct.join(
        prevent_broadcast(assignments), "fingerprint", "left"
    )
    return with_representatives.withColumn("leader", coalesce("leader", "key"))
