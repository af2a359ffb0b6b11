"""Run the operators with production settings on full tables in a directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from wickline.llm.corpus import read_table, encode_utf8, join_results, word_count
from wickline.llm.licences import built_in_catalogue, scan_licences
from wickline.llm.main_text import (
    built_in_labelled_blocks,
    extract_main_text,
    train_block_classifier,
)
from wickline.llm.mixing import mix_sources, assign_cyclic_weights
from wickline.llm.packing import assemble_sequences, place_pieces
from wickline.llm.prefix_forest import build_index, search
from wickline.llm.simhash import near_duplicate_groups
from wickline.llm.suffix_dedup import mark_duplicate_spans
from wickline.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from wickline.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from wickline.session import materialize_scratch_table

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_DUPLICATE_BYTES = 200
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 2048
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    docs = read_table(spark, sf_dir, "documents")
    word_counts = materialize_scratch_table(
        docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts"
    )
    mix = mix_sources(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        MIX_BUDGET_RATIO,
        MAX_EPOCHS,
        col("size"),
    )
    join_key = struct(*word_counts.columns)
    epoch_counts = mix.rows.groupBy(join_key.alias("key")).agg(
        (F.max("epoch") + 1).alias("uses")
    )
    sources = mix.sources.withColumnRenamed("source", "name")
    return (
        word_counts.withColumn("key", join_key)
        .join(epoch_counts, "key", "left")
        .join(broadcast(sources), col("source").eqNullSafe(col("name")))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(uses, 0) AS taken",
            "source",
        )
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's normalized text digest, its full-text licence match and all licences it declares."""
    return scan_licences(
        read_table(spark, sf_dir, "documents"), built_in_catalogue(spark)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, bytes in duplicate 200-byte windows, span count and remaining-text digest."""
    n_bytes = length(encode_utf8("text")).cast("long")
    return mark_duplicate_spans(
        read_table(spark, sf_dir, "documents"), MIN_DUPLICATE_BYTES
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label (1 if the score is at least 0.5)."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each token chunk in its document and in its training sequence."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = materialize_scratch_table(build_index(vectors), "prefix-forest")
    return search(
        index, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    classifier = train_block_classifier(built_in_labelled_blocks(spark))
    texts = extract_main_text(read_table(spark, sf_dir, "pages"), classifier)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))


def build_packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a sequence, storing a checksum instead of its token ids."""
    return place_pieces(
        _chunk_documents(docs, tokenizer_folder).drop("ids"), SEQUENCE_LENGTH
    )


def planned_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assemble the token ids of every sequence in the documents' packing plan."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32")
    token_ids = (
        _chunk_documents(docs, tokenizer_folder)
        .select(join_key.alias("key"), "ids")
        .dropDuplicates(["key"])
    )
    return assemble_sequences(join_results(plan, join_key, token_ids, "inner"))


def _chunk_documents(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_folder),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
