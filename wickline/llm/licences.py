"""Detect licences by matching digests of normalized text, using only built-in Spark functions.

A match must cover a whole document, paragraph or line. This avoids false positives on licences with added or
modified conditions and on sentences that only mention a licence.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from wickline.llm.corpus import coalesce_empty
from wickline.llm.licence_texts import EQUIVALENT_SPELLINGS, iter_licence_texts
from wickline.operators.frames import with_pushdown_barrier
from wickline.sources.folders import escape_glob_path
from wickline.session import materialize_scratch_table

# Indentation and comment markers.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
# Require a copyright symbol, year or placeholder so that wrapped lines starting with "copyright notice" are kept.
_COPYRIGHT_LINE_PATTERN = (
    rf"(?:copyright[ \t:]*+(?:\(c\)|[©\[<]|\d{{4}})|©|\(c\)[ \t]*+\d{{4}})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved[^\p{{L}}\p{{N}}\n]*+$)?"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)](?=[ \t]+\p{L})"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` rows for common short licences, standard headers and one-line notices."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_licence_texts())), names=["licence", "text"])
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one file per licence, named by its identifier with or without ``.txt``."""
    files_df = spark.read.text(escape_glob_path(folder), wholetext=True)
    return files_df.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def scan_licences(docs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Match each ``text``, and each of its paragraphs and lines, against the licence catalogue.

    Matching ignores case, punctuation, line wrapping, list markers, copyright lines and spelling variants. Returns:

    - ``doc_id`` and ``text_sha256``, the digest of the full normalized text (null text is treated as empty);
    - ``licence``: the licence matching the full text, or null. Ties resolve to the first by name;
    - ``licences``: a sorted, possibly empty array of all licences matching the text, a paragraph or a line.

    Rows are deduplicated by id and normalized text, including null ids. Other columns are ignored. Only digests are
    shuffled, and Spark broadcasts the catalogue digests only if their materialized size is small enough.
    """
    lookup_df = _with_normalized_lines(catalogue_df.select("licence", "text")).select(
        "licence", _unwrap_lines(col("lines")).alias("text")
    )
    lookup_df = with_pushdown_barrier(lookup_df, "text", col("text")).filter(
        "text != '' AND licence IS NOT NULL"
    )
    lookup_df = materialize_scratch_table(
        lookup_df.select(sha2("text", 256).alias("digest"), "licence").distinct(),
        "licences",
    )

    lines = col("lines")
    paragraphs = F.filter(
        split(lines, r"\n +\n"), lambda paragraph: paragraph.contains("\n")
    )
    segments = concat(
        _split_nonempty_lines(lines), transform(paragraphs, _unwrap_lines)
    )
    segment_digests = array_append(
        transform(segments, lambda segment: sha2(segment, 256)), col("text_sha256")
    )
    hashed_df = with_pushdown_barrier(
        _with_normalized_lines(docs_df.select("doc_id", "text")),
        "text_sha256",
        sha2(_unwrap_lines(lines), 256),
    )
    digests_df = hashed_df.select(
        "doc_id", "text_sha256", explode_outer(segment_digests).alias("digest")
    )
    is_full_text = col("digest") == col("text_sha256")
    return (
        digests_df.join(lookup_df, "digest", "left")
        .filter(is_full_text | col("licence").isNotNull())
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.min(when(is_full_text, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )


def _with_normalized_lines(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines``, a space-delimited string of its normalized words and newlines."""
    text = regexp_replace(
        lower(coalesce_empty("text")),
        rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    # Skip single spaces to avoid a redundant replacement between most words.
    text = regexp_replace(
        replace(text, lit("&"), lit(" and ")), r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]+", " "
    )
    lines = concat(
        lit(" "),
        array_join(transform(split(text, "\n"), lambda line: trim(line)), " \n "),
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        for search_text in dict.fromkeys([variant, variant.replace(" ", " \n ")]):
            lines = replace(lines, lit(f" {search_text}"), lit(f" {canonical}"))
    return with_pushdown_barrier(df, "lines", lines).drop("text")


def _split_nonempty_lines(lines: Column) -> Column:
    return array_remove(transform(split(lines, "\n"), lambda line: trim(line)), "")


def _unwrap_lines(lines: Column) -> Column:
    return array_join(_split_nonempty_lines(lines), " ")
