"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from wickline.llm.corpus import limit_arrow_batch_size, coalesce_empty

#: Storage dtype of the token ids in the binary ``ids`` columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNKS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000
# Lowercase Latin-1 letters, and the punctuation that is split from a preceding letter.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = '!"#$%&)*,.:;?'
_PROBE_TEXT = f"It's 12  o'clock,\tÉva:\n Two (2) ΣΑΣ words, e.g. THESE... And größer été {_PLAIN_LETTERS} so on."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids``. A null or empty text yields only the end id. Every row is tokenized, even with a null or duplicate id, and
    other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_json).read_text("utf-8")}
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce_empty("text")).alias("text"),
    )
    return texts.mapInArrow(
        partial(_chunk_batches, tokenizer_broadcast, capacity, end_id), _CHUNKS_SCHEMA
    )


class _CachingEncoder:
    """Encodes texts, caching token ids per word if a probe shows that this matches full-text encoding.

    Caching requires a tokenizer that drops whitespace, is case-insensitive, never merges a letter with trailing
    punctuation, and passes a word of plain letters to its model unsplit.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _CACHE_SCHEMA.empty_table()
        added_text = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        probe = pa.array(
            [
                _PROBE_TEXT,
                added_text,
                added_text.upper(),
                *(f"so{mark} SO{mark}so é{3 * mark}" for mark in _PUNCTUATION),
            ]
        )
        self._word_by_word = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._by_word(texts) if self._word_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(
            texts.cast(pa.string()),
            f"([A-Z{_PLAIN_LETTERS}])([{_PUNCTUATION}])",
            r"\1 \2",
        )
        word_lists = pc.ascii_split_whitespace(spaced)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary
        ids = self._cached_ids(
            pc.if_else(
                pc.utf8_is_alpha(distinct_words),
                pc.ascii_lower(distinct_words),
                distinct_words,
            )
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        if len(self._cache) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._cache = self._cache.slice(0, _MAX_CACHED_WORDS * 3 // 4)
        # Build the hash table from the requested words and probe it with the much larger cache.
        hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"]))).unique()
        is_plain = pc.match_substring_regex(misses, f"^[{_PLAIN_LETTERS}]+$")
        plain_words = misses.filter(is_plain)
        other_words = misses.filter(pc.invert(is_plain))
        word_batches = (
            other_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(other_words), _WORDS_PER_CALL)
        )
        ids = [
            self._encode_plain_words(plain_words),
            *map(self._encode_words, word_batches),
        ]
        new_entries = pa.table(
            [pa.concat_arrays([plain_words, other_words]), pa.concat_arrays(ids)],
            schema=_CACHE_SCHEMA,
        )
        self._cache, lookup = pa.concat_tables(
            [self._cache, new_entries]
        ), pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_starts = np.append(0, (pc.utf8_length(words).to_numpy() + 1).cumsum())
        return _split_ids_by_word(
            encoding.ids,
            np.searchsorted([start for start, _ in encoding.offsets], word_starts),
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly, skipping normalization and pre-tokenization, which cost twice as much as the model."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        boundaries = [0]
        for word in words.to_pylist():
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            boundaries.append(len(ids))
        return _split_ids_by_word(ids, boundaries)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )


def _split_ids_by_word(ids: Sequence[int], boundaries: Sequence[int]) -> pa.Array:
    offsets = np.array(boundaries, np.int32) * TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.array(ids, TOKEN_ID_DTYPE))]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def _chunk_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in filter(len, batches):
        chunks = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.frombuffer(encoded.as_py() + end_bytes, TOKEN_ID_DTYPE)
            for chunk_index, start in enumerate(range(0, len(ids), capacity)):
                chunk = ids[start : start + capacity]
                chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
        yield pa.record_batch(list(zip(*chunks)), schema=_CHUNKS_ARROW_SCHEMA)
    pa.default_memory_pool().release_unused()
