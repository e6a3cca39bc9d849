"""Tokenize documents and split the ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from assaymill.llm.blocks import Batches
from assaymill.llm.ragged import Ragged, sizes_to_offsets, parent_indices, concat_ranges
from assaymill.llm.texts import (
    chunk_groups,
    select_texts_with_id,
    distinct_words_across_chunks,
)

# Memory budget for each Python worker's Arrow cache of words and their token ids.
CACHE_BYTES = 40 << 20

# Number of chunks per cache lookup, and number of words per tokenizer call.
_CHUNKS_PER_GROUP = 8
_WORD_BATCH_SIZE = 5_000
_TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory`` (default ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
    )
    return Ragged(ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64)))


def _encode_words_cached(
    tokenizer: Tokenizer, words: pa.Array, cache: list[pa.Table]
) -> Ragged:
    """Return the token ids of distinct words, encoding only the cache misses.

    Frequent words appear early, so nothing is evicted once the cache is full.
    """
    empty = pa.table({"word": words[:0], "ids": _encode(tokenizer, []).to_arrow()})
    cached = pa.concat_tables([empty, *cache])
    word_idx = pc.index_in(cached["word"], words)
    hits = word_idx.drop_null().to_numpy()
    cached_ids = cached["ids"].filter(word_idx.is_valid()).chunks
    misses = np.delete(np.arange(len(words)), hits)
    new_words = words.take(misses)
    word_batches = (
        new_words[n : n + _WORD_BATCH_SIZE]
        for n in range(0, len(new_words) + 1, _WORD_BATCH_SIZE)
    )
    new_ids = pa.concat_arrays(
        [_encode(tokenizer, batch.to_pylist()).to_arrow() for batch in word_batches]
    )
    if cached.nbytes < CACHE_BYTES and len(new_words):
        cache.append(pa.table({"word": new_words, "ids": new_ids}))
    all_ids = Ragged.from_arrow(pa.concat_arrays([*cached_ids, new_ids]))
    return all_ids.take(np.concatenate([hits, misses]).argsort())


def _encode_batches(
    batches: Batches, tokenizer: Tokenizer, cache: list[pa.Table] | None
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield each chunk's ``doc_id`` and token ids. With a cache, encode by word."""
    for group in chunk_groups(batches, _CHUNKS_PER_GROUP):
        text_chunks = (chunk["text"].fill_null("") for chunk in group)
        if cache is None:
            ids = (_encode(tokenizer, texts.to_pylist()) for texts in text_chunks)
        else:
            # Both steps build a large hash table whose memory Arrow would retain.
            dictionary, word_ids = distinct_words_across_chunks(text_chunks)
            pa.default_memory_pool().release_unused()
            ids = map(
                _encode_words_cached(tokenizer, dictionary, cache).joined, word_ids
            )
            pa.default_memory_pool().release_unused()
        yield from zip((chunk["doc_id"] for chunk in group), ids)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces up to ``max_length``.

    Each output row has ``doc_id``, a zero-based ``piece``, ``start``, ``length``, and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only
    ``eos_id``. Rows with a null id are dropped; duplicate rows yield duplicate pieces.

    ``tokenizer_path`` is a ``tokenizers`` file on the driver. If the tokenizer splits
    on whitespace and discards it, ``by_word`` produces the same ids many times faster
    by encoding each distinct word once.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, [] if by_word else None)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for doc_ids, ids in _encode_batches(batches, *broadcast_state.value):
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
            n_pieces = ids.sizes // max_length + 1
            doc_idx = parent_indices(n_pieces)
            piece = concat_ranges(0, n_pieces)
            length = np.minimum(ids.sizes[doc_idx] + 1 - piece * max_length, max_length)
            byte_offsets = (sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts_with_id(docs).mapInArrow(tokenize_and_split, schema)
