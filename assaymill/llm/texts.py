"""Split Arrow text columns into words, a few megabytes at a time."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaymill.llm.ragged import Ragged, mix64, sizes_to_offsets, slice_by_weight

# Bytes of text a task processes at a time. A larger document is its own, unsplit chunk.
CHUNK_BYTES = 1 << 20

# Bytes of text Spark sends to a Python worker per batch.
BATCH_BYTES = 3 << 20

# The two sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(np.int64)
_SHORT_WORD_BYTES = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured.

    Spark's default suits short rows. With documents it uses hundreds of megabytes of
    off-heap memory per task, in both the executor and the worker. The setting does not
    affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    columns = col("doc_id").cast("long"), col("text").cast("string")
    return docs.select(*columns).filter("doc_id IS NOT NULL")


def chunks(
    batches: Iterable[pa.RecordBatch | pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split text arrays, or batches with a ``text`` column, into bounded chunks."""
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def chunk_groups(batches: Iterable, n_chunks: int) -> Iterator[list]:
    """Yield lists of up to ``n_chunks`` consecutive chunks, across batch boundaries."""
    chunk_iter = chunks(batches)
    return iter(lambda: list(islice(chunk_iter, n_chunks)), [])


def _split_words(
    texts: pa.Array, separators: bytes, fold_case: bool
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined text buffer, word starts, word ends and per-text offsets."""
    table = bytes.maketrans(separators, b" " * len(separators))
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8])
    buffer = joined.translate(table.lower() if fold_case else table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return buffer, starts, ends, np.searchsorted(starts, text_starts)


def word_hashes(texts: pa.Array, separators: bytes) -> Ragged:
    """Return a 64-bit hash of each ASCII-lowercased word. Null texts have no words."""
    buffer, starts, ends, offsets = _split_words(texts, separators, fold_case=True)
    lengths = ends - starts
    int64_view = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=1)
    first_block = int64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(mix64(lengths) ^ first_block)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        pending = np.flatnonzero(lengths > byte_offset)
        mask = _LOW_BYTES[np.minimum(lengths[pending] - byte_offset, 8)]
        hashes[pending] = mix64(
            hashes[pending] ^ int64_view[starts[pending] + byte_offset] & mask
        )
    for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        word_bytes = buffer[starts[word_idx] : ends[word_idx]]
        hashes.view(np.uint64)[word_idx] = xxhash.xxh3_64_intdigest(word_bytes)
    return Ragged(hashes, offsets)


def distinct_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace; return the word dictionary and each text's indices."""
    buffer, starts, ends, offsets = _split_words(texts, WHITE_SPACE, fold_case=False)
    word_offsets = sizes_to_offsets(ends - starts)
    word_bytes = buffer.translate(None, b" ")
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    ).dictionary_encode()
    return words.dictionary, Ragged(words.indices.to_numpy(), offsets)


def distinct_words_across_chunks(
    text_chunks: Iterable[pa.Array],
) -> tuple[pa.Array, list[Ragged]]:
    """Apply ``distinct_words`` to each chunk and unify the dictionaries."""
    dictionaries, word_ids = zip(*map(distinct_words, text_chunks))
    unified = pa.concat_arrays(dictionaries).dictionary_encode()
    id_maps = np.split(unified.indices.to_numpy(), np.cumsum([*map(len, dictionaries)]))
    remapped = [
        Ragged(id_map[ids.values], ids.offsets)
        for id_map, ids in zip(id_maps, word_ids)
    ]
    return unified.dictionary, remapped
