"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a segment: a few megabytes of documents
with a sorted term dictionary and a sorted posting list per term. The posting list of a
very common term is therefore split across segments, and neither indexing nor searching
shuffles postings. Terms are 64-bit word hashes.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from assaymill.llm.blocks import Batches, map_against_blocks
from assaymill.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)
from assaymill.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    chunks,
    select_texts_with_id,
    word_hashes,
)

SEGMENT_BYTES = 4 << 20
# Bytes of item text to search for in a single scan of the index.
ITEM_BLOCK_BYTES = 4 << 20

# Binary columns hold little-endian integers: 64-bit for terms, 32-bit otherwise.
INDEX_SCHEMA = """doc_ids array<long>, text_hashes array<long>, n_words array<long>,
    terms binary, frequencies binary, positions binary"""
MATCH_SCHEMA = "doc_id long, item_id string, start long, end long, text_hash long"

_CANDIDATE_BATCH_SIZE = 500_000
_NO_WORD = -1
_INT32_MAX = (1 << 31) - 1


def _build_index_segments(batches: Batches, segment_bytes: int) -> Batches:
    for docs in chunks(batches, segment_bytes):
        words = word_hashes(docs["text"], ASCII_NON_ALPHANUMERIC)
        encoded = pa.array(words.values).dictionary_encode()
        terms, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        term_ids = ranks[encoded.indices.to_numpy()]
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        yield pa.record_batch(
            {
                "doc_ids": [docs["doc_id"].to_numpy()],
                "text_hashes": [docs["text_hash"].to_numpy()],
                "n_words": [words.sizes],
                "terms": [terms.astype("<i8").tobytes()],
                "frequencies": [np.bincount(term_ids).astype("<i4").tobytes()],
                "positions": [postings.astype("<i4").tobytes()],
            }
        )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a positional inverted index from ``doc_id`` and ``text``.

    Write the result with ``scratch.WIDE_ROW_OPTIONS``. Null and empty texts are indexed
    with no words. Rows without an id are dropped. Different texts that share an id are
    distinguished by ``text_hash``.
    """
    build_segments = partial(_build_index_segments, segment_bytes=segment_bytes)
    texts = select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))
    return texts.mapInArrow(build_segments, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_words`` without reading any postings."""
    docs = index.selectExpr("inline(arrays_zip(doc_ids, text_hashes, n_words))")
    return docs.toDF("doc_id", "text_hash", "n_words")


class _Windows(NamedTuple):
    """The distinct sliding windows of each item, as rows of indices into ``terms``."""

    item_ids: pa.Array
    terms: np.ndarray
    items: np.ndarray
    words: np.ndarray


def _build_windows(items: pa.Table, window: int) -> _Windows:
    words = word_hashes(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    terms, term_ids = np.unique(words.values, return_inverse=True)
    n_windows = np.maximum(words.sizes - window + 1, words.sizes > 0)
    item_idx = parent_indices(n_windows)
    start = concat_ranges(words.offsets[:-1], n_windows)
    item_end = words.offsets[item_idx + 1]
    columns = [
        np.where(start + k < item_end, term_ids.take(start + k, mode="clip"), _NO_WORD)
        for k in range(min(window, words.sizes.max(initial=1)))
    ]
    rows = np.unique(np.stack([item_idx, *columns], axis=1, dtype=np.int32), axis=0)
    return _Windows(items["item_id"].combine_chunks(), terms, rows[:, 0], rows[:, 1:])


class _Segment:
    """One row of the index. Positions are relative to the segment, not the document."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"].flatten()
        self.text_hashes = row["text_hashes"].flatten()
        self.doc_starts = sizes_to_offsets(row["n_words"].flatten().to_numpy())
        self.terms = np.frombuffer(row["terms"][0].as_buffer(), "<i8")
        self.frequencies = np.frombuffer(row["frequencies"][0].as_buffer(), "<i4")
        self.positions = np.frombuffer(row["positions"][0].as_buffer(), "<i4")
        self.list_starts = sizes_to_offsets(self.frequencies)
        postings = parent_indices(self.frequencies) << 32 | self.positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def seek(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return the first position of each term at or after ``min_positions``."""
        posting_idx = np.searchsorted(self._postings, terms << 32 | min_positions)
        return np.minimum(self._postings[posting_idx] - (terms << 32), _INT32_MAX)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1


def _intersect_postings(
    segment: _Segment, words: np.ndarray, frequencies: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and start position of each candidate match.

    Every word must occur at most ``slop`` positions after its expected position.
    Candidate starts come from the rarest word's postings, minus its offset in the
    window. The other posting lists are probed only at those candidates, rarest first.
    """
    rarest_offsets, *other_offsets = np.argsort(frequencies, axis=1).T
    terms = words[np.arange(len(words)), rarest_offsets]
    lengths = segment.frequencies[terms]
    window_idx = parent_indices(lengths)
    postings = segment.positions[concat_ranges(segment.list_starts[terms], lengths)]
    starts = (postings - rarest_offsets[window_idx])[:, None] - np.arange(slop + 1)
    candidates = np.unique((window_idx[:, None] << 32 | starts)[starts >= 0])
    window_idx = candidates >> 32
    start = candidates & _INT32_MAX
    for offsets in other_offsets:
        terms = words[window_idx, offsets[window_idx]]
        expected_pos = start + offsets[window_idx]
        in_range = (terms == _NO_WORD) | (
            segment.seek(terms, expected_pos) <= expected_pos + slop
        )
        window_idx = window_idx[in_range]
        start = start[in_range]
    return window_idx, start


def _find_occurrences(
    segment: _Segment, windows: _Windows, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (item index, start, end) arrays for all window matches in the segment."""
    local_ids = np.searchsorted(segment.terms, windows.terms) % len(segment.terms)
    in_segment = segment.terms[local_ids] == windows.terms
    frequencies = np.append(
        segment.frequencies[local_ids] * in_segment, np.int32(_INT32_MAX)
    )
    local_ids = np.append(local_ids, _NO_WORD)
    min_frequency = frequencies[windows.words].min(axis=1)
    candidates = np.flatnonzero(min_frequency)
    for batch in slice_by_weight(
        min_frequency[candidates], _CANDIDATE_BATCH_SIZE // (slop + 1)
    ):
        query_terms = windows.words[candidates[batch]]
        words = local_ids[query_terms]
        window_idx, start = _intersect_postings(
            segment, words, frequencies[query_terms], slop
        )
        end, n_words = start, 0
        for column in words.T:
            terms = column[window_idx]
            end = np.where(terms == _NO_WORD, end, segment.seek(terms, end) + 1)
            n_words += terms != _NO_WORD
        valid = (
            (segment.seek(words[window_idx, 0], start) == start)
            & (end - start <= n_words + slop)
            & (segment.document_at(start) == segment.document_at(end - 1))
        )
        if valid.any():
            yield windows.items[candidates[batch]][window_idx[valid]], start[
                valid
            ], end[valid]


def _merge_overlapping_spans(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each item's overlapping matches into passages."""
    order = np.lexsort((start, item_idx))
    item_prefix = item_idx[order].astype(np.int64) << 32
    max_end = np.maximum.accumulate(item_prefix | end[order])
    is_new = np.append(True, (item_prefix | start[order])[1:] >= max_end[:-1])
    return (
        item_idx[order[is_new]],
        start[order[is_new]],
        max_end[np.roll(is_new, -1)] & _INT32_MAX,
    )


def _search_segments(batches: Batches, block: tuple, slop: int) -> Batches:
    windows = _Windows(*block)
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for segment in map(_Segment, rows):
        matches = (
            _find_occurrences(segment, windows, slop) if len(segment.terms) else ()
        )
        if parts := [_merge_overlapping_spans(*part) for part in matches]:
            item_idx, start, end = _merge_overlapping_spans(
                *map(np.concatenate, zip(*parts))
            )
            doc_idx = segment.document_at(start)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids.take(doc_idx),
                    "item_id": windows.item_ids.take(item_idx),
                    "start": start - segment.doc_starts[doc_idx],
                    "end": end - segment.doc_starts[doc_idx],
                    "text_hash": segment.text_hashes.take(doc_idx),
                }
            )


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find passages that match ``window`` consecutive words of an item's ``text``.

    Shorter items must match in full, and items without words match nothing. Words must
    appear in order, with at most ``slop`` other words between them in total.
    Output columns are ``doc_id``, ``item_id`` (as a string), the ``start`` and exclusive
    ``end`` word offsets of each run of overlapping matches, and the document's
    ``text_hash``. Items are deduplicated before searching.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    queries = items.select(col("item_id").cast("string"), col("text").cast("string"))
    return map_against_blocks(
        index,
        queries.distinct(),
        block_bytes,
        partial(_build_windows, window=window),
        partial(_search_segments, slop=slop),
        MATCH_SCHEMA,
    )
