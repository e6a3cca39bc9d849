"""Build shingle sets and their partition-based signatures for set similarity joins.

Sets are grouped into bands by size, and each band splits the shingle hash range into
its own number of segments. Two similar sets differ in few shingles, so by the
pigeonhole principle they match exactly or almost exactly in some of any large enough
selection of segments (Deng, Li, Wen and Feng, 2015). A pair is searched for in the band
of its smaller set, so a set has a band membership (``seat``) in its home band and in
each lower band that could contain a match.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assaymill.llm.ragged import (
    Ragged,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    count_values_per_list,
)
from assaymill.llm.texts import WHITE_SPACE, word_hashes

SKETCH_WORDS = 8

# An arbitrary large odd multiplier that makes a shingle's hash depend on word order.
_WORD_WEIGHT = 0x2545F4914F6CDD1D


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    words = word_hashes(texts, WHITE_SPACE)
    starts = sizes_to_offsets(words.sizes + width)
    padded = np.zeros(starts[-1] + width, np.int64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    hashes = np.zeros(starts[-1], np.int64)
    for k in range(width):
        hashes *= _WORD_WEIGHT
        hashes += padded[k : k + len(hashes)]
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    shingles = Ragged(
        mix64(hashes[concat_ranges(starts[:-1], sizes)]), sizes_to_offsets(sizes)
    )
    text_idx, distinct, _ = count_values_per_list(shingles)
    return Ragged(distinct, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def compute_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's digest as two 64-bit halves."""
    return sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()


def compute_sketches(sets: Ragged) -> Ragged:
    """Return an XOR bitmap of ``SKETCH_WORDS`` 64-bit words for each set.

    Each shingle flips one bit, so the Hamming distance between two sketches is a lower
    bound on the size of their sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    n_sets = len(sets.sizes)
    bits = parent_indices(sets.sizes) * n_bits + sets.values % n_bits
    words = np.zeros(n_sets * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(words, bits >> 6, 1 << (bits & 63))
    return Ragged(words, np.arange(n_sets + 1) * SKETCH_WORDS)


class BandMemberships(NamedTuple):
    """Parallel arrays with one entry per set and band it belongs to."""

    row: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    n_segments: np.ndarray
    # Maximum number of shingles by which the set can differ from a match in this band.
    max_distance: np.ndarray


class Subsets(NamedTuple):
    """One entry per band membership and segment, with the shingles in that segment."""

    seat: np.ndarray
    segment: np.ndarray
    signature: np.ndarray
    shingles: Ragged

    @property
    def filled(self) -> np.ndarray:
        return np.flatnonzero(self.shingles.sizes)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset index and signature of every one-deletion neighbour."""
        subset_idx = parent_indices(self.shingles.sizes)
        return subset_idx, self.signature[subset_idx] - self.shingles.values


@dataclass(frozen=True)
class PartitionScheme:
    """Band and segment layout for a Jaccard similarity threshold of ``percent``."""

    percent: int

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _seats(self, sizes: np.ndarray) -> BandMemberships:
        """Assign sets to bands. A set's home band is the bit length of its size."""
        home_band = np.frexp(sizes)[1]
        min_band = np.frexp(-(-sizes * self.percent // 100))[1]
        n_bands = np.where(sizes, home_band - min_band + 1, 0)
        row = parent_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sizes[row]
        max_size = (1 << band) - 1
        is_home_band = band == home_band[row]
        max_match_size = np.where(is_home_band, size * 100 // self.percent, max_size)
        # Use 25% more segments than the pigeonhole principle requires, so expensive
        # ones can be skipped.
        n_segments = (
            self._distance(max_size, max_size * 100 // self.percent) * 5 // 4 + 2
        )
        return BandMemberships(
            row, band, is_home_band, n_segments, self._distance(size, max_match_size)
        )

    def split(self, sets: Ragged) -> tuple[BandMemberships, Subsets]:
        """Split sorted sets into subsets. Each signature is a salted sum of hashes."""
        memberships = self._seats(sets.sizes)
        member_sets = sets.take(memberships.row)
        segment_offsets = sizes_to_offsets(memberships.n_segments)
        high_bits = (member_sets.values >> 32) + (1 << 31)
        subset_idx = (
            high_bits * np.repeat(memberships.n_segments, member_sets.sizes) >> 32
        )
        subset_idx += np.repeat(segment_offsets[:-1], member_sets.sizes)
        sizes = np.bincount(subset_idx, minlength=segment_offsets[-1])
        shingles = Ragged(member_sets.values, sizes_to_offsets(sizes))
        membership_idx = parent_indices(memberships.n_segments)
        segment = concat_ranges(0, memberships.n_segments)
        signature = shingles.sums() + mix64(
            memberships.band[membership_idx] << 32 | segment
        )
        return memberships, Subsets(membership_idx, segment, signature, shingles)
