"""Word shingle sets, MinHash half-keys, and exact bounds on Jaccard similarity."""

from dataclasses import dataclass

import numpy as np

from platewatch.llm.arrays import (
    Ragged,
    group_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from platewatch.llm.words import lower_ascii, split_words


@dataclass(frozen=True)
class Banding:
    """LSH banding with two groups of `halves` half-keys; each table's key pairs one from each.

    This yields `halves` squared tables at the hashing cost of `halves` tables (Andoni and Indyk,
    "Efficient Algorithms for Substring Near Neighbor Problem", 2006). By default, 160 minhashes
    produce 400 tables with 8 hashes per key, where independent bands would need 3,200.
    """

    halves: int = 20
    hashes_per_half: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the false negative rate for a pair; by default 5e-5 at 0.8 and 1e-9 at 0.9."""
        return 1 - (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2

    def half_keys(self, sets: Ragged) -> Ragged:
        """Compute the half-keys of each non-empty set. A key's lowest bit identifies its group."""
        non_empty = sets.lengths > 0
        num_keys = 2 * self.halves
        starts = sets.offsets[:-1][non_empty]
        shingles = sets.values.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, num_keys * self.hashes_per_half + 1)).astype(np.uint32)
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )

        keys = key_indices = np.arange(num_keys, dtype=np.uint64)[:, None]
        for chunk in np.split(minhashes, self.hashes_per_half):
            keys = mix64(mix64(~keys) + chunk)
        keys = (keys << 1 | key_indices & 1).T.ravel().view(np.int64)
        return Ragged(keys, lengths_to_offsets(non_empty * num_keys))


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit fingerprints of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with 1 to `width` words produces a single shingle.
    """
    words = split_words(lower_ascii(texts)).fingerprints()
    shingle_counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.lengths, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(~hashes) + words.values.take(starts + offset, mode="clip") * (
            offset < word_counts
        )

    shingles = Ragged(mix64(hashes), lengths_to_offsets(shingle_counts))
    for row in shingles:
        row.sort()
    unique_indices = group_offsets(shingles.values, shingles.rows())[:-1]
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


def is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Check whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return bool(100 * overlap >= min_percent * (len(left) + len(right) - overlap))


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap with four to eight bits per shingle, where each shingle flips one bit.

    The Hamming distance between bitmaps is a lower bound on the symmetric difference size (Sandes,
    Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2017).
    """
    num_bits = max(64, 4 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles >> 32).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def similarity_bounds(
    bitmaps: list[np.ndarray], sizes: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return upper bounds on the Jaccard similarity of the first `num_probes` sets to every set."""
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    distances = np.zeros((num_probes, len(bitmaps)), np.int64)
    # A pair's final comparison uses the narrower bitmap's width, XOR-folding the wider one to fit.
    for width in np.unique(widths):
        rows = np.flatnonzero(widths >= width)
        folded = np.array([_fold_bitmap(bitmaps[row], width) for row in rows.tolist()])
        for row, bitmap in zip(rows[rows < num_probes], folded):
            distances[row, rows] = np.bitwise_count(folded ^ bitmap).sum(axis=1)
    total_sizes = sizes[:num_probes, None] + sizes
    distances = np.maximum(distances, np.abs(sizes[:num_probes, None] - sizes))
    return (total_sizes - distances) / (total_sizes + distances)


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    )
