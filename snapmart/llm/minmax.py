"""Min-max hash signatures and exact Jaccard comparison of shingle sets.

See Ji et al., "Min-Max Hash for Jaccard Similarity" (ICDM 2013). Under a random permutation, the
probability that two sets have the same minimum equals their Jaccard similarity, and likewise for
the maximum. Keeping both gives two unbiased estimates per permutation. They are negatively
correlated, so the variance is lower than with two minima.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapmart.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    rolling_hashes,
    split_words,
    word_hashes,
)

# Shifts and multipliers from the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and locality-sensitive hashing (LSH) banding parameters.

    Each text is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing.
    A shorter text has one shingle, and a text without words has none. Two texts match if their
    Jaccard similarity is at least ``percent`` / 100. The band count is chosen so that a pair
    exactly at the threshold has a false-negative probability of ``miss_chance``. The probability
    is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands, split evenly between minima and maxima."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            2 * math.ceil(math.log(self.miss_chance, band_miss_prob) / 2)
            if band_miss_prob
            else 2
        )


def _shingles(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts; return the padded values, shingle offsets and shingle count per text."""
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        values, np.repeat(counts_to_offsets(word_counts)[1:], padding), 0
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    skipped = counts_to_offsets(word_counts + padding - shingle_counts)[:-1]
    return (
        padded,
        np.repeat(skipped, shingle_counts) + np.arange(shingle_counts.sum()),
        shingle_counts,
    )


def shingle_hashes(lowercased: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle, including duplicates, and the shingle count per text."""
    words, word_counts = split_words(lowercased)
    values, starts, shingle_counts = _shingles(
        word_hashes(words)[0], word_counts, width
    )
    hashes = rolling_hashes(values, width)[starts]
    for shift, multiplier in _HASH_MIX_STEPS:
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return hashes, shingle_counts


def min_max_signatures(
    hashes: np.ndarray, counts: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Return one signature row per set: minima followed by maxima, or zeros for an empty set."""
    signatures = np.zeros((len(counts), 2, num_permutations), np.uint32)
    non_empty = np.flatnonzero(counts)
    values = (hashes >> 32).astype(np.uint32)
    starts = counts_to_offsets(counts)[non_empty]
    coefficients = np.random.default_rng(seed).integers(
        2**32, size=(num_permutations, 2), dtype=np.uint32
    )
    for i, (multiplier, offset) in enumerate(coefficients):
        permuted = values * (multiplier | 1) + offset
        signatures[non_empty, 0, i] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, 1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(len(counts), -1)


def sign(texts: pa.Array, similarity: SimilarityConfig) -> dict[str, pa.Array]:
    """Compute ``digest``, ``n_shingles`` and ``buckets`` (one per band) for each lowercased text."""
    lowercased = pc.ascii_lower(texts)
    bands = similarity.bands
    band_rows = similarity.band_rows
    hashes, counts = shingle_hashes(lowercased, similarity.shingle_words)
    signatures = min_max_signatures(
        hashes, counts, bands * band_rows // 2, similarity.seed
    )
    multipliers = np.random.default_rng(bands).integers(
        2**64, size=bands * band_rows, dtype=np.uint64
    )
    buckets = (
        (signatures * (multipliers | 1))
        .reshape(-1, band_rows)
        .sum(axis=1)
        .astype(np.int64)
    )
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in pairwise(counts_to_offsets(counts))
    )
    duplicate_counts = [
        np.count_nonzero(doc_hashes[1:] == doc_hashes[:-1])
        for doc_hashes in sorted_hashes
    ]
    encoded_texts = lowercased.cast(pa.binary()).to_pylist()
    return {
        "digest": pa.array(
            [hashlib.sha256(encoded).digest() for encoded in encoded_texts]
        ),
        "n_shingles": pa.array(counts - duplicate_counts),
        "buckets": to_list_array(buckets, np.full(len(texts), bands)),
    }


def _exact_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles, dictionary-encoded as collision-free integer ids."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_ids, starts, shingle_counts = _shingles(
        words.indices.to_numpy() + 1, word_counts, width
    )
    shingle_ids = word_ids[starts]
    for offset in range(1, width):
        prefix_keys = shingle_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        shingle_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    doc_shingles = np.sort(
        np.repeat(np.arange(len(texts)), shingle_counts) << 32 | shingle_ids
    )
    doc_shingles = doc_shingles[np.diff(doc_shingles, prepend=-1) != 0]
    return to_list_array(
        doc_shingles.astype(np.int32),
        np.bincount(doc_shingles >> 32, minlength=len(texts)),
    )


def join_similar(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return (``high``, ``low``) edges between components connected by near duplicates in a tile.

    A tile holds ``text``, ``buckets``, ``component`` and ``block`` for the documents in one or two
    blocks. A single block is compared with itself, and two blocks only with each other. A pair is
    compared, on its full shingle sets, only if it shares a bucket and is not already connected.
    """
    tile = tile.sort_by("block").combine_chunks().to_batches()[0]
    shingle_sets = _exact_shingle_sets(tile["text"], similarity.shingle_words)
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    initial_labels = tile["component"].to_numpy()
    second_block_start = np.searchsorted(blocks, blocks[-1])
    labels = initial_labels.copy()
    in_set = np.zeros(pc.max(shingle_sets.values).as_py() + 1, bool)
    for i in range(second_block_start or len(tile)):
        candidates = np.arange(second_block_start or i + 1, len(tile))
        candidates = candidates[labels[candidates] != labels[i]]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        shingle_ids = shingle_sets[i].values.to_numpy()
        in_set[shingle_ids] = True
        is_shared = in_set[shingle_sets.take(candidates).values.to_numpy()]
        in_set[shingle_ids] = False
        overlap = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    high, low = np.unique(
        np.stack((initial_labels, labels))[:, initial_labels != labels], axis=1
    )
    return pa.table({"high": high, "low": low})
