"""Arrow and NumPy helpers for the work on texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so tasks take this much text at a time.
SLICE_BYTES = 2 * 1024 * 1024
# An odd multiplier, so that it has an inverse modulo 2**64.
_ROLLING_BASE = 0x9E3779B97F4A7C13
# The numbers from which a varint needs 2, 3, ... 10 bytes of seven bits each.
_VARINT_LIMITS = np.array([2 ** (7 * size) for size in range(1, 10)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Number the items of consecutive runs of these lengths, from 0 in each."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def encode_delta_varints(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Each run of integers as zigzag varints of its differences: close values take a byte each."""
    values = values.astype(np.int64)
    steps = np.where(positions_in_runs(counts) == 0, values, np.diff(values, prepend=0))
    zigzag = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    sizes = np.searchsorted(_VARINT_LIMITS, zigzag, side="right") + 1
    shifts = 7 * positions_in_runs(sizes).view(np.uint64)
    bounds = counts_to_offsets(sizes)
    data = (np.repeat(zigzag, sizes) >> shifts).astype(np.uint8) | 0x80
    data[bounds[1:] - 1] &= 0x7F
    buffers = [
        None,
        pa.py_buffer(bounds[counts_to_offsets(counts)].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def decode_delta_varints(runs: pa.Array) -> np.ndarray:
    """The integers of all these :func:`pack_runs`, in a row."""
    data = np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data < 0x80) + 1
    sizes = np.diff(ends, prepend=0)
    digits = (data & 0x7F).astype(np.uint64) << 7 * positions_in_runs(sizes).view(
        np.uint64
    )
    zigzag = np.add.reduceat(digits, ends - sizes)
    sums = counts_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    firsts = np.searchsorted(
        ends, counts_to_offsets(pc.binary_length(runs).to_numpy()), side="right"
    )
    return sums[1:] - np.repeat(sums[firsts[:-1]], np.diff(firsts))


def slice_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose sizes exceed ``limit`` by at most one row."""
    part = counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about :data:`SLICE_BYTES` of ``text``. No run is empty."""
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]), SLICE_BYTES)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, as codes of the distinct words, and each text's count."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.greater(pc.binary_length(pieces.flatten()), 0)
    owners = pc.list_parent_indices(pieces).filter(filled).to_numpy()
    words = pieces.flatten().filter(filled).dictionary_encode()
    return words, np.bincount(owners, minlength=len(texts))


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """Two rows of independent 64-bit hashes, with a column for each word."""
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), "<u8")
    return digests.reshape(-1, 2).T.take(words.indices.to_numpy(), axis=1)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of every ``width`` consecutive values of the last axis.

    A window's polynomial is the difference of two prefix sums, shifted back to the first power,
    so it takes constant time whatever the width.
    """
    length = values.shape[-1]
    if length < width:
        return values[..., :0]
    powers = np.cumprod(np.full(length, _ROLLING_BASE, np.uint64))
    shifts = np.cumprod(
        np.full(length - width + 1, pow(_ROLLING_BASE, -1, 2**64), np.uint64)
    )
    prefixes = np.cumsum(values * powers, axis=-1)
    windows = prefixes[..., width - 1 :].copy()
    windows[..., 1:] -= prefixes[..., : length - width]
    return windows * shifts
