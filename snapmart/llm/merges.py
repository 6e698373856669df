"""Vectorized byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is stored as a row of token ids and a row of merge ranks, one per token boundary. A merge
step finds the lowest rank, deletes that boundary and recomputes the adjacent ranks. Words with
the same token count are processed together in one matrix. After each step, they are batched with
the words that were already one token shorter.

Scanning is quadratic in word length, so long words, which are rare, use a heap of ranks instead.
"""

import heapq

import numpy as np

from snapmart.llm.arrays import counts_to_offsets

SHORT_WORD_LIMIT = 64


class MergeTable:
    """A vocabulary's BPE merges, given as (left id, right id, merged id) rows in priority order."""

    def __init__(self, merges: np.ndarray) -> None:
        self.no_merge = len(merges)
        self.merged = merges[:, 2]
        pairs = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        order = np.argsort(pairs, kind="stable")
        # Prepend a sentinel smaller than any pair so the binary search always yields a valid index.
        self.pairs = np.append(-1, pairs[order])
        self.pair_ranks = np.append(self.no_merge, order).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``no_merge`` if it has none."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs, side="right") - 1
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], self.no_merge
        )

    def merge_words(
        self, byte_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to concatenated words of single-byte ids; return token ids and new lengths."""
        starts = counts_to_offsets(lengths)[:-1]
        result = np.full_like(byte_ids, -1)
        counts = np.zeros_like(lengths)
        for i in np.flatnonzero(lengths > SHORT_WORD_LIMIT):
            ids = self._merge_long(byte_ids[starts[i] : starts[i] + lengths[i]])
            result[starts[i] : starts[i] + len(ids)], counts[i] = ids, len(ids)

        max_width = lengths[lengths <= SHORT_WORD_LIMIT].max(initial=1)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = byte_ids[starts[new_indices, None] + np.arange(width)]
            new_ranks = np.full((len(new_indices), width + 1), self.no_merge, np.int32)
            new_ranks[:, 1:-1] = self.ranks(new_rows[:, :-1], new_rows[:, 1:])
            word_indices = np.concatenate((word_indices, new_indices))
            rows = np.concatenate((rows, new_rows))
            ranks = np.concatenate((ranks, new_ranks))
            # A word's outer boundaries always have rank no_merge, so argmin returns 0 only when
            # no merges remain.
            merge_positions = ranks.argmin(axis=1)
            is_done = merge_positions == 0
            is_active = merge_positions > 0
            result[starts[word_indices[is_done], None] + np.arange(width)] = rows[
                is_done
            ]
            counts[word_indices[is_done]] = width
            word_indices = word_indices[is_active]
            rows, ranks = self._delete_boundaries(
                rows[is_active], ranks[is_active], merge_positions[is_active]
            )
        return result[result >= 0], counts

    def _delete_boundaries(
        self, rows: np.ndarray, ranks: np.ndarray, merge_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at the given boundary in each row and update the adjacent ranks."""
        num_rows, width = rows.shape
        row_indices = np.arange(num_rows)
        rows[row_indices, merge_positions - 1] = self.merged[
            ranks[row_indices, merge_positions]
        ]
        keep_mask = np.arange(width + 1) != merge_positions[:, None]
        rows = rows[keep_mask[:, :-1]].reshape(num_rows, width - 1)
        ranks = ranks[keep_mask].reshape(num_rows, width)
        for boundary in (merge_positions - 1, merge_positions):
            interior = np.flatnonzero((boundary > 0) & (boundary < width - 1))
            right = boundary[interior]
            ranks[interior, right] = self.ranks(
                rows[interior, right - 1], rows[interior, right]
            )
        return rows, ranks

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE to one long word using a min-heap of ranks and a doubly linked list of tokens."""
        tokens, end = byte_ids.tolist(), len(byte_ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self.ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self.no_merge]
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank != self.no_merge
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            tokens[left], tokens[right] = int(self.merged[rank]), -1
            ranks[left] = ranks[right] = self.no_merge
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and next_pos[pos] < end:
                    ranks[pos] = int(self.ranks(tokens[pos], tokens[next_pos[pos]]))
                    if ranks[pos] != self.no_merge:
                        heapq.heappush(heap, (ranks[pos], pos))
        return [token for token in tokens if token >= 0]
