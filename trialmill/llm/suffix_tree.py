"""Per-task algorithms for substring deduplication: suffix sampling and repeat detection within a subtree."""

import numpy as np
import pyarrow as pa

from trialmill.llm.batches import lengths_to_parent_indices, concat_ranges
from trialmill.llm.words import MULTIPLIER, Words, mix_hashes

_POSITION_BITS = np.uint64(32)


def get_anchor_length(window: int) -> int:
    """Return the number of leading words of a sampled suffix that lie within every window it represents."""
    return window // 3 + 1


def sample_suffixes(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sample each window's minimizer: the suffix whose anchor (leading words) has the smallest hash.

    Selection depends only on the window's words, so identical windows select the same offset and adjacent windows
    usually share a suffix. Returns, for each sampled suffix, its start position, its anchor hash, and the start and
    end of the span of windows that selected it. Positions are word offsets within the batch.
    """
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    if not len(window_starts):
        return window_starts, window_starts, window_starts, window_starts
    anchor_length = get_anchor_length(window)
    word_hashes = words.hashes()
    anchor_hashes = np.zeros(len(word_hashes) - anchor_length + 1, np.uint64)
    for offset in range(anchor_length):
        anchor_hashes = (
            anchor_hashes * MULTIPLIER
            + word_hashes[offset : offset + len(anchor_hashes)]
        )
    anchor_hashes = mix_hashes(anchor_hashes)
    minimizers = anchor_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(anchor_hashes), dtype=np.uint64
    )
    num_covered = 1
    anchors_per_window = window - anchor_length + 1
    while num_covered < anchors_per_window:
        shift = min(num_covered, anchors_per_window - num_covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        num_covered = num_covered + shift
    suffix_starts = minimizers[window_starts].astype(np.uint32).astype(np.int64)
    first_window = np.flatnonzero(np.diff(suffix_starts, prepend=-1))
    last_window = np.append(first_window[1:], len(suffix_starts)) - 1
    return (
        suffix_starts[first_window],
        anchor_hashes[suffix_starts[first_window]].view(np.int64),
        window_starts[first_window],
        window_starts[last_window] + window,
    )


class SuffixTree:
    """A compacted trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    This is the enhanced suffix array form of a suffix tree (Abouelhoda et al., 2004): an internal node is a maximal
    run of leaves whose LCP is at least the node's depth. Words are compared by value, not by hash.
    """

    def __init__(self, sequences: pa.StringArray, backwards: bool = False):
        words = Words.of(sequences)
        self.lengths = words.counts
        leaves = lengths_to_parent_indices(words.counts)
        depths = np.arange(len(leaves)) - words.offsets[leaves]
        paths = np.zeros((len(sequences), words.counts.max() + 1), np.int32)
        paths[leaves, words.counts[leaves] - 1 - depths if backwards else depths] = (
            words.distinct()[1] + 1
        )
        order = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        paths = paths[order]
        self._parting = np.append(
            0, ((paths[1:] == paths[:-1]) & (paths[1:] > 0)).argmin(axis=1)
        )
        self._ranks = np.argsort(order)

    def nodes_at(self, depth: int, leaves: np.ndarray) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` words deep."""
        return np.cumsum(self._parting < depth)[self._ranks[leaves]]


def find_repeated_windows(
    left_contexts: pa.StringArray,
    suffixes: pa.StringArray,
    occurrence_counts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that occur more than once among sampled suffixes, weighted by ``occurrence_counts``.

    Leaves under a node of depth d share d words. They share a window if their ``left_contexts`` also match on the
    remaining ``window - d`` words, which is checked with a second tree over the reversed contexts. Returns two masks
    indexed by suffix and left context length: the repeated windows, and one occurrence of each distinct window.
    """
    forward_tree = SuffixTree(suffixes)
    backward_tree = SuffixTree(left_contexts, backwards=True)
    repeated_mask = np.zeros(
        (len(occurrence_counts), backward_tree.lengths.max() + 1), bool
    )
    distinct_mask = np.zeros_like(repeated_mask)
    for lead in range(repeated_mask.shape[1]):
        leaves = np.flatnonzero(
            (backward_tree.lengths >= lead) & (forward_tree.lengths >= window - lead)
        )
        window_keys = forward_tree.nodes_at(window - lead, leaves) * (
            len(occurrence_counts) + 1
        ) + backward_tree.nodes_at(lead, leaves)
        _, first_indices, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        repeated_mask[leaves, lead] = (
            np.bincount(window_ids, occurrence_counts[leaves])[window_ids] > 1
        )
        distinct_mask[leaves[first_indices], lead] = True
    return repeated_mask, distinct_mask
