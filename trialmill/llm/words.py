"""Array-backed tokenization of text batches. Per-word results are computed once per distinct word and mapped back."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trialmill.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

SPACE = ord(" ")
# 2^64 divided by the golden ratio: the odd multiplier used by all rolling hashes.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix rolling hashes to distribute their entropy across all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """A flat array of words from multiple texts, where text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, words: pa.StringArray, offsets: np.ndarray):
        self.words = words
        self.offsets = offsets
        self.counts = np.diff(offsets)

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts on ASCII whitespace and drop empty tokens. Texts must not be null."""
        tokens = cls.from_lists(pc.ascii_split_whitespace(texts))
        is_nonempty = pc.binary_length(tokens.words).to_numpy() > 0
        return cls(
            tokens.words.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[tokens.offsets],
        )

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Create an instance from pre-tokenized texts."""
        return cls(
            word_lists.flatten().cast(pa.string()),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[indices]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join each span of consecutive words with single spaces."""
        return pc.binary_join(
            make_list_array(self.words.take(concat_ranges(starts, lengths)), lengths),
            " ",
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])


def to_code_points(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert words to lowercase code points, prefixing each word with a space and replacing non-letters with spaces.

    Returns the code points with a trailing space, and the word index of every code point except that trailing space.
    """
    lowered = pc.utf8_lower(vocabulary)
    padded_text = " ".join(["", *lowered.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    code_points = np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, SPACE
    ).astype(np.uint64)
    return code_points, lengths_to_parent_indices(
        pc.utf8_length(lowered).to_numpy() + 1
    )
