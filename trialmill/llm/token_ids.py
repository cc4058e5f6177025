"""Encode texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trialmill.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from trialmill.llm.words import Words

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
# Latin-1 and basic Cyrillic letters, which remain single letters after Unicode normalisation and lowercasing.
_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x410, 0x450)])
    )
)
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'
_PROBE_TEXT = "It's a  Probe,\n\twith café?! 12 x-y. "


def _encode_deduplicated(
    encode: Callable[[pa.StringArray], pa.BinaryArray], strings: pa.StringArray
) -> pa.BinaryArray:
    dict_array = strings.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class TextEncoder:
    """Encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, as little-endian uint32 ids.

    Tokenizers that use an end-of-word suffix and discard case and whitespace encode each word independently. When a
    probe text confirms this behaviour, each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            probe = pa.array([_PROBE_TEXT])
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._by_word = (
                list(self._encode_by_word(probe))
                == self._encode_each(probe).to_pylist()
            )

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Return the token ids of each text as packed bytes."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else (ids.as_py() for ids in self._encode_each(texts))
        )

    def _encode_each(self, texts: pa.StringArray) -> pa.BinaryArray:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
        )

    def _encode_letters(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode alphabetic words in batches, then split the ids at each word's single end-of-word token."""
        batched_texts = pc.binary_join(
            make_list_array(
                words, np.bincount(np.arange(len(words)) // _WORDS_PER_CALL)
            ),
            " ",
        )
        ids = b"".join(self._encode_each(batched_texts).to_pylist())
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        offsets = (np.append(0, ends) * ID_TYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode alphabetic words separately from their trailing punctuation, and all other words whole."""
        stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_alphabetic = pc.and_(
            pc.equal(pc.utf8_ltrim(stripped, _LETTERS), ""), pc.not_equal(stripped, "")
        )
        alphabetic_words = pc.if_else(is_alphabetic, pc.utf8_lower(stripped), None)
        remainders = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, _LETTERS), words)
        parts = _encode_deduplicated(
            self._encode_letters, alphabetic_words
        ), _encode_deduplicated(self._encode_each, remainders)
        return pc.binary_join_element_wise(*parts, b"", null_handling="skip")

    def _encode_by_word(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Encode texts with a shared word vocabulary, materializing words and ids one slice at a time."""
        slices = (
            Words.of(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        )
        vocabularies, codes, counts = zip(
            *[(*words.distinct(), words.counts) for words in slices]
        )
        ids = _encode_deduplicated(self._encode_words, pa.concat_arrays(vocabularies))
        for offset, slice_codes, slice_counts in zip(
            lengths_to_offsets([*map(len, vocabularies)]), codes, counts
        ):
            yield from pc.binary_join(
                make_list_array(ids[offset:].take(slice_codes), slice_counts), b""
            ).to_pylist()
