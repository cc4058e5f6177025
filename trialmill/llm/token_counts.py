"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A single Viterbi pass over the matches
tracks the best score and its token count at each position, so no lattice or backtracking is needed. The rules match
the ``tokenizers`` library's Unigram model with a Metaspace pre-tokenizer:

* Text is split before every space, which is replaced by a space marker. A leading marker is added if missing.
* Scores are summed left to right in double precision. Ties are broken in favour of the longest final piece.
* An out-of-vocabulary character may be matched as unknown, scoring 10 below the minimum score. Consecutive unknown
  characters count as one token, or as one token per byte with byte fallback.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from trialmill.llm.batches import slice_text_batches
from trialmill.llm.corpus import document_id, document_text
from trialmill.llm.words import Words

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their scores, and whether unknown characters fall back to bytes."""

    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the regular pieces of a SentencePiece model. Control symbols and byte pieces never match text.

        BPE models score their pieces by rank. Loading one produces a different, unigram tokenizer whose token
        counts are higher than those from applying the BPE merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, range(len(model)))))


class PieceCounter:
    """Token counter for a unigram vocabulary."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._count_word)

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return ``(end, (length, score))`` per piece or unknown character, by inclusive end, then longest first."""
        if self._characters.issuperset(word):
            return self._automaton.iter(word)
        unknown_matches = [
            (index, (1, self._unknown_score))
            for index, char in enumerate(word)
            if char not in self._characters
        ]
        return sorted(
            [*self._automaton.iter(word), *unknown_matches], key=lambda match: match[0]
        )

    def _count_word(self, raw_word: str) -> int:
        word = SPACE_MARK + raw_word
        unknown_score = self._unknown_score
        # Indexed by inclusive end position, so index -1 represents the empty prefix.
        best_scores = [-np.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        last_unknown_index = None
        for end, (length, score) in self._matches(word):
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], increment = path_score, 1
                if score == unknown_score:
                    increment = (
                        len(word[end].encode())
                        if self._vocabulary.byte_fallback
                        else last_unknown_index != end - 1
                    )
                    last_unknown_index = end
                token_counts[end] = token_counts[end - length] + increment
        return token_counts[-2]

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text."""
        words = Words.from_lists(
            pc.split_pattern(pc.replace_substring(texts, SPACE_MARK, " "), " ")
        )
        vocabulary, codes = words.distinct()
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(self._remembered, unique_words), np.int64, len(unique_words)
        )[codes]
        # A leading space produces an empty first word, which must not get its own space marker.
        text_starts = words.offsets[:-1]
        token_counts[text_starts[unique_words[codes[text_starts]] == ""]] = 0
        return words.totals(token_counts)


def count_tokens(docs_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, in a single pass without a shuffle.

    No Unicode normalisation is applied and no special tokens are added. Null or empty text has zero tokens.
    Null and duplicate ids are passed through, and empty input produces an empty result.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in slice_text_batches(batches, 8 << 20):
            counter = counter or PieceCounter(vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counter.count(batch["text"])}
            )

    return docs_df.select(document_id(), document_text()).mapInArrow(
        count_partition, "doc_id long, n_tokens long"
    )
