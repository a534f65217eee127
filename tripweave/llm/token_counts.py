"""Count tokens for a unigram tokenizer (Kudo, 2018) without materializing them.

Aho-Corasick finds the vocabulary matches in a text, and the Viterbi algorithm tracks only the best score and its
token count at each position. No lattice, backpointers or token ids are stored.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripweave.llm.columns import (
    BatchResults,
    decode_texts,
    make_text_udf,
    with_struct_fields,
)
from tripweave.llm.words import SPACE, group_sums, encode_utf8

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

# Limits for the per-task LRU cache of token counts: number of words and characters per word.
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer pieces and their scores, with `WORD_START` representing a space.

    Attributes:
        byte_fallback: If true, unknown characters count as one token per UTF-8 byte, otherwise as one per run.
        normalizer: A serialized SentencePiece model used to normalize text. If omitted, normalization only adds a
            leading space.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load non-special pieces and scores from a SentencePiece model, by default the one in `$TOKENIZER_DIR`."""
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = dict(
            zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
        )
        return cls(scores, any(map(processor.is_byte, ids)), model)


class TokenCounter:
    """Counts the tokens in each text's highest-scoring segmentation.

    Scores are summed in double precision. Ties between paths to a position go to the one whose last piece starts
    earlier, matching the unigram encoders in SentencePiece and the `tokenizers` library.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._normalizer = vocabulary.normalizer and SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        )
        self._cached_count = lru_cache(MAX_CACHED_WORDS)(self.count)
        # Tokens can be counted per word unless a piece or a run of unknown characters can cross a word boundary.
        has_multiword_pieces = any(
            WORD_START in piece.lstrip(WORD_START) for piece in vocabulary.scores
        )
        self._by_word = WORD_START in self._alphabet and not has_multiword_pieces

    def count(self, text: str) -> int:
        """Return the number of tokens in a normalized text."""
        best_scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * len(best_scores)
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = [
                (i, (1, None))
                for i, character in enumerate(text)
                if character not in self._alphabet
            ]
            matches = merge(matches, unknown_matches, key=lambda match: match[0])
        unknown_run_end = None
        for last_index, (length, score) in matches:
            end = last_index + 1
            start = end - length
            path_score = best_scores[start] + (
                self._unknown_score if score is None else score
            )
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                if score is not None:
                    counts[end] = counts[start] + 1
                elif self._vocabulary.byte_fallback:
                    counts[end] = counts[start] + len(text[last_index].encode())
                else:
                    counts[end] = counts[start] + (unknown_run_end != start)
                    unknown_run_end = end
        return counts[-1]

    def __call__(self, texts: pa.Array) -> BatchResults:
        data, offsets = encode_utf8(
            pc.replace_substring(self._normalised(texts), WORD_START, " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(data, np.uint8) == SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_words = pc.replace_substring(
            words.dictionary, " ", WORD_START
        ).to_numpy(zero_copy_only=False)
        counts = [
            (
                self.count(word)
                if len(word) > MAX_CACHED_WORD_LENGTH
                else self._cached_count(word)
            )
            for word in distinct_words
        ]
        tokens_per_word = np.array(counts, np.int64)[words.indices.to_numpy()]
        return {
            "n_tokens": group_sums(
                tokens_per_word, np.searchsorted(boundaries, offsets)
            )
        }

    def _normalised(self, texts: pa.Array) -> pa.Array:
        decoded = decode_texts(texts)
        normalized = (
            self._normalizer.normalize(decoded)
            if self._normalizer
            else [text and f" {text}" for text in decoded]
        )
        return pa.array(normalized, pa.large_string())


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the unigram token count of each full `text`, excluding BOS and EOS tokens.

    Rows are processed independently without a shuffle: duplicates get equal counts and empty input gives empty
    output. A null or empty text has 0 tokens. Special token strings are treated as ordinary text.
    """
    count_udf = make_text_udf(
        "n_tokens bigint", lambda: TokenCounter(vocabulary), slice_bytes=4 << 20
    )
    return with_struct_fields(docs, count_udf("text"))
