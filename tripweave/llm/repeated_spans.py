"""Passage deduplication using sliding spans of sentences (Raffel et al., 2020).

A sentence ends at the end of a line, or at a word ending in a period, question mark or exclamation mark.
Spans are compared by a 64-bit hash of their words, ignoring whitespace and ASCII case.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct

from tripweave.functions.columns import get_unused_column_name
from tripweave.llm.columns import BatchResults, make_text_udf, with_struct_fields
from tripweave.llm.words import (
    SPAN_SCHEMA,
    WordBatch,
    ranges_to_mask,
    group_sums,
    group_into_lists,
    mask_to_ranges,
)
from tripweave.operators.key_filter import split_by_keys
from tripweave.operators.skew import with_shuffle_hint, skew_join
from tripweave.session import checkpointed

SENTENCE_ENDS = b".!?"


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds: at least `sentences` sentences and `min_words` words, or at least `long_words` words.

    `min_words` prevents stock phrases such as "Yes. No. Maybe." from counting as duplicates. `long_words` catches
    long passages with too few complete sentences, such as one pasted into the middle of a sentence.

    If sentences are so long that a window of `passage_words` words contains no span, a fallback span of `long_words`
    words is chosen from it. Any passage of that length shared by two documents is detected, even without punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    passage_words: int = 50

    def __post_init__(self):
        if (
            min(self.sentences, self.long_words) < 1
            or self.passage_words < self.long_words
        ):
            raise ValueError(
                f"A span needs a sentence and a word, and must fit into a passage: {self}"
            )


def _find_minimal_spans(
    words: WordBatch, ends_sentence: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of the shortest span starting at each sentence and the shortest ending at each.

    Together they cover every longer span, so a repeated passage is detected from its first sentence to its last.
    """
    boundaries = np.flatnonzero(np.r_[True, ends_sentence])
    indices = np.arange(len(boundaries))
    min_ends, long_ends = (
        np.searchsorted(boundaries, boundaries + size)
        for size in (rule.min_words, rule.long_words)
    )
    end_indices = np.minimum(np.maximum(indices + rule.sentences, min_ends), long_ends)
    start_indices = np.searchsorted(end_indices, indices, side="right") - 1

    first = np.r_[indices, start_indices]
    last = np.r_[end_indices, indices]
    in_bounds = (first >= 0) & (last < len(boundaries))
    starts = boundaries[first[in_bounds]]
    ends = boundaries[last[in_bounds]]
    in_same_text = words.owners[starts] == words.owners[ends - 1]
    return starts[in_same_text], ends[in_same_text]


def _select_minimizers(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return fallback span starts for the windows of `passage_words` words that contain none of the given spans.

    Uses winnowing (Schleimer, Wilkerson and Aiken, 2003) to pick the lowest-hash word that leaves room for a span.
    Identical windows select the same word regardless of position, and adjacent windows usually share a minimizer.
    """
    window_size = rule.passage_words
    positions = np.arange(len(words))
    # Exclude a window's first and last word, since sentence boundaries there depend on the surrounding text.
    has_span = ranges_to_mask(
        len(words), np.clip(ends - window_size + 1, 0, starts), starts
    )
    needs_fallback = ~has_span & (
        positions + window_size <= words.offsets[words.owners + 1]
    )

    min_keys = (words.hashes.view(np.int64) << 32) | positions
    width = 1
    n_candidates = window_size - rule.long_words + 1
    while step := min(width, n_candidates - width):
        min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return pd.unique(min_keys[needs_fallback] & 0xFFFFFFFF)


class Spans:
    """The hashed spans of a batch of texts.

    Attributes:
        starts, ends: The word range of each span, in text order.
        owners: The index of the text containing each span.
        is_whole: Whether each span consists of complete sentences. Fallback spans may not.
        is_repeat: Whether each span also occurs earlier in the same text.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = words = WordBatch(texts)
        self.ends_sentence = words.ends_line() | np.isin(
            words.original[words.ends - 1], list(SENTENCE_ENDS)
        )
        starts, ends = _find_minimal_spans(words, self.ends_sentence, rule)
        fallback_starts = _select_minimizers(words, starts, ends, rule)
        packed_ranges = np.sort(
            np.r_[starts, fallback_starts] * (len(words) + 1)
            + np.r_[ends, fallback_starts + rule.long_words]
        )
        self.starts, self.ends = np.divmod(
            packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], len(words) + 1
        )
        self.owners = words.owners[self.starts]
        self.is_whole = (
            self.ends_sentence[self.starts - 1] & self.ends_sentence[self.ends - 1]
        )
        self.hashes = words.run_hashes(self.starts, self.ends).view(np.int64)
        self.is_repeat = pd.Index(self.hashes + self.owners).duplicated()


def _extract_distinct_spans(texts: pa.Array, rule: SpanRule) -> BatchResults:
    spans = Spans(texts, rule)
    return {
        "spans": group_into_lists(
            spans.hashes[~spans.is_repeat], spans.owners[~spans.is_repeat], len(texts)
        )
    }


def _remove_word_ranges(
    texts: pa.Array, words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove word ranges from the texts, keeping whichever adjacent whitespace gap has more newlines."""
    segments_by_text, resume_offsets = {}, {}
    for start, end, text_id in zip(
        starts.tolist(), ends.tolist(), words.owners[starts].tolist()
    ):
        is_first = start == words.offsets[text_id]
        is_last = end == words.offsets[text_id + 1]
        left = words.text_offsets[text_id] if is_first else words.ends[start - 1]
        right = words.text_offsets[text_id + 1] - 1 if is_last else words.starts[end]
        gaps = (
            words.data[left : words.starts[start]],
            words.data[words.ends[end - 1] : right],
        )
        gap = (
            b""
            if is_first or is_last
            else max(gaps, key=lambda whitespace: whitespace.count(b"\n"))
        )
        segments_by_text.setdefault(text_id, []).append(
            words.data[resume_offsets.get(text_id, words.text_offsets[text_id]) : left]
            + gap
        )
        resume_offsets[text_id] = right
    result = texts.cast(pa.binary()).to_pylist()
    for text_id, segments in segments_by_text.items():
        result[text_id] = (
            b"".join(segments)
            + words.data[resume_offsets[text_id] : words.text_offsets[text_id + 1] - 1]
        )
    return pa.array(result, pa.binary()).view(pa.string())


def _deduplicate_batch(
    texts: pa.Array, seen_before: pa.Array, rule: SpanRule
) -> BatchResults:
    spans = Spans(texts, rule)
    words = spans.words
    seen_keys = (
        seen_before.flatten().to_numpy() + seen_before.value_parent_indices().to_numpy()
    )
    is_duplicate = (spans.is_repeat & spans.is_whole) | pd.Index(
        spans.hashes + spans.owners
    ).isin(seen_keys)
    is_removed = ranges_to_mask(
        len(words), spans.starts[is_duplicate], spans.ends[is_duplicate]
    )
    removed_ranges = mask_to_ranges(is_removed, words.offsets)
    return {
        "text": _remove_word_ranges(texts, words, *removed_ranges),
        "n_words": words.counts,
        "n_removed_words": group_sums(is_removed, words.offsets),
        "n_removed_sentences": group_sums(
            is_removed & spans.ends_sentence, words.offsets
        ),
        "removed": words.spans(*removed_ranges),
    }


def _document_key() -> Column:
    """Build a join key from the id and a hash of the text, to avoid skew from duplicate or null ids."""
    return struct("doc_id", F.hash("text").alias("text_hash"))


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each `document` that shares spans with a lower id, along with the hashes of those `spans`."""
    distinct_spans_udf = make_text_udf(
        "spans array<bigint>", lambda: partial(_extract_distinct_spans, rule=rule)
    )
    span_hashes = docs.select(
        _document_key().alias("document"),
        distinct_spans_udf("text")["spans"].alias("spans"),
    )
    occurrences = checkpointed(span_hashes).select(
        "document.*", explode("spans").alias("span")
    )
    span_stats = occurrences.groupBy("span").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("documents")
    )
    shared_spans = checkpointed(span_stats.where("documents > 1").drop("documents"))
    candidates, _ = split_by_keys(occurrences, shared_spans, ["span"])
    shared_occurrences = skew_join(
        candidates, with_shuffle_hint(shared_spans), ["span"]
    )
    duplicates = shared_occurrences.where(~col("doc_id").eqNullSafe(col("first_id")))
    duplicates_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("span").alias("spans")
    )
    return duplicates_by_doc.select(
        struct("doc_id", "text_hash").alias("document"), "spans"
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each `text` every span that occurs earlier in that text or in a document with a lower `doc_id`.

    Adds `n_words` (before removal), `n_removed_words`, `n_removed_sentences` and `removed`, the offsets of the removed
    ranges in the original. All rows are kept, and texts without duplicates are unchanged. The global join uses only
    hashes, finds each span's first document by partial aggregation and can split the rows of a skewed span.
    Most spans unique to one document, and most texts with no cross-document removals, bypass the joins.

    A fallback span removes only its own words from a sentence, and only if they occur under a lower id, because
    within a single text it could overlap its own first occurrence.

    Null and empty texts are unchanged, and a text with every sentence removed becomes empty. Null ids sort last.
    Rows with the same id, including duplicate rows, are not deduplicated against each other.
    """
    key_col = get_unused_column_name(docs, "document")
    spans_col = get_unused_column_name(docs, "spans")
    duplicate_spans = checkpointed(
        _find_duplicate_spans(docs, rule).toDF(key_col, spans_col)
    )
    candidates, unmatched = split_by_keys(
        docs.withColumn(key_col, _document_key()), duplicate_spans, [key_col]
    )
    docs_with_spans = skew_join(
        candidates, with_shuffle_hint(duplicate_spans), [key_col], "left"
    ).unionByName(unmatched, allowMissingColumns=True)
    schema = f"text string, n_words bigint, n_removed_words bigint, n_removed_sentences bigint, removed array<{SPAN_SCHEMA}>"
    deduplicate_udf = make_text_udf(
        schema, lambda: partial(_deduplicate_batch, rule=rule)
    )
    return with_struct_fields(docs_with_spans, deduplicate_udf("text", spans_col)).drop(
        key_col, spans_col
    )
