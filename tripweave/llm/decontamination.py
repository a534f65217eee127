"""Detect benchmark contamination in documents using an Aho-Corasick automaton of benchmark n-grams.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and each run of non-alphanumeric
ASCII characters becomes a single space. Patterns start and end with a space, so they only match whole words.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tripweave.functions.columns import get_unused_column_name
from tripweave.llm.columns import BatchResults, make_text_udf
from tripweave.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    SPACE,
    SPAN_SCHEMA,
    WordBatch,
    ranges_to_mask,
    group_sums,
    group_into_lists,
    counts_to_offsets,
    expand_group_indices,
    mask_to_ranges,
)
from tripweave.session import checkpointed

WINDOW_WORDS = 10

# The automaton uses several hundred bytes per byte of benchmark text, since each word appears in ten n-grams.
AUTOMATON_TEXT_BYTES = 1 << 19
WINDOWS_PER_CHUNK = 500


def _normalised(words: WordBatch) -> tuple[str, np.ndarray]:
    """Return the space-delimited normalised text (one character per byte) and the offsets of its spaces."""
    keep_mask = words.folded != SPACE
    keep_mask[words.ends] = True
    return " " + words.folded[keep_mask].tobytes().decode("latin-1"), counts_to_offsets(
        words.ends - words.starts + 1
    )


class PassageScanner:
    """Aho-Corasick matcher for the word n-grams of a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        text, space_offsets = _normalised(words)
        ngram_sizes = np.minimum(words.counts, window)
        items_by_pattern = defaultdict(set)
        for item, offset in zip(
            *expand_group_indices(
                np.where(words.counts > 0, words.counts - ngram_sizes + 1, 0)
            )
        ):
            start = words.offsets[item] + offset
            items_by_pattern[
                text[
                    space_offsets[start] : space_offsets[start + ngram_sizes[item]] + 1
                ]
            ].add(item)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._widths = np.array(
            [pattern.count(" ") - 1 for pattern in items_by_pattern], np.int64
        )
        self._items_of = pa.array(
            [sorted(indices) for indices in items_by_pattern.values()],
            pa.list_(pa.int64()),
        )
        self._item_ids = items["item_id"].combine_chunks()

    def __call__(self, texts: pa.Array, prev_hits: pa.Array) -> BatchResults:
        words = WordBatch(texts, ASCII_NON_ALPHANUMERICS)
        starts, ends, pattern_ids = self._occurrences(words)
        prev_spans = prev_hits.flatten()
        prev_starts = (
            words.offsets[prev_hits.value_parent_indices().to_numpy()]
            + prev_spans.field("first_word").to_numpy()
        )
        is_hit = ranges_to_mask(
            len(words),
            np.r_[starts, prev_starts],
            np.r_[ends, prev_starts + prev_spans.field("n_words").to_numpy()],
        )

        doc_indices, pattern_ids = np.unique(
            [words.owners[starts], pattern_ids], axis=1
        )
        items = self._items_of.take(pattern_ids)
        doc_indices, items = np.unique(
            [doc_indices[items.value_parent_indices().to_numpy()], items.flatten()],
            axis=1,
        )
        return {
            "n_words": words.counts,
            "n_hit": group_sums(is_hit, words.offsets),
            "hits": words.spans(*mask_to_ranges(is_hit, words.offsets)),
            "item_ids": group_into_lists(
                self._item_ids.take(items), doc_indices, len(texts)
            ),
        }

    def _occurrences(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range and pattern id of each match that does not cross a document boundary."""
        text, space_offsets = _normalised(words)
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(space_offsets, end_offsets)
        starts = ends - self._widths[pattern_ids]
        is_same_doc = words.owners[starts] == words.owners[ends - 1]
        return starts[is_same_doc], ends[is_same_doc], pattern_ids[is_same_doc]


def _split_into_chunks(items_df: DataFrame, window: int) -> DataFrame:
    """Split item texts into deduplicated chunks of bounded length. Chunks overlap so that no n-gram is lost."""
    words = regexp_extract_all("text", lit(r"[\p{Alnum}\P{ASCII}]+"), 0)
    words_df = items_df.select("item_id", words.alias("words")).filter(
        "size(words) > 0"
    )
    starts = sequence(
        lit(1), greatest(size("words") - window + 1, lit(1)), lit(WINDOWS_PER_CHUNK)
    )
    chunks = transform(
        starts,
        lambda start: array_join(
            F.slice("words", start, WINDOWS_PER_CHUNK + window - 1), " "
        ),
    )
    return words_df.select("item_id", explode(chunks).alias("text")).distinct()


def _accumulate_hits(docs_df: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    """Scan documents for the given benchmark items and merge the matches into the existing hits."""
    broadcast_items = docs_df.sparkSession.sparkContext.broadcast(items_df.toArrow())
    id_type = items_df.schema["item_id"].dataType.simpleString()
    schema = f"n_words bigint, n_hit bigint, hits array<{SPAN_SCHEMA}>, item_ids array<{id_type}>"
    temp_col = get_unused_column_name(docs_df, "scan")
    scan = col(temp_col)
    scanned_df = docs_df.withColumn(
        temp_col,
        make_text_udf(schema, lambda: PassageScanner(broadcast_items.value, window))(
            "text", "hits"
        ),
    )
    item_ids = sort_array(array_compact(array_union("item_ids", scan["item_ids"])))
    result_cols = {
        "n_words": scan["n_words"],
        "n_hit": scan["n_hit"],
        "hits": scan["hits"],
        "item_ids": item_ids,
    }
    return scanned_df.withColumns(result_cols).drop(temp_col)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Flag the words in each `text` that are covered by a benchmark n-gram of `window` words.

    Adds `n_words`, `n_hit`, `hits` (spans of matched words, with their offsets in the original text), the sorted
    `item_ids` and `contaminated`. The corpus is scanned once, without a shuffle. A benchmark larger than
    `automaton_text_bytes` is hash-partitioned into shards of about that size. Each shard needs its own scan, but
    the result is the same.

    An item with fewer than `window` words is matched as a single n-gram. Null and empty texts have no words in
    either input. Items with a null id still match but are omitted from `item_ids`, and duplicate ids are listed
    once. Duplicate documents get identical results. An empty benchmark flags nothing, and an empty corpus returns
    no rows.

    Args:
        benchmark_df: Benchmark items with an `item_id` column.
        text_cols: Benchmark text columns, such as a question and an answer. N-grams never span two columns.
    """
    chunks_df = checkpointed(
        _split_into_chunks(
            benchmark_df.select("item_id", explode(array(*text_cols)).alias("text")),
            window,
        )
    )
    total_bytes = chunks_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_text_bytes)
    empty_ids = array().cast(
        f"array<{chunks_df.schema['item_id'].dataType.simpleString()}>"
    )
    result_df = docs_df.withColumns(
        {"hits": array().cast(f"array<{SPAN_SCHEMA}>"), "item_ids": empty_ids}
    )
    for shard in range(n_shards):
        in_shard = pmod(xxhash64("item_id", "text"), n_shards) == shard
        result_df = _accumulate_hits(
            checkpointed(result_df) if shard else result_df,
            chunks_df.filter(in_shard),
            window,
        )
    return result_df.withColumn("contaminated", col("n_hit") > 0)
