import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripweave.llm.columns import iter_batch_slices
from tripweave.llm.words import WordBatch, ranges_to_mask, mask_to_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXTS = st.lists(
    st.none() | st.text("aAbé\x00🙂 \n\t", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    normalized = [
        word.replace("A", "a") for doc_words in expected for word in doc_words
    ]
    assert (
        len(set(zip(normalized, words.hashes)))
        == len(set(normalized))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_spans_are_code_point_offsets_into_original_text(texts):
    words = WordBatch(pa.array(texts, pa.string()))
    spans = words.spans(np.arange(len(words)), np.arange(len(words)) + 1).to_pylist()
    for text, doc_spans in zip(texts, spans, strict=True):
        assert [text[span["start"] : span["end"]] for span in doc_spans] == re.findall(
            WORD_PATTERN, text or ""
        )


def test_shingle_hashes_depend_on_word_order_but_not_position():
    doc_indices, hashes = WordBatch(
        pa.array(["x a b c", "A b\nc", "c b a", "", None])
    ).shingles(3)
    assert doc_indices.tolist() == [0, 0, 1, 2, 3, 4]
    assert hashes[1] == hashes[2] != hashes[3] and hashes[4] == hashes[5]


def test_mask_to_ranges_splits_at_offsets():
    mask = ranges_to_mask(6, np.array([0, 1, 5]), np.array([2, 4, 6]))
    assert np.array(mask_to_ranges(mask, np.array([0, 3, 6]))).T.tolist() == [
        [0, 3],
        [3, 4],
        [5, 6],
    ]


def test_batch_slices_cover_each_text_exactly_once():
    texts = pa.array(["abc", None, "x" * 50, "", "abcd", "e"])
    assert [
        text
        for batch_slice in iter_batch_slices(texts, 8)
        for text in texts[batch_slice]
    ] == list(texts)
    assert len(list(iter_batch_slices(texts, 8))) > 1
