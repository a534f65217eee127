import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers.models import Unigram

from tests.llm.corpus import words
from tests.support.compare import assert_same_rows
from tripweave.llm import jobs
from tripweave.llm.token_counts import TokenCounter, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def count_reference_tokens(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    return [
        len(model.tokenize("▁" + text.replace(" ", "▁"))) if text else 0
        for text in texts
    ]


def counts(vocabulary: Vocabulary, texts: list[str | None]) -> list[int]:
    return TokenCounter(vocabulary)(pa.array(texts, pa.string()))["n_tokens"].tolist()


def test_job_matches_reference_unigram_tokenizer(spark, any_corpus, vocabulary):
    docs = pq.read_table(f"{any_corpus}/documents.parquet")
    expected = pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": count_reference_tokens(vocabulary, docs["text"].to_pylist()),
        }
    )
    assert_same_rows(jobs.token_counts(spark, any_corpus), expected)


def test_token_counts_match_sentencepiece_in_unigram_mode(vocabulary):
    model = sentencepiece_model_pb2.ModelProto.FromString(vocabulary.normalizer)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    texts = words(2000, "pieces")
    encoded = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts, num_threads=1
    )
    assert counts(vocabulary, texts) == list(map(len, encoded))


# A small set of scores makes ties common, and "d" is always out of vocabulary.
@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abéd ▁", max_size=14), min_size=1, max_size=4),
)
def test_handles_ties_unknown_characters_and_cross_word_pieces(
    scores, byte_fallback, texts
):
    synthetic_vocabulary = Vocabulary(scores, byte_fallback)
    assert counts(synthetic_vocabulary, texts) == count_reference_tokens(
        synthetic_vocabulary, texts
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert counts(Vocabulary(scores), ["abc", None, ""]) == [3, 0, 0]
