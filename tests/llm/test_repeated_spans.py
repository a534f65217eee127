import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    create_corpus_df,
    make_prose,
    sentences,
    words,
)
from tests.support.compare import configured
from tripweave.llm.repeated_spans import SpanRule, remove_repeated_spans


def deduplicate_brute_force(texts: list[list[str]], rule: SpanRule) -> list[str]:
    """Remove repeated spans by checking every contiguous sequence of sentences."""
    seen, results = set(), []
    for text in texts:
        removed = set()
        for start, end in combinations(range(len(text) + 1), 2):
            span = " ".join(text[start:end])
            n_words = len(span.split())
            if n_words >= rule.long_words or (
                end - start >= rule.sentences and n_words >= rule.min_words
            ):
                removed.update(range(start, end) if span in seen else ())
                seen.add(span)
        results.append(
            " ".join(sentence for i, sentence in enumerate(text) if i not in removed)
        )
    return results


def test_matches_brute_force_deduplication(spark):
    rng = random.Random(0)
    pool = [
        sentences(1, length, length)[0]
        for length in (1, 2, 3, 5, 8, 9, 12, 14, 19, 21, 45)
    ]
    texts = [
        rng.choices(pool, [9] * 10 + [1], k=rng.randint(1, 14)) for _ in range(150)
    ]
    actual = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, *map(" ".join, texts)).repartition(5)),
        "text",
    )
    assert actual == deduplicate_brute_force(texts, SpanRule())
    assert (
        30
        < sum(text != " ".join(original) for text, original in zip(actual, texts))
        < 130
    )


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    passage = make_prose(6, "shared")
    variant = passage.replace("ba", "BA").replace(" ", "  ")
    texts = [
        f"First é. {passage}",
        f" Début! {variant}\nEnd. ",
        f"{passage} Rest",
        f"Start.\n{passage}\n",
        passage,
    ]
    deduped_rows = (
        remove_repeated_spans(documents(spark, *texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [
        texts[0],
        " Début!\nEnd. ",
        "Rest",
        "Start.",
        "",
    ]
    assert [(row.n_removed_words, row.n_removed_sentences) for row in deduped_rows] == [
        (0, 0)
    ] + [(60, 6)] * 4
    assert [texts[1][span.start : span.end] for span in deduped_rows[1].removed] == [
        variant
    ]


def test_handles_edge_case_rows(spark):
    passage = make_prose(4, "passage")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, f"Unnamed. {passage}", None),
        (50, f"{passage} Again. {passage}", None),
    ]
    actual = (
        remove_repeated_spans(create_corpus_df(spark, "documents", rows))
        .select("doc_id", "text", "source")
        .collect()
    )
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (None, "Unnamed.", None),
        (50, f"{passage} Again.", None),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_removes_complete_sentences_of_long_duplicate_starting_mid_sentence(spark):
    opening = sentences(1, "opening", 20)[0]
    rest = " ".join(sentences(2, "rest", 16))
    texts = [f"{name} wrote {opening} {rest} said {name}." for name in ("Ada", "Bo")]
    deduped_by_sentence = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, *texts), SpanRule(passage_words=60)),
        "text",
    )
    assert deduped_by_sentence == [texts[0], f"Bo wrote {opening} said Bo."]
    first, second = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, *texts)), "text"
    )
    assert first == texts[0]
    assert second in [
        " ".join(["Bo wrote", *opening.split()[:prefix_length], "said Bo."])
        for prefix_length in range(21)
    ]


@pytest.mark.parametrize("full_stops", [0, 0.03, 0.1])
def test_deduplicates_passages_of_at_least_fifty_words_regardless_of_punctuation(
    spark, full_stops
):
    rng = random.Random(1)

    def make_numbered_words(prefix: str, count: int) -> list[str]:
        return [
            f"{prefix}-{i}" + "." * (rng.random() < full_stops) for i in range(count)
        ]

    passages = [
        make_numbered_words(f"shared{number}", rng.choice([50, 51, 60, 200]))
        for number in range(100)
    ]
    texts = [
        [
            *make_numbered_words(f"before{number}", rng.randint(0, 70)),
            *passage,
            *make_numbered_words(f"after{number}", number % 70),
        ]
        for number, passage in enumerate(passages * 2)
    ]
    actual = [
        text.split()
        for text in collect_sorted_by_id(
            remove_repeated_spans(documents(spark, *map(" ".join, texts))), "text"
        )
    ]
    assert actual[:100] == texts[:100]
    for passage, text, remaining in zip(passages, texts[100:], actual[100:]):
        removed = set(text) - set(remaining)
        assert remaining == [word for word in text if word not in removed]
        assert len(removed) >= 20 and set(passage[30:-30]) <= removed <= set(passage)


def test_keeps_duplicates_below_min_span_length_in_unpunctuated_texts(spark):
    shared = words(29, "shared")
    texts = [
        " ".join(
            [*words(60, -n), f"open{n}", *shared, f"close{n}", *words(60, f"end{n}")]
        )
        for n in range(50)
    ]
    assert (
        collect_sorted_by_id(remove_repeated_spans(documents(spark, *texts)), "text")
        == texts
    )


def test_unchanged_texts_are_not_shuffled(spark, capsys):
    texts = [" ".join(f"word{number}-{i}." for i in range(25)) for number in range(500)]
    deduped_df = remove_repeated_spans(documents(spark, *texts, *texts[:5]))
    assert [
        row.text for row in sorted(deduped_df.collect(), key=lambda row: row.doc_id)
    ] == texts + [""] * 5
    deduped_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", capsys.readouterr().out
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) == 5


def test_removes_duplicate_passages_with_auto_broadcast_disabled(spark):
    passage = make_prose(6, "shared")
    other = make_prose(6, "other")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_by_id(
            remove_repeated_spans(documents(spark, passage, other, passage)), "text"
        ) == [passage, other, ""]


def test_rejects_span_longer_than_passage():
    with pytest.raises(ValueError, match="fit into a passage"):
        SpanRule(long_words=60)
