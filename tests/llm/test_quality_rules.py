import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_prose,
    sentences,
    run_reference_query,
    words,
)
from tests.support.compare import assert_same_rows, tuples
from tripweave.errors import SourceError
from tripweave.llm import jobs
from tripweave.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    PROSE_POLICY,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    compare_policies,
    evaluate_rules,
    read_rule_results,
    write_rule_results,
)

# Synthetic low-quality texts. Each fails only the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(words(49, 0)),
    "repeated_phrases": f"{make_prose(3, 1)} {make_prose(3, 1)}",
    "symbols": "# ".join(words(60, 2)),
    "repeated_lines": "\nsame again\n".join(words(30, 3)),
    "short_words": " ".join(word[1:3] for word in words(60, 4)),
    "long_words": " ".join(word * 4 for word in words(60, 5)),
    "capitals": make_prose(6, 6).upper(),
    "numbers": " ".join(map(str, range(1000, 1060))),
    "bullet_lines": "\n".join(f"- {line}" for line in sentences(6, 7)),
    "cut_off_lines": "\n".join(f"{line}.. " for line in sentences(6, 8)),
}


def test_base_metrics_match_reference_query(spark, any_corpus):
    verdicts_df = jobs.rule_verdicts(spark, any_corpus)
    expected = run_reference_query(any_corpus, "base_measurements")
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    assert verdicts_df.where("kept AND base_failed").isEmpty()


def test_each_rule_has_its_own_bit(spark):
    results_df = apply_policy(
        evaluate_rules(
            documents(
                spark, *FAILING_TEXT_BY_RULE.values(), make_prose(5, "clean"), None
            )
        )
    ).cache()
    assert collect_sorted_by_id(results_df, "failed_bits") == [
        *RULE_BITS.values(),
        0,
        RULE_BITS["too_few_words"],
    ]
    assert collect_sorted_by_id(results_df, "failed_rules") == [
        *([rule] for rule in FAILING_TEXT_BY_RULE),
        [],
        ["too_few_words"],
    ]


def test_overlapping_repeats_count_each_word_once(spark):
    texts = ["a a a", "a a a a", "a b c x a b c y a b", "a b c A b c", "a b\nc a\tb c"]
    assert collect_sorted_by_id(
        evaluate_rules(documents(spark, *texts)), "n_repeat_words"
    ) == [0, 4, 6, 0, 6]


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about ten pairs collide on a 32-bit hash.
    assert collect_sorted_by_id(
        evaluate_rules(documents(spark, " ".join(map(str, range(300_000))))),
        "n_repeat_words",
    ) == [0]


def test_explode_inputs_use_only_precomputed_columns(spark):
    plan = (
        evaluate_rules(documents(spark, "Some text."))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    explode_inputs = re.findall(r"Generate explode\((.*?)\), \[", plan)
    assert explode_inputs and all(
        re.fullmatch(r"array\(\w+#\d+\)", expr) for expr in explode_inputs
    )


def test_metrics_match_reference_with_mixed_whitespace(spark):
    # Random strings of whitespace, punctuation and letters.
    rng, alphabet = random.Random(0), [
        *" \t\n\v\f\r\x85\xa0\u2028abzAZÉé09.,:-*#•…😀",
        "...",
        "\n",
        " ",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]

    def compute_expected_metrics(text: str) -> tuple[int, ...]:
        tokens = re.findall(r"(?a)\S+", text)
        lines = text.split("\n")
        match_counts = (
            len(re.findall(pattern, text))
            for pattern in (r"[#*$%&|<>]", "[A-ZÀ-ÖØ-Þ]{2,}", "[0-9][0-9.,:/-]*")
        )
        n_truncated_lines = sum(
            line.rstrip(" \t\v\f\r").endswith(("...", "…"))
            for line in map(strip_trailing_line_break, lines)
        )
        return len(tokens), len("".join(tokens)), *match_counts, n_truncated_lines

    def strip_trailing_line_break(line: str) -> str:
        return re.sub("[\x85\u2028\u2029]$", "", line)

    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capital_words",
        "n_numbers",
        "n_cut_off_lines",
    )
    rows = tuples(evaluate_rules(documents(spark, *texts)), "doc_id", *columns)
    assert [row[1:] for row in rows] == list(map(compute_expected_metrics, texts))


def test_policies_need_only_stored_rule_results(spark, tmp_path, monkeypatch):
    write_rule_results(documents(spark, *FAILING_TEXT_BY_RULE.values()), str(tmp_path))
    results_df = read_rule_results(spark, str(tmp_path))
    assert "text" not in results_df.columns
    assert [
        sum(collect_sorted_by_id(apply_policy(results_df, policy), "kept"))
        for policy in (BASE_POLICY, PROSE_POLICY)
    ] == [8, 2]
    monkeypatch.setitem(RULES, "too_few_words", "n_words < 20")
    with pytest.raises(SourceError, match="other rules"):
        read_rule_results(spark, str(tmp_path))


def test_ablations_and_policy_changes(spark):
    short_bit = RULE_BITS["too_few_words"]
    symbols_bit = RULE_BITS["symbols"]
    capitals_bit = RULE_BITS["capitals"]
    rows = [
        (0, 100),
        (short_bit, 1),
        (short_bit, 2),
        (short_bit | symbols_bit, 4),
        (short_bit | capitals_bit, 8),
        (capitals_bit, 60),
    ]
    results_df = spark.createDataFrame(rows, "failed_bits bigint, n_words bigint")
    policy = Policy("trial", ("too_few_words", "symbols", "numbers"))
    columns = (
        "rule",
        "failing_documents",
        "regained_documents",
        "regained_words",
        "always_with",
    )
    assert tuples(compute_ablations(results_df, policy), *columns) == [
        ("numbers", 0, 0, 0, None),
        ("symbols", 1, 0, 0, short_bit | symbols_bit),
        ("too_few_words", 4, 3, 11, short_bit),
    ]
    assert tuples(compare_policies(results_df, BASE_POLICY, PROSE_POLICY)) == [
        (False, False, 4, 15, short_bit | symbols_bit | capitals_bit),
        (True, False, 1, 60, capitals_bit),
        (True, True, 1, 100, 0),
    ]


def test_verdicts_match_sample_quality_labels(spark, sample_corpus):
    labels_pdf = pq.read_table(f"{sample_corpus}/labels.parquet").to_pandas()
    verdicts_pdf = (
        jobs.rule_verdicts(spark, sample_corpus)
        .where("NOT base_failed")
        .toPandas()
        .merge(labels_pdf)
    )
    assert (verdicts_pdf.kept == (verdicts_pdf.quality == 1)).mean() > 0.99
