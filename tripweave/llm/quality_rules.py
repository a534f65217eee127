"""Heuristic quality rules, with results stored as a failure bitmask per document.

Scanning the text is the expensive step, so every rule is evaluated once and each document's failures are stored as
one integer alongside its measurements. Policies and ablations then use the bitmask without rereading the text.
Only built-in Spark functions are used.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripweave.errors import SourceError
from tripweave.functions.columns import alias_columns, get_unused_column_name
from tripweave.llm.columns import WORD_PATTERN, flatten_struct
from tripweave.sources.store import StoredTable

# SQL failure condition for each rule. A rule's position determines its bit in the mask.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * line_chars",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "capitals": "100 * n_capital_words > 50 * n_words",
    "numbers": "100 * n_numbers > 50 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# Text patterns count matches across the whole text. Line patterns count matching lines.
_TEXT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_words": "[A-ZÀ-ÖØ-Þ]{2,}",
    "n_numbers": "[0-9][0-9.,:/-]*",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•‣◦]\s",
    # Jump to the last non-whitespace character to avoid attempting a match at every position.
    "n_cut_off_lines": r"(?s)^(?>.*[^\s\x85\u2028\u2029])(?<=\.\.\.|…)\s*$",
}

# These characters dominate a text but never match `_TEXT_PATTERNS`. An enumerated class is faster than ranges.
_IGNORED_CHARS_PATTERN = f"[{ascii_lowercase} ]+"

MEASUREMENTS = (
    *(
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
        "line_chars",
        "dup_line_chars",
    ),
    *_TEXT_PATTERNS,
    *_LINE_PATTERNS,
)


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[rule] for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def broken_bits(self) -> Column:
        return col("failed_bits").bitwiseAND(build_rule_mask(self.rules))

    def rejects(self) -> Column:
        return self.broken_bits() != 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "capitals",
        "numbers",
    ),
)
WEB_POLICY = Policy("web-1", (*PROSE_POLICY.rules, "bullet_lines", "cut_off_lines"))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items of a sorted array whose key occurs more than once."""
    return F.filter(
        items,
        lambda item, i: key(item).isin(key(get(items, i - 1)), key(get(items, i + 1))),
    )


def _normalize_whitespace(lines: Column) -> Column:
    """Join the lines and replace whitespace with spaces, so the result can be split without a regex."""
    return reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        "\t\v\f\r",
        concat_ws(" ", lines),
    )


def _hash_trigrams(words: Column) -> Column:
    """Return word trigrams as sorted integers, with the hash in the high 32 bits and the position in the low 32."""

    def pack_trigram(word: Column, i: Column) -> Column:
        return shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32).bitwiseOR(i)

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_trigram)
    )


def _find_candidate_trigrams(words: Column, packed_trigrams: Column) -> Column:
    """Return the words and position of each trigram that shares a hash with another, sorted by words."""

    def unpack_trigram(trigram: Column) -> Column:
        i = trigram.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    return sort_array(
        transform(
            _filter_duplicate_keys(packed_trigrams, lambda x: shiftright(x, 32)),
            unpack_trigram,
        )
    )


def _count_repeated_words(candidates: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    repeated = _filter_duplicate_keys(candidates, lambda trigram: trigram["words"])
    return size(
        array_distinct(flatten(transform(repeated["at"], lambda i: sequence(i, i + 2))))
    )


def _build_measurements_struct(
    filtered_text: Column, words: Column, lines: Column, candidate_trigrams: Column
) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    measurements = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_repeat_words": _count_repeated_words(candidate_trigrams),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        **{
            name: regexp_count(filtered_text, lit(pattern))
            for name, pattern in _TEXT_PATTERNS.items()
        },
        **{
            name: count_matching_lines(pattern)
            for name, pattern in _LINE_PATTERNS.items()
        },
    }
    return struct(
        *(measurements[name].cast("bigint").alias(name) for name in MEASUREMENTS)
    )


def _with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator to prevent Spark from inlining it into later lambdas and filters.

    The value is computed before the generator because inside it the expression would be interpreted, not compiled.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the `MEASUREMENTS` of each full `text` and `failed_bits`, a mask of the `RULE_BITS` of its failed rules.

    Words are delimited by whitespace, and lines without a word are ignored. `n_repeat_words` counts the words
    covered by repeated trigrams. A null or empty text gets 0 for every measurement and fails `too_few_words`.
    Rows are evaluated independently without a shuffle: duplicates get equal masks and empty input gives empty output.
    """
    temp_cols = filtered_col, words_col, lines_col, trigrams_col = [
        get_unused_column_name(docs, name)
        for name in ("marks", "words", "lines", "windows")
    ]
    measurements_col = get_unused_column_name(docs, "measured")
    text = coalesce("text", lit(""))
    df = _with_column_no_inline(
        docs,
        lines_col,
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = _with_column_no_inline(
        df,
        words_col,
        array_remove(split(_normalize_whitespace(col(lines_col)), " "), ""),
    )
    df = _with_column_no_inline(
        df, filtered_col, regexp_replace(text, _IGNORED_CHARS_PATTERN, " ")
    )
    df = _with_column_no_inline(df, trigrams_col, _hash_trigrams(col(words_col)))
    df = _with_column_no_inline(
        df, trigrams_col, _find_candidate_trigrams(col(words_col), col(trigrams_col))
    )
    df = _with_column_no_inline(
        df, measurements_col, _build_measurements_struct(*map(col, temp_cols))
    )
    bits = (
        when(expr(condition), RULE_BITS[rule]).otherwise(0).cast("bigint")
        for rule, condition in RULES.items()
    )
    return flatten_struct(df.drop(*temp_cols), measurements_col).withColumn(
        "failed_bits", sum(bits)
    )


def write_rule_results(
    docs: DataFrame, path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write `keep_cols`, the measurements and the failure bitmask, without the text, and return the stored table."""
    results = evaluate_rules(docs).select(*keep_cols, *MEASUREMENTS, "failed_bits")
    return StoredTable(docs.sparkSession, path).replace(results, stamp=repr(RULES))


def read_rule_results(spark: SparkSession, path: str) -> DataFrame:
    """Read stored rule results, raising `SourceError` if they were written with different `RULES`."""
    table = StoredTable(spark, path)
    results = table.read()
    if table.version().stamp != repr(RULES):
        raise SourceError(
            f"The ledger {path} was written under other rules: {table.version().stamp}"
        )
    return results


def apply_policy(results: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Add a `kept` flag, the `policy` version and the `failed_rules` that caused any rejection."""
    rule_exprs = [
        when(col("failed_bits").bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    ]
    failed_rules = array_compact(array(*rule_exprs).cast("array<string>"))
    return results.withColumns(
        {
            "kept": ~policy.rejects(),
            "policy": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def _aggregate_by_failure_mask(results: DataFrame) -> DataFrame:
    """Count documents and words for each combination of failed rules."""
    return results.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))


def compute_ablations(results: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Count each policy rule's failing documents, and the documents and words recovered by disabling only that rule.

    `always_with` is the mask of the policy's rules that all of those failing documents fail. If it has any bit
    other than the rule's own, the rule is redundant. Empty input returns no rows.
    """
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(RULE_BITS[rule]).alias("bit"))
            for rule in policy.rules
        )
    )
    fails_rule = col("failed_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = policy.broken_bits() == col("bit")
    aggregations = {
        "failing_documents": _sum_if(fails_rule, "documents"),
        "regained_documents": _sum_if(is_only_failure, "documents"),
        "regained_words": _sum_if(is_only_failure, "words"),
        "always_with": bit_and(when(fails_rule, policy.broken_bits())),
    }
    return (
        _aggregate_by_failure_mask(results)
        .select("*", inline(rules))
        .groupBy("rule", "bit")
        .agg(*alias_columns(aggregations))
    )


def compare_policies(
    results: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words grouped by whether each policy keeps them, with a mask of the failed rules."""
    group_cols = alias_columns(
        {"kept_before": ~old_policy.rejects(), "kept_after": ~new_policy.rejects()}
    )
    aggregations = {
        "documents": F.sum("documents"),
        "words": F.sum("words"),
        "broken_bits": bit_or(
            old_policy.broken_bits().bitwiseOR(new_policy.broken_bits())
        ),
    }
    return (
        _aggregate_by_failure_mask(results)
        .groupBy(*group_cols)
        .agg(*alias_columns(aggregations))
    )
