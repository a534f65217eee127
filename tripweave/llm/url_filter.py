"""Classify pages by URL using explicit allow and block rules, falling back to weighted keyword matching."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from tripweave.llm.columns import (
    BatchResults,
    decode_texts,
    make_text_udf,
    with_struct_fields,
)

# Adult, gambling, pharmacy and piracy terms with no benign use in a URL.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms from the same categories, plus spam, that are harmless on their own. Grouped by weight.
SUGGESTIVE_TERMS = (
    "ads adult bet bets betting crack escort escorts gambling jackpot nude payday pills poker roulette sex slots "
    "spam torrent webcam"
).split()
WEAK_TERMS = "bonus buy cash cheap click discount farm free girls hot loans pharmacy replica track win".split()

_URL_PATTERN = re.compile(r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)")
_NON_LETTERS = re.compile(r"[\W\d_]+")
_SCHEMA = (
    "host string, path string, rule string, rule_verdict string, "
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least `min_soft_terms` distinct soft terms with a total weight of
    at least `min_soft_weight`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


DEFAULT_VOCABULARY = TermVocabulary(
    STRICT_TERMS, dict.fromkeys(SUGGESTIVE_TERMS, 1.0) | dict.fromkeys(WEAK_TERMS, 0.5)
)


def _normalize_letters(text: str) -> str:
    """URL-decode and lowercase the text, keeping only runs of letters with a single space on each side."""
    return _NON_LETTERS.sub(" ", f" {unquote(text).lower()} ")


class UrlMatcher:
    """Finds the highest-priority matching rule and the vocabulary terms in each URL."""

    def __init__(self, rules: Sequence[Rule], vocabulary: TermVocabulary):
        self._rules_of = defaultdict(list)
        for rule in rules:
            self._rules_of[rule.host].append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules_of), default=0
        )
        self._automaton = ahocorasick.Automaton()
        for term, weight in (
            dict(vocabulary.soft) | dict.fromkeys(vocabulary.strict)
        ).items():
            pattern = _normalize_letters(term).strip()
            self._automaton.add_word(pattern, (len(pattern), term, weight))
        self._automaton.make_automaton()

    def __call__(self, urls: pa.Array) -> BatchResults:
        rows = [self._judge(url) for url in decode_texts(urls)]
        return {name: [row[name] for row in rows] for name in rows[0]}

    def _judge(self, url: str) -> dict:
        url_match = _URL_PATTERN.search(url)
        host, path = (
            (url_match["host"].encode().lower().decode(), url_match["path"])
            if url_match
            else ("", "")
        )
        rule = self._longest_rule(host, path)
        weights = self._terms(_normalize_letters(url))
        soft_terms = sorted(
            term for term, weight in weights.items() if weight is not None
        )
        return {
            "host": host,
            "path": path,
            "rule": rule and rule.host + rule.path,
            "rule_verdict": rule and rule.verdict,
            "strict_terms": sorted(weights.keys() - soft_terms),
            "soft_terms": soft_terms,
            "soft_weight": sum(weights[term] for term in soft_terms),
        }

    def _longest_rule(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in self._rules_of.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    def _terms(self, text: str) -> dict[str, float | None]:
        """Map each term that matches on word boundaries to its weight, or to None for strict terms."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return {
            term: weight
            for end, (length, term, weight) in matches
            if text[end - length] == text[end + 1] == " "
        }


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: TermVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add an allow or block `verdict` for each `url`, along with columns that explain it.

    These are `host` and `path`; the longest matching `rule` and its `rule_verdict`, if any; and the distinct
    `strict_terms` and `soft_terms` in the full URL, with the total `soft_weight`. Terms determine the verdict only
    when no rule matches. Ties between rules of equal length go to the longer host, then to the block rule.

    A URL that is null, empty or missing `://` gets an empty host and path. Rows are processed independently, with
    no length limit and no shuffle: duplicates get equal verdicts and empty input gives empty output.
    """
    matched = with_struct_fields(
        pages, make_text_udf(_SCHEMA, lambda: UrlMatcher(rules, vocabulary))("url")
    )
    has_min_soft_terms = size("soft_terms") >= vocabulary.min_soft_terms
    is_blocked_by_terms = (size("strict_terms") > 0) | (
        has_min_soft_terms & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    return matched.withColumn(
        "verdict",
        coalesce("rule_verdict", when(is_blocked_by_terms, "block").otherwise("allow")),
    )
