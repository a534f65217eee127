from tests.llm.corpus import collect_sorted_by_id, create_corpus_df, write_corpus
from tripweave.llm import jobs
from tripweave.llm.url_filter import Rule, TermVocabulary, judge_urls

EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/en/27?q=/es/": (
        "www.example.org",
        "/en/27",
        "org/",
        "allow",
    ),
    "https://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://a.b.example.org/es/": (
        "a.b.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
    "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
    "http://casino.example.com/fr/1": (
        "casino.example.com",
        "/fr/1",
        "com/fr/",
        "allow",
    ),
    "http://example.com/de/1": ("example.com", "/de/1", "com/de/", "block"),
    "http://casino24.example.net/": ("casino24.example.net", "/", None, "block"),
    "http://example.net/?q=%43asino": ("example.net", "/", None, "block"),
    "http://specialist.example.net/": ("specialist.example.net", "/", None, "allow"),
    "http://cheap-pills.example.net": ("cheap-pills.example.net", "", None, "block"),
    "http://pills.example.net/pills": ("pills.example.net", "/pills", None, "allow"),
    "http://free.example.net/cheap": ("free.example.net", "/cheap", None, "allow"),
    "http://essex.example.net/alphabet": (
        "essex.example.net",
        "/alphabet",
        None,
        "allow",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_take_precedence_and_terms_match_on_word_boundaries(spark, tmp_path):
    verdicts_df = jobs.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(EXPECTED_VERDICTS)))
    ).orderBy("page_id")
    assert (
        dict(
            zip(
                EXPECTED_VERDICTS,
                map(
                    tuple,
                    verdicts_df.select("host", "path", "rule", "verdict").collect(),
                ),
            )
        )
        == EXPECTED_VERDICTS
    )


def test_handles_phrases_weights_and_tied_rules(spark):
    vocabulary = TermVocabulary(
        ["link farm"], {"red": 2.0, "red wine": 1.0, "blue": 0.5}, min_soft_weight=3
    )
    rules = [
        Rule("allow", "a.bc", "/"),
        Rule("block", "bc", "/xy"),
        Rule("allow", "d"),
        Rule("block", "d"),
    ]
    urls = [
        "x://h/Link_Farm",
        "x://h/red--wine",
        "x://h/red/blue",
        "x://a.bc/xy",
        "x://d/",
    ]
    verdicts_df = judge_urls(
        create_corpus_df(spark, "pages", enumerate(urls)), rules, vocabulary
    )
    assert collect_sorted_by_id(verdicts_df, "verdict", "page_id") == [
        "block",
        "block",
        "allow",
        "allow",
        "block",
    ]


def test_handles_edge_case_rows(spark, odd_corpus):
    verdicts_df = jobs.url_verdicts(spark, odd_corpus).cache()
    assert collect_sorted_by_id(verdicts_df, "verdict", "page_id") == ["allow"] * 7
    assert list(map(len, collect_sorted_by_id(verdicts_df, "path", "page_id"))) == [
        2,
        2,
        2,
        0,
        100_001,
        0,
        0,
    ]
