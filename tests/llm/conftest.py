import pytest

from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "benchmark": EDGE_CASE_BENCHMARK,
        "labels": EDGE_CASE_LABELS,
        "pages": EDGE_CASE_PAGES,
    }
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["odd_corpus", "sample_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
