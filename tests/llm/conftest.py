import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    add_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write a corpus with null, blank, very large and duplicate texts, plus conflicting column names."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=add_conflicting_columns(make_documents_table(EDGE_CASE_TEXTS)),
    )


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
