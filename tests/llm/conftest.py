"""Fixtures that provide corpus data directories."""

import pytest

from tests.llm.corpus import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a corpus directory with edge-case documents, labels and benchmark items."""
    documents = [
        (*row, "north" if i % 3 else None) for i, row in enumerate(edge_case_rows())
    ]
    labels = [
        (15, 1, 0),
        (100, 1, 1),
        (100, 0, 0),
        (101, None, None),
        (None, 1, 1),
        (0, 1, 1),
        (999, 1, 0),
    ]
    benchmark = [
        (1, None),
        (2, ""),
        (3, "!!!"),
        *[(4, "Other words, under one ID")] * 2,
        (None, "no id at all"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        documents=documents,
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a corpus directory in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
