"""Shared corpus fixtures."""

import pytest

from tests.llm.corpus import edge_case_rows, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample corpus with edge-case rows and conflicting columns in each table."""
    tables = {
        name: read_rows(samples / "sf0.001", name) + edge_cases
        for name, edge_cases in edge_case_rows().items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
