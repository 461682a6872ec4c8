from __future__ import annotations

import pytest

from tests.llm.support import (
    LABELS,
    EDGE_CASE_DOCS,
    read_rows,
    write_documents,
    write_table,
)
from tillstar.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """The sample corpus with edge-case documents and labels appended."""
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_labels = [
        (None, 1),
        (-5, None),
        (-4, 0),
        (-4, 0),
        (-1, 0),
        (-1, 1),
        (10**15, 1),
    ]
    labels = read_rows(sample_dir, "labels") + [
        dict(zip(LABELS.names, row)) for row in edge_case_labels
    ]
    write_table(data_dir, "labels", labels, LABELS)
    return write_documents(data_dir, read_rows(sample_dir) + EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    write_table(data_dir, "labels", [], LABELS)
    return write_documents(data_dir, [])


@pytest.fixture
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture
def documents(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed DataFrame from rows."""
    return lambda rows: read_table(
        spark, write_documents(tmp_path_factory.mktemp("docs"), rows), "documents"
    )
