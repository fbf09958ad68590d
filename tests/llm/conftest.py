import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from texts, with ids from 0."""

    def build(texts, source="site"):
        rows = [(k, text, source) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build


@pytest.fixture(scope="session")
def folder(sf001):
    return sf001
