"""Small document DataFrame fixtures for the text operator tests."""

import pytest

from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def make_documents(texts, sources=("web",)):
        rows = [
            (index, text, "en", sources[index % len(sources)], len(text or ""))
            for index, text in enumerate(texts)
        ]
        return table(DOCUMENTS_SCHEMA, rows).coalesce(2)

    return make_documents


@pytest.fixture
def awkward(table):
    """Return the edge-case rows with extra columns that collide with operator column names."""
    colliding_names = "score spans weight bucket class_id size blob kept text_hash label start sign was _0"
    docs_df = table(DOCUMENTS_SCHEMA, make_edge_case_rows()).coalesce(2)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in colliding_names.split())
    )
