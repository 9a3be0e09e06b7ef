import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts, with ids from 0 and two extra columns whose names the operators use themselves."""
    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "kept", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS + ", shard string, size long")
    return make
