import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with extra columns whose names the operators use themselves."""
    def make(texts, langs=None, sources=None):
        n = len(texts)
        return spark.createDataFrame(
            [(i, t, (langs or [None] * n)[i], (sources or ["s"] * n)[i], None, "x", "y") for i, t in enumerate(texts)], DOCUMENTS)
    return make
