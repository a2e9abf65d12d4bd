import pytest


@pytest.fixture
def frame(spark):
    """Build a small documents table; the texts in these tests are made up."""

    def make(texts, **more):
        rows = [(i, t, "en", "web", 0 if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
