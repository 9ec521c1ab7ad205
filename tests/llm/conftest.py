import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs or (id, text, lang) triples."""
    def make(rows, extra=None):
        full = [(row[0], row[1], row[2] if len(row) > 2 else "en", "web", len(row[1] or "")) for row in rows]
        docs = spark.createDataFrame(full, SCHEMA)
        return docs.selectExpr("*", *(extra or []))
    return make
