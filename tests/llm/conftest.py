import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, score string, id string, tokens string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a document table whose further columns clash with names that operators use inside."""
    def build(rows):
        return spark.createDataFrame(
            [(k, text, lang, source, "r", "s", "i", "t") for k, text, lang, source in rows], SCHEMA)
    return build
