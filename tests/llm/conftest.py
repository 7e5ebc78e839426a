import pytest

from eodlake.llm.bpe import vocabulary_text


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_text()


@pytest.fixture
def documents(spark):
    """Builds a table like ``documents`` from (id, text) pairs, with columns whose names could clash."""

    def build(*rows, lang="xx", source="s"):
        rows = [(i, text, lang, source, None if text is None else len(text), 1, 2) for i, text in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, row int, id int"
        return spark.createDataFrame(rows, schema)

    return build
