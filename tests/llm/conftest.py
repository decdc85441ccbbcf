import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _identity string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (id, text) pairs, with a column whose name clashes with a helper's."""
    def make(texts, sources=("a",)):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", sources[k % len(sources)], len(t or ""), "own") for k, (i, t) in enumerate(rows)], SCHEMA)
    return make


#: Texts made up for the tests: odd ones first.
ODD_TEXTS = [None, "", " \n\t ", "one", "İstanbul ÄÖ\u00a0x \u2028 y\r\n'LL don't 12½ ٣٤  end  ", "a" * 30_000, "!?\n" * 2000]
