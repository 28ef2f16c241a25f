import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) rows."""
    def make(rows):
        full = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)
    return make


@pytest.fixture()
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")
