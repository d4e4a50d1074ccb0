import os

import pytest
from tokenizers import Tokenizer

from linkrank.llm.queries import BYTE_TOKENIZER, load_vocabulary
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for ``(doc_id, text)`` rows in three partitions with conflicting columns."""
    return lambda rows: with_conflicting_columns(
        table(rows, DOCUMENT_SCHEMA).repartition(3)
    )


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    tokenizer_cache = {}

    def encode(text, name=BYTE_TOKENIZER):
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(
                os.path.join(os.environ["TOKENIZER_DIR"], name)
            )
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark, BYTE_TOKENIZER)
