import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martwright.llm.tokenizing import WORD_BPE_FILE
from martwright.session import overridden


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
