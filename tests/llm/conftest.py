import pytest
from tokenizers import Tokenizer

from coverbook.llm import jobs
from coverbook.llm.tables import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_docs_df
from tests.support import read_records


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")}


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(jobs.BYTE_PAIR_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that calls the ``tokenizers`` library directly on a full text."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
