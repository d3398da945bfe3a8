import pytest
from tokenizers import Tokenizer

from keyfold.llm.jobs import TOKENIZER
from keyfold.llm.vocabulary import tokenizer_file
from tests.llm.corpus import make_documents_df, make_edge_case_documents
from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use fewer shuffle partitions, since the operators run many small stages with one task per partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def odd(spark):
    return make_documents_df(spark, make_edge_case_documents())


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
