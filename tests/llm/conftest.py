import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tiny_texts(tiny_data):
    documents = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
