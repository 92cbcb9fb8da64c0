import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
