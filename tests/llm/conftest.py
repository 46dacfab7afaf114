import pytest

from tests.llm.corpus import read_rows


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Extend the parent fixture so that small inputs are not coalesced into one partition."""
    monkeypatch.setattr("kerbsight.llm.groups.FEW_ROWS", 0)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
