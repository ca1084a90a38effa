"""Shared fixtures for the corpus tests."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from landledger.llm import corpus
from landledger.sources import storage


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture each intermediate DataFrame an operator materializes, for query plan inspection."""
    captured_dfs = []
    original_materialize = corpus.materialize

    def materialize_spy(df, purpose):
        captured_dfs.append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    return captured_dfs


@pytest.fixture
def scratch(spark, tmp_path, monkeypatch):
    """Redirect the operators' scratch output to an empty directory and return its path."""
    scratch_dir = tmp_path / "scratch"
    scratch_dir.mkdir()
    monkeypatch.setattr(
        storage,
        "scratch_folder",
        lambda _, purpose: f"{scratch_dir}/{purpose}-{uuid4().hex}",
    )
    return scratch_dir
