"""Fixtures for the sample corpus and the public tokenizer files."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session", autouse=True)
def loaded_arrow():
    """Trigger Arrow's lazy pandas import early so it does not count against a test's deadline."""
    pa.array([""])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
