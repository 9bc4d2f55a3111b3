"""Fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollbook.llm.bpe import load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def library_tokenizer(tokenizer_dir):
    """Load a reference tokenizer with the same vocabulary using the `tokenizers` library."""
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture
def small_batches(configure):
    """Reduce the Arrow batch size so that each Python task processes multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
