"""Sample data and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from jobmart.llm.piece_models import read_piece_model, get_tokenizer_path
from jobmart.llm.queries import PIECE_FILE


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[str]:
    return pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()


@pytest.fixture(scope="session")
def piece_model():
    return read_piece_model(get_tokenizer_path(PIECE_FILE))
