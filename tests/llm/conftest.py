import pytest

from renewlens.llm.piece_model import PieceModel
from renewlens.llm.queries import default_model_path


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(default_model_path())


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.001")
