import pytest


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return f"{data_root}/sf0.01"
