import pytest


@pytest.fixture(scope="session")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.01"
