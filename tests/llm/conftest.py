"""The session and folders of the library's other tests serve here too."""

import pytest


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"
