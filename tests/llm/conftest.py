import pytest

from tests.conftest import scale_dir as folder_of


@pytest.fixture()
def scale_dir():
    """Function from a scale's name to the folder with its tables."""
    return folder_of
