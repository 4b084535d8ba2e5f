import os
import tempfile

import pytest

from edgestream.session import ensure_work_dir, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("edgestream-tests", cores="*", shuffle_partitions=8)
    ensure_work_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    """The small copy of the tables with nulls and repeats, when present."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
