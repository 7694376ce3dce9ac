import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(sf: str) -> str:
    """Folder of one scale factor of the test tables (from TEST_DATA_DIR)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    from autolot.session import build_session, ensure_checkpoint_dir

    os.environ.setdefault("PYTHONPATH", ROOT)
    session = build_session("local[4]", 4, app_name="autolot-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="autolot-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="autolot-test-")
