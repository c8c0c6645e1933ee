import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _session():
    from ledgerline.session import build_session

    return build_session("local[*]", 8)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = _session()
    if not s.conf.get("spark.checkpoint.dir", None):
        import tempfile

        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"
