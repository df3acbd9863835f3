import os
import tempfile

import pytest

from carelake.session import build_session

KEY = b"fixture-key"


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", shuffle_partitions=8,
                      extra={"spark.carelake.lake.root": tempfile.mkdtemp(prefix="carelake-test-lake-")})
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("spark.carelake.masking.key", KEY.decode())
    s.conf.set("spark.carelake.masking.newKey", "fixture-key-new")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
