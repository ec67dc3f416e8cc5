import os
import tempfile

import pytest

from fleetpulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetpulse-tests-")
    session = build_session(
        master="local[*]",
        app_name="fleetpulse-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "fleetpulse.output.dir": os.path.join(scratch, "output"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetpulse-run-")
