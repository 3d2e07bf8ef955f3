import os

import pytest

from panelkit.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("panelkit")
    session = local_session(cores=8, shuffle_partitions=8, app="panelkit-tests", extra={
        "spark.sql.warehouse.dir": str(base / "warehouse"),
        "spark.panelkit.output.dir": str(base / "out"),
        "spark.checkpoint.dir": str(base / "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
