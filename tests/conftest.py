import os
import tempfile

import pytest

from nimbuspark.session import build_session


def data_dir(name: str) -> str:
    """A folder of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="nimbus-test-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": warehouse,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture()
def target(tmp_path):
    return str(tmp_path / "warehouse")
