import tempfile

import pytest

from newslake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("newslake-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newslake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb
    con = duckdb.connect()
    return con
