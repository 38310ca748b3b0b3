import os
import tempfile

import pytest

from shop_days import write_feeds

from stratum.session import build_session
from stratum.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.ansi.enabled": "true"}
    session = build_session("local[4]", app_name="stratum-tests", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stratum-test-")


@pytest.fixture(scope="session")
def shop_feeds(spark, tmp_path_factory):
    return Tables(spark, write_feeds(spark, str(tmp_path_factory.mktemp("shop-feeds"))))
