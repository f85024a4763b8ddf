import pytest

from chartlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="chartlens-tests", shuffle_partitions=8, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    return session
