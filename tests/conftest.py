import pytest

from tests import examples
from tests.support import LARGE_INPUT_CONF, settings, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(params=["small", "as if huge"])
def either_size(request, spark):
    """Run a test twice: with the default config, and with the large-input code paths forced."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "as if huge" else {}):
        yield


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    """Return a directory containing the hand-written example tables for both studies."""
    return examples.write_tables(
        tmp_path_factory.mktemp("example"), **examples.ALL_EXAMPLE_TABLES
    )


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes rows as Parquet to a new directory; omitted tables are empty."""
    return lambda **tables: examples.write_tables(
        tmp_path_factory.mktemp("tables"), **tables
    )
