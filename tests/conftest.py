import os
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.settings import LARGE_DATA_CONF, temporary_conf
from tillbook.session import get_session
from tillbook.sources.transactions import TransactionTable

# Every example is a Spark job, so shrinking a failure would take minutes.
hypothesis.settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[hypothesis.Phase.generate]
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(temporary_conf(spark, conf))


@pytest.fixture
def as_if_large(configure):
    """Force the code paths for data too large to broadcast or to fit in one partition."""
    configure(LARGE_DATA_CONF)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Create a data directory of edge cases: nulls, duplicates, ties and malformed files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark, tmp_path) -> TransactionTable:
    """Return a transaction table that doesn't exist on disk yet."""
    return TransactionTable(spark, tmp_path / "table")


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward", "empty"])
def any_data_dir(request) -> str:
    """Parametrize a test over sample data at two scale factors, edge cases and empty tables."""
    if request.param.startswith("sf"):
        return str(request.getfixturevalue("data_root") / request.param)
    return str(request.getfixturevalue(f"{request.param}_dir"))
