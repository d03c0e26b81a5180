import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import QueryOutcome


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.unix.domain.socket.dir", "/tmp")
        .config("spark.executorEnv.TIERFOLD_FREEZE_IMPORTS", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    """Parametrize a test over the synthetic edge-case dataset and the standard dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def outcomes_by_folder():
    return {}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory, outcomes_by_folder):
    """Run a test directory's queries concurrently, since a single query leaves most cores idle.

    Limited to one directory because tests elsewhere may use data fixtures not visible here.
    """

    def run_query(query, data_dir, output_dir):
        writes_output = "output_dir" in inspect.signature(query).parameters
        result_df = (
            query(spark, data_dir, output_dir)
            if writes_output
            else query(spark, data_dir)
        )
        return QueryOutcome(result_df.toArrow(), output_dir)

    test_dir = request.path.parent
    if test_dir in outcomes_by_folder:
        return outcomes_by_folder[test_dir]
    with ThreadPoolExecutor(6) as pool:
        outcomes_by_folder[test_dir] = {
            item.nodeid: pool.submit(
                run_query,
                item.callspec.params["query"],
                request.getfixturevalue(item.callspec.params["data_dir"]),
                str(tmp_path_factory.mktemp("out")),
            )
            for item in request.session.items
            if "outcome" in item.fixturenames and item.path.parent == test_dir
        }
    return outcomes_by_folder[test_dir]


@pytest.fixture
def outcome(request, outcomes, query, data_dir):
    """Return the result and output directory of the test's ``query`` run on ``data_dir``."""
    return outcomes[request.node.nodeid].result()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that lowers all size limits so small inputs use large-input code paths."""
    limits = {
        "operators.joins.MAX_BROADCAST_VALUES": 40,
        "operators.joins.ROWS_PER_SLICE": 20,
        "operators.joins.ROWS_PER_TILE": 16,
        "operators.joins.ROWS_PER_CALL": 200,
        "operators.cells.CELL_VALUES": 400,
        "operators.cells.MAX_HALVINGS": 2,
        "operators.large_vote.STRIP_ROWS": 50,
        "operators.moments.MAX_HELD_BYTES": 500,
        "operators.tight_groups.MAX_MEETING": 20,
        "operators.components.MAX_TASK_EDGES": 60,
        "operators.grid.CROWDED": 12,
        "operators.grid.DELEGATES": 3,
        "operators.tally.MAX_UNSHUFFLED_VALUES": 0,
        "operators.merge.MAX_DIRECT_CLUSTERS": 1,
        "operators.chunks.MIN_SHELF_ROWS": 1,
    }

    def lower_limits():
        for name, value in limits.items():
            monkeypatch.setattr(f"tierfold.{name}", value)

    return lower_limits


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, as_if_large):
    if request.param == "as_if_large":
        as_if_large()
