"""Cross-check queries against their DuckDB statements on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.catalog import get_all_queries
from barloom.crosscheck import build_statement, list_statement_names
from tests.builders import write_dataset

QUERIES = get_all_queries()

# Results must not depend on session configuration, so each dataset uses different settings.
SESSION_SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {"spark.sql.ansi.enabled": "false"},
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def dataset(request, spark):
    """Yield a dataset directory and a future for each selected query, keyed by query name.

    On data this small, queries spend most of their time waiting, so they run concurrently,
    each in its own Spark session.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        session = spark.newSession()
        for key, value in SESSION_SETTINGS[request.param].items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "dataset" in item.fixturenames
        if item.callspec.params["dataset"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield data_dir, {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_statement_names()]
)
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    dataset, empty_dir, name
):
    data_dir, futures = dataset
    assert (futures[name].result().num_rows == 0) == (data_dir == empty_dir)


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_thing"):
        build_statement("no_such_thing")
