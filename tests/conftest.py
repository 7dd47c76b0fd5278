"""Shared pytest fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from demandloom.plans import get_entry_points
from demandloom.session import build_session
from tests.awkward_inputs import make_edge_case_tables
from tests.support import QueryResult, get_physical_plan, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


def _get_run_params(item) -> tuple[str, str] | None:
    """Return the entry point and input fixture set by ``parametrize_entry_points``, if any."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (
        (params["entry_point"], params["folder"]) if "entry_point" in params else None
    )


def pytest_collection_modifyitems(items):
    """Run tests that only check a background result last, giving those jobs time to finish."""
    items.sort(key=lambda item: _get_run_params(item) is not None)


@pytest.fixture(scope="session", autouse=True)
def background_runs(request):
    """Run the selected tests' entry points in the background, as small inputs leave cores idle."""

    def run_entry_point(spark, name: str, input_dir: str) -> QueryResult:
        result = get_entry_points()[name].run(spark, input_dir)
        return QueryResult(result.toArrow(), get_physical_plan(result))

    run_params = dict.fromkeys(
        filter(None, map(_get_run_params, request.session.items))
    )
    # Use a separate session to isolate these jobs from tests that change the Spark config.
    isolated_session = (
        request.getfixturevalue("spark").newSession() if run_params else None
    )
    pool = ThreadPoolExecutor(3)
    yield {
        (name, folder): pool.submit(
            run_entry_point, isolated_session, name, request.getfixturevalue(folder)
        )
        for name, folder in run_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def input_dir(request, folder) -> str:
    return request.getfixturevalue(folder)


@pytest.fixture
def result(background_runs, entry_point, folder) -> QueryResult:
    return background_runs[entry_point, folder].result()


@pytest.fixture
def found(result):
    return result.rows.to_pandas()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate a large input by disabling auto-broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
