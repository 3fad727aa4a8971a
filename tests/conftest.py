"""Fixtures for the local Spark session, shared datasets and end-to-end query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ordermart import build_session
from ordermart.catalog import get_all_queries
from ordermart.operators.ordered import MIN_SLICE_ROWS_SETTING
from tests.marketplaces import messy_marketplace, worked_example
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    Shop,
    get_physical_plan,
    watching_writes,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn700m -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: samples at three scale factors, plus synthetic data."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    synthetic = {
        "messy": messy_marketplace(seed=7),
        "example": worked_example(),
        "single": Shop().order("o1", purchased="2024-08-01 00:00:00"),
        "empty": Shop(),
    }
    return {
        **{scale: str(samples_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        **{
            name: shop.write(tmp_path_factory.mktemp(name))
            for name, shop in synthetic.items()
        },
    }


class Result(NamedTuple):
    name: str
    data_dir: str
    table: pa.Table
    plan: str

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dirs):
    """Submit every query needed by the module's selected tests to a thread pool.

    On the messy dataset, a query fails if any step it materializes has an unscalable plan.
    """
    queries = get_all_queries()
    # The messy dataset is small, so lower the threshold to force its skewed groups to be split.
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_SLICE_ROWS_SETTING, "5")

    def run_query(name: str, dataset: str) -> Result:
        df = queries[name](
            skew_session if dataset == "messy" else spark, data_dirs[dataset]
        )
        return Result(name, data_dirs[dataset], df.toArrow(), get_physical_plan(df))

    def assert_scalable_plan(df: DataFrame) -> None:
        if df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, None):
            assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(df))

    cases = dict.fromkeys(
        test.callspec.params["result"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_writes(assert_scalable_plan):
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> Result:
    """Return the result of the query selected by :func:`tests.support.parametrize_queries`."""
    return running_queries[request.param].result()
