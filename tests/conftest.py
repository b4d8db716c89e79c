from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from staylens.schemas import RAW_TABLE_SCHEMAS
from staylens.session import build_session
from staylens.sources.raw import RawTables
from tests.messy_tables import generate_messy_tables
from tests.support import data_dir, append_raw_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark) -> RawTables:
    return RawTables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> RawTables:
    return RawTables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> RawTables:
    tables = RawTables(spark, str(tmp_path_factory.mktemp("messy")))
    for name, rows in generate_messy_tables().items():
        append_raw_rows(tables, name, rows[::2])
        append_raw_rows(tables, name, rows[1::2])
    return tables


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> RawTables:
    tables = RawTables(spark, str(tmp_path_factory.mktemp("empty")))
    for name in RAW_TABLE_SCHEMAS:
        append_raw_rows(tables, name, [])
    return tables


@pytest.fixture(params=["sample", "messy", "empty"])
def tables(request) -> RawTables:
    """Parametrise a test over the realistic, dirty and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side():
    """Run the cases of a test parametrised by ``name`` concurrently.

    On small tables, single-threaded query planning dominates Spark's run time. The first case
    therefore runs all selected cases that differ only in ``name``, and each case then retrieves its
    own cached result.
    """
    futures = {}

    def params_except_name(item) -> dict:
        return {
            key: value for key, value in item.callspec.params.items() if key != "name"
        }

    def get_result(request, run_case):
        test = request.node
        if test.nodeid not in futures:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for item in request.session.items:
                    if item.function is test.function and params_except_name(
                        item
                    ) == params_except_name(test):
                        futures[item.nodeid] = pool.submit(
                            run_case, item.callspec.params["name"]
                        )
        return futures[test.nodeid].result()

    return get_result


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins to simulate tables above the broadcast threshold."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
