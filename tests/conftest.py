import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["city_file", "stored_cities", "landing_writes", "run_manifest", "topic_messages", "weather_readings"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("nimbus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .config("spark.driver.memory", "4g")
    )
    running = SparkSession.getActiveSession()
    if running is None or not running.conf.get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="nimbus-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the shared folder for one test."""
    from nimbus.session import fresh_dir

    return fresh_dir(spark, "tests")


def duck(root: str):
    """A DuckDB connection with the stored tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
