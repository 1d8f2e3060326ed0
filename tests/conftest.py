import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from chartframe.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session("*", 8, app="chartframe-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="chartframe-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(small_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_dir, f)}')")
    return con


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


EMPLOYEES = [
    (1, "Engineering", 4.5, 120, "Male"),
    (2, "Sales", 4.8, 80, "Female"),
    (3, "Engineering", 4.1, 150, "Female"),
    (4, "Marketing", 3.9, 60, "Male"),
    (5, "Sales", 4.9, 95, "Male"),
    (6, "Engineering", 4.6, 180, "Male"),
    (7, "Marketing", 4.2, 75, "Female"),
    (8, "Sales", 4.7, 110, "Female"),
]
EMPLOYEE_SCHEMA = "EmployeeID long, Department string, ContestRating double, TotalProblemsSolved long, Gender string"


@pytest.fixture(scope="session")
def employees(spark):
    return spark.createDataFrame(EMPLOYEES, EMPLOYEE_SCHEMA)
