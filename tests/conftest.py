import sys
from itertools import count

import pytest

from shelfline import build_session
from shelfline.sources.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, so JIT compilation and process startup cost more than the data processing.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux")
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=8, settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given rows to a new folder of source tables and returns its path."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"tables-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
