import os

import pytest
from pyspark.sql import SparkSession

from marketlens.dataflow import components, skew
from marketlens.search import directory, ranking, tiles
from marketlens.session import SETTINGS
from marketlens.sources import keyed_table, price_files
from tests.small_market import odd_tables, write_tables

# Test jobs are too short to benefit from the optimising JIT compiler or a large young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn512m"
)

TIGHT_LIMITS = {
    skew: {"HEAVY_GROUP_ROWS": 200, "BROADCAST_BYTES": -1},
    directory: {"SHELF_TARGETS": 8, "CELLS_PER_ROOT": 1.5},
    tiles: {"SHARD_TARGETS": 4, "MAX_LANE_VECTORS": 40},
    ranking: {"MAX_PACKED_MEMBERS": 5, "PENDING_CANDIDATES": 3},
    components: {"MAX_TASK_EDGES": 6},
    keyed_table: {"MAX_CHANGE_FOLDERS": 2},
    price_files: {"MAX_WHOLE_FILE_BYTES": 50},
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd-tables"), odd_tables())


@pytest.fixture(scope="class")
def tight_limits():
    """Lower all size thresholds so that small inputs exercise the code paths for very large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        for module, overrides in TIGHT_LIMITS.items():
            for name, value in overrides.items():
                patch.setattr(module, name, value)
        yield
