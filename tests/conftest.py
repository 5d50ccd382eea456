import os
import uuid
from functools import partialmethod
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from salescast.runtime import session_builder
from salescast.sources.store import TableStore, Transaction

# Tests are too short to amortize the cost of the JVM's optimizing JIT compiler.
SHORT_LIVED_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that whole jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_LIVED_JVM)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(shared_tables, pytestconfig) -> str:
    return str(shared_tables / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def small_data_dir(shared_tables) -> str:
    return str(shared_tables / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Run a job and inject a failure just before it commits a write to ``table_name``."""
    original_publish = Transaction.publish

    def run(job, table_name: str) -> None:
        def publish_or_fail(changes):
            if table_name in written_tables:
                raise RuntimeError("stopped for the test")
            original_publish(changes)

        def record_write(changes, table, rows, **kwargs):
            written_tables.add(table.name)
            return original_add(changes, table, rows, **kwargs)

        written_tables = set()
        original_add = Transaction._add
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Transaction, "_add", record_write)
            patch.setattr(Transaction, "publish", publish_or_fail)
            job()

    return run


@pytest.fixture
def cost_of(spark):
    """Run a job and return its task metrics: rows read from files and shuffle bytes written."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run(job) -> SimpleNamespace:
        tag = uuid.uuid4().hex
        spark.sparkContext.addJobTag(tag)
        try:
            job()
        finally:
            spark.sparkContext.removeJobTag(tag)
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in jvm_context.statusTracker().getJobIdsForTag(tag)
        ]
        # In a long session, Spark quickly evicts skipped stages from the status store.
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for info in jobs for stage_id in info.stageIds},
        )
        stages = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]
        return SimpleNamespace(
            rows_read=sum(stage.inputRecords() for stage in stages),
            bytes_shuffled=sum(stage.shuffleWriteBytes() for stage in stages),
        )

    return run


@pytest.fixture
def written_plans(monkeypatch, set_conf) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write."""
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plans = []

    def record_plan(writer, original_write, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            partialmethod(record_plan, getattr(DataFrameWriter, name)),
        )
    return plans
