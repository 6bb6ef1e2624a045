"""Fixtures shared by all tests."""

import os
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from forecourt.frames import from_records
from forecourt.session import build_session
from tests.comparison import explain_plan
from tests.samples import write_dirty_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose local timestamps that are misread as instants.
        "spark.sql.session.timeZone": "America/Santiago",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def create_df(schema, *rows):
        schema = StructType.fromDDL(schema)
        return from_records(
            spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return the path to a copy of the smallest extract with nulls, ties, hot keys and overlapping bands added."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_extract(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark, monkeypatch, configure):
    """Capture the physical plan of every DataFrame written or collected during one test."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def record_plan(df):
        plans.append(explain_plan(df))
        return df

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(df_class, "collect", lambda df: collect(record_plan(df)))
    return plans


@pytest.fixture
def shuffled(spark):
    """Return a function that runs an action and reports its shuffle write metrics, ``rows`` and ``bytes``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def measure_shuffle(action):
        group_id = uuid4().hex
        context.setJobGroup(group_id, "measured", False)
        try:
            action()
        finally:
            context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        stages = [
            context.statusStore().lastStageAttempt(stage)
            for stage in stage_ids
            if tracker.getStageInfo(stage)
        ]
        return SimpleNamespace(
            rows=sum(stage.shuffleWriteRecords() for stage in stages),
            bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        )

    return measure_shuffle
