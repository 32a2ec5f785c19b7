"""Helpers for building test DataFrames, collecting Spark metrics and comparing results."""

import uuid
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from actigrid.queries.definitions import sql_definition
from actigrid.sources import schemas
from actigrid.sources.readers import create_literal_table
from actigrid.study import TABLE_SCHEMAS

NOON = datetime(2023, 8, 14, 12)


def format_timestamp(step, start=NOON, step_seconds=5, offset="-0400"):
    if step is None:
        return None
    return (start + timedelta(seconds=step * step_seconds)).isoformat() + offset


def make_sample_rows(steps, angles=None, series_id="a", enmo=0.5, **timestamp_kwargs):
    """Build one sample row per step. Angles default to a distinct value for each step."""
    angles = [step / 1e6 for step in steps] if angles is None else angles
    return [
        (series_id, step, format_timestamp(step, **timestamp_kwargs), angle, enmo)
        for step, angle in zip(steps, angles, strict=True)
    ]


def make_annotation_rows(*nights, series_id="a", **timestamp_kwargs):
    """Build annotation rows from each night's (onset, wakeup) steps. None means unscored."""
    return [
        (series_id, night, event, step, format_timestamp(step, **timestamp_kwargs))
        for night, steps in enumerate(nights, 1)
        for event, step in zip(schemas.EVENTS, steps)
    ]


def create_samples_df(spark, rows):
    return create_literal_table(spark, rows, schemas.SAMPLES_SCHEMA)


def create_annotations_df(spark, rows):
    return create_literal_table(spark, rows, schemas.ANNOTATIONS_SCHEMA)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def collect_plan_metrics(df, node_name, metric):
    """Execute a DataFrame and return a metric for each matching node in its executed plan."""

    def walk_plan(plan):
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk_plan(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
            return
        yield plan
        for i in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(i))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().startswith(node_name)
    ]


def count_rows_read(spark, action):
    """Run a Spark action and return the number of rows read from files across all stages."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action):
    """Run a Spark action and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_reference_sql(name, study_dir):
    """Run the named reference SQL query in DuckDB against a study's Parquet tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{study_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_definition(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert two DataFrames or Arrow tables match in columns, types and rows, in any row order."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=0, atol=tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
