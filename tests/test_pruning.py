"""Test that filtering to a sparse subset of recordings prunes the scan."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from actigrid.operators.samples import filter_series
from actigrid.sources import buckets, schemas
from actigrid.sources.readers import create_literal_table
from tests.helpers import (
    make_annotation_rows,
    collect_plan_metrics,
    make_sample_rows,
    format_timestamp,
)

N_STEPS = 50
SERIES_IDS = [f"{random.Random(n).getrandbits(48):012x}" for n in range(10_000)]
SPARSE_SERIES_IDS = sorted(SERIES_IDS)[::500]


def create_ids_df(spark, ids):
    return create_literal_table(spark, zip(ids), "series_id string")


def create_samples_for_ids(spark, ids):
    steps = create_ids_df(spark, ids).withColumn(
        "step", explode(lit(list(range(N_STEPS))))
    )
    readings = {
        "timestamp": lit(format_timestamp(0)),
        "anglez": col("step") / 2,
        "enmo": lit(0.5),
    }
    return steps.withColumns(readings).to(schemas.SAMPLES_SCHEMA)


def create_uploads_for_ids(spark, ids):
    rows = [
        (n, datetime(2023, 9, 1), *make_sample_rows([3], [9.0], series_id)[0])
        for n, series_id in enumerate(ids)
    ]
    return create_literal_table(spark, rows, schemas.UPLOADS_SCHEMA)


def test_sparse_ids_prune_row_groups_in_unbucketed_table(spark, tmp_path):
    writer = create_samples_for_ids(spark, SERIES_IDS).write.option(
        "parquet.block.row.count.limit", 20 * N_STEPS
    )
    writer.parquet(str(tmp_path / "samples"))
    filtered = filter_series(
        spark.read.parquet(str(tmp_path / "samples")),
        create_ids_df(spark, SPARSE_SERIES_IDS),
    )
    assert (
        max(collect_plan_metrics(filtered, "Scan parquet", "numOutputRows"))
        < 0.05 * len(SERIES_IDS) * N_STEPS
    )
    assert filtered.count() == len(SPARSE_SERIES_IDS) * N_STEPS
