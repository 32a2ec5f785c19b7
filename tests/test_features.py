"""Test the feature job's hand-computed values, invariants, options and output files."""

import csv
import json
import math
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from actigrid.__main__ import main
from actigrid.operators.clock import timeline
from actigrid.operators.grid import build_whole_day_grid
from actigrid.queries.features import preview_features
from tests.helpers import make_annotation_rows, make_sample_rows

# Four samples per day, starting at 06:00 on a Saturday.
SIX_HOURLY = {"start": datetime(2024, 1, 6, 6), "step_seconds": 21_600}
THREE_DAY_SAMPLES = make_sample_rows(
    range(10), [10, 20, 30, 40, 10, 50, None, 70, 10, 20], **SIX_HOURLY
)
ONE_NIGHT_ANNOTATIONS = make_annotation_rows((3, 4), **SIX_HOURLY)


def test_preview_returns_rows_in_recording_order(spark, sample_study):
    indexes = [
        row["index"]
        for row in preview_features(spark, sample_study, n_rows=50).collect()
    ]
    assert indexes == list(range(indexes[0], indexes[0] + 50))
