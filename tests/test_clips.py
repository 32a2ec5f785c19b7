"""Test that clip extraction returns exactly the samples in each span and prunes the scan."""

import random

import pytest
from pyspark.sql.functions import col, lit

from actigrid.operators.blocks import BLOCK_STEPS
from actigrid.operators.clips import MAX_SCAN_RANGES, extract_clips, merge_spans
from actigrid.sources.readers import create_literal_table
from tests.helpers import (
    make_sample_rows,
    collect_sorted_rows,
    count_rows_read,
    create_samples_df,
)


def create_spans_df(spark, rows):
    return create_literal_table(spark, rows, "series_id string, start long, end long")


def clip_start(spans, series_id, step):
    """Return the start of the merged span containing the step, or None if no span contains it."""
    series_spans = [
        (start, end)
        for span_series_id, start, end in spans
        if span_series_id == series_id
    ]
    if not any(start <= step < end for start, end in series_spans):
        return None
    while earlier_starts := [
        start for start, end in series_spans if start < step <= end
    ]:
        step = min(earlier_starts)
    return step


def test_merges_overlapping_or_adjacent_spans_and_drops_invalid_spans(spark):
    spans = [
        ("a", 0, 9),
        ("a", 0, 9),
        ("a", 2, 3),
        ("a", 9, 12),
        ("a", 13, 14),
        ("b", 5, 20),
    ]
    invalid_spans = [
        ("a", 12, 12),
        ("a", 30, 20),
        ("a", None, 50),
        ("a", 1, None),
        (None, 0, 5),
    ]
    merged = merge_spans(create_spans_df(spark, spans + invalid_spans))
    assert collect_sorted_rows(merged) == [("a", 0, 12), ("a", 13, 14), ("b", 5, 20)]


@pytest.mark.parametrize("n_spans", [0, 10, 10 * MAX_SCAN_RANGES])
def test_clips_match_brute_force_range_join(spark, n_spans):
    rng = random.Random(n_spans)
    stride = BLOCK_STEPS // 40
    ids = [f"{n:02d}" for n in range(20)]
    steps = [stride * n + offset for n in range(1, 120) for offset in (-1, 0)]
    rows = [
        row
        for series_id in [*ids, ids[0]]
        for row in make_sample_rows(steps, series_id=series_id)
    ]
    starts = [stride * rng.randrange(-5, 125) for _ in range(n_spans)]
    spans = [
        (rng.choice(ids), start, start + stride * rng.randint(1, 4)) for start in starts
    ]
    spans += [(ids[0], 100 * stride, 2**62), ("no samples", 0, 99)][:n_spans]
    assignments = [(*row[:2], clip_start(spans, *row[:2])) for row in rows]
    clips = extract_clips(create_samples_df(spark, rows), create_spans_df(spark, spans))
    expected = sorted(row for row in assignments if row[2] is not None)
    assert collect_sorted_rows(clips, "series_id", "step", "clip_start") == expected


def test_sparse_spans_scan_small_fraction_of_recording(spark, tmp_path):
    n_steps = 4_000_000
    path = str(tmp_path / "samples")
    samples = spark.range(n_steps).select(
        lit("a").alias("series_id"), col("id").alias("step")
    )
    samples.write.option("parquet.page.row.count.limit", 2_000).parquet(path)
    spans = create_spans_df(
        spark,
        [("a", start, start + 720) for start in range(500, n_steps, n_steps // 20)],
    )

    def run_extraction():
        assert extract_clips(spark.read.parquet(path), spans).count() == 20 * 720

    assert 0 < count_rows_read(spark, run_extraction) < 0.05 * n_steps
