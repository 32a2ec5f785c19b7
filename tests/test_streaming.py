"""Streaming results do not depend on micro-batch boundaries, arrival order or restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from actigrid.queries import streams
from actigrid.sources import files, schemas
from actigrid.sources.scratch import get_checkpoint_folder, stage
from actigrid.streaming import jobs
from actigrid.streaming.runner import (
    process_available_batches,
    replay_table,
    stream_folder,
)
from actigrid.study import TABLE_SCHEMAS, Study
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    make_sample_rows,
    collect_sorted_rows,
    create_samples_df,
)

SOURCE_TABLES = {
    "upsert_samples": "late_samples",
    "window_activity": "wrist_samples",
    "repeated_readings": "wrist_samples",
    "movement_sessions": "wrist_samples",
    "interval_activity": "wrist_samples",
    "night_pairs": "sleep_annotations",
    "daily_movement": "wrist_samples",
}


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_matches_reference_after_out_of_order_batches_and_crash(
    spark, awkward_study, tmp_path, monkeypatch, name
):
    study = Study(spark, awkward_study)
    table = pq.read_table(study.path(SOURCE_TABLES[name]))
    row_batch_ids = random.Random(0).choices(range(3), k=table.num_rows)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch(batch_id):
        pq.write_table(
            table.filter([n == batch_id for n in row_batch_ids]),
            input_dir / f"{batch_id}.parquet",
        )

    def run_job():
        stream = stream_folder(
            spark, str(input_dir), TABLE_SCHEMAS[SOURCE_TABLES[name]], files_per_batch=1
        )
        static_dfs = [study.intervals()] if name == "interval_activity" else []
        return getattr(jobs, name)(stream, *static_dfs, str(tmp_path / "job"))

    def commit_then_fail(*args, commit=files.create_marker):
        commit(*args)
        raise RuntimeError("stopped before the stream noted the batch")

    write_batch(0)
    run_job()
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_marker", commit_then_fail)
        run_job()
    write_batch(2)
    assert_same_rows(run_job(), run_reference_sql(f"stream_{name}", awkward_study))


@pytest.mark.parametrize("n_files", [1, 2, 6])
def test_replay_batches_table_and_processes_new_files_once(spark, tmp_path, n_files):
    table_dir = tmp_path / "a table"
    job_dir = str(tmp_path / "job")
    table_dir.mkdir()

    def write_file(ids):
        pq.write_table(
            pa.table({"id": ids}), path := table_dir / f"from {ids[0]}.parquet"
        )
        return path

    def resume_replay():
        batches = []
        stream = replay_table(
            spark, str(table_dir), spark.range(0).schema, job_dir, batches=3
        )
        process_available_batches(
            stream,
            job_dir,
            lambda batch_df, _: batches.append([row.id for row in batch_df.collect()]),
        )
        return batches

    for start in range(0, 600, 600 // n_files):
        write_file(range(start, start + 600 // n_files))
    initial_batches = resume_replay()
    assert sorted(map(len, initial_batches)) == (
        [100, 100, 200, 200] if n_files == 2 else [200, 200, 200]
    )
    assert sorted(sum(initial_batches, [])) == list(range(600))
    n_copied_rows = spark.read.parquet(f"{job_dir}/inbox/*/pieces").count()
    assert n_copied_rows == (600 if n_files < 3 else 0)
    assert resume_replay() == []
    for new_ids in (range(600, 610), range(610, 5_000)):
        # Simulate a late-arriving file with an old modification time.
        os.utime(write_file(new_ids), (1e9, 1e9))
        assert sorted(sum(resume_replay(), [])) == list(new_ids)


@pytest.mark.parametrize("n_files", [1, 2, 6])
def test_casts_mismatched_column_types_regardless_of_file_count(
    spark, sample_study, tmp_path, n_files
):
    source_df = (
        Study(spark, sample_study)
        .annotations()
        .withColumn("step", col("step").cast("long"))
    )
    source_df.repartition(n_files).write.parquet(
        str(tmp_path / "sleep_annotations.parquet")
    )
    pairs = streams.stream_night_pairs(spark, str(tmp_path))
    assert_same_rows(pairs, run_reference_sql("stream_night_pairs", sample_study))


def test_batches_clean_up_scratch_and_use_configured_state_partitions(spark, tmp_path):
    source_df = spark.range(0, 60, numPartitions=6)
    table_dir = tmp_path / "table"
    job_dir = tmp_path / "job"
    source_df.write.parquet(str(table_dir))
    scratch_counts = []

    def stage_batch(batch_df, _):
        stage(batch_df, "batch")
        scratch_counts.append(
            len(files.list_names(spark, get_checkpoint_folder(spark)))
        )

    stream = replay_table(
        spark, str(table_dir), source_df.schema, str(job_dir), batches=6
    )
    process_available_batches(
        stream.groupBy("id").count(), str(job_dir), stage_batch, state_partitions=3
    )
    assert scratch_counts == scratch_counts[:1] * 6
    assert len(list(job_dir.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_reads_history_only_for_its_own_recordings(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"

    def ingest_sample(series_id, step):
        create_samples_df(spark, make_sample_rows([step], [1.5], series_id)).write.mode(
            "append"
        ).parquet(input_dir)
        return jobs.repeated_readings(
            stream_folder(spark, input_dir, schemas.SAMPLES_SCHEMA, 9), str(job_dir)
        )

    ingest_sample("b", 0)
    other_series_files = list(job_dir.glob("readings/batch=*/*/*.parquet"))
    # Corrupt these files so the stream fails if it reads them.
    assert [path.write_bytes(b"corrupt" * 99) for path in other_series_files]
    ingest_sample("a", 0)
    assert collect_sorted_rows(ingest_sample("a", 17_280), "series_id", "step") == [
        ("a", 0),
        ("a", 17_280),
    ]
