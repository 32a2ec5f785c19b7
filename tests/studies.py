"""Generate a small edge-case study for tests. All data, including corrupt rows, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from actigrid.cadence import STEPS_PER_DAY
from actigrid.operators.blocks import BLOCK_STEPS
from actigrid.operators.nights import NIGHTS_PER_BLOCK
from actigrid.sources.schemas import EVENTS
from actigrid.study import TABLE_SCHEMAS
from tests.helpers import format_timestamp

# Covers midnight, just before midnight, the start of DST, a year boundary, a leap day and mid-month.
START_TIMES = (
    datetime(2023, 1, 10),
    datetime(2023, 10, 13, 23, 59, 58),
    datetime(2023, 3, 12, 1, 50),
    datetime(2023, 12, 30, 12, 0, 2),
    datetime(2024, 2, 27, 16),
    datetime(2023, 11, 14, 9, 41, 13),
)
# Synthetic malformed timestamps and edge-case CSV lines.
INVALID_TIMESTAMPS = (
    None,
    "",
    "2023-02-30T00:00:00+0100",
    "2023-05-01T24:00:00+0100",
    "2023-05-01 10:00",
)
ANNOTATION_CSV_LINES = (
    "series_id,night,event,step,timestamp\r",
    "00000000000a,1,onset,4992.0,2023-03-12T02:30:00-0500\r",
    '"00000000000a","000000002","wakeup","",""',
    "00000000000a,2,onset,999999999999999,",
    "00000000000a,2,onset,1,\r\r",
    "00000000000a,2,onset ,1,",
    "00000000000a, 2,onset,1,",
    "00000000000a,2,onset,1.5,",
    "00000000000a,2,onset,-1,",
    "00000000000a,٢,onset,1,",
    "00000000000a,2,onset,1,2023-02-29T00:00:00+0100",
    "00000000000a,2,onset,1,2023-02-28T00:00:60+0100",
    "00000000000a,2,onset,1,2023-02-28T00:00:00",
    "00000000000A,2,onset,1,",
    '"00000000000a,2",onset,1,',
    "00000000000a,2,onset,1,,",
    "00000000000a,2,onset",
    "00000000000a;2;onset;1;",
    ",,,,",
    "junk " * 5_000,
    "\r",
    "",
    None,
)


def write_study(folder, **tables):
    """Write each study table to Parquet from the given rows. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def write_edge_case_study(folder, seed):
    rng = random.Random(seed)
    steps = [_generate_steps(rng) for _ in START_TIMES]
    steps[0] = sorted({0, *steps[0], 11 * STEPS_PER_DAY - 1})
    steps[-1] = [0]
    scored = [
        _generate_samples(rng, f"{n:012x}", *series_spec)
        for n, series_spec in enumerate(zip(START_TIMES, steps))
    ]
    unscored = [
        _generate_samples(rng, "b" * 12, START_TIMES[2], _generate_steps(rng)),
        _generate_samples(
            rng, "c" * 12, START_TIMES[0], range(7, STEPS_PER_DAY + 2_000)
        ),
    ]
    # Cover both recordings without annotations and annotations without a recording.
    series_annotations = [
        _generate_annotations(rng, f"{n:012x}", START_TIMES[n % 6], steps[n % 6])
        for n in (0, 1, 2, 3, 7)
    ]
    samples = sum(scored, [])
    annotations = sum(series_annotations, [])
    return write_study(
        folder,
        wrist_samples=_duplicate_and_shuffle(rng, samples),
        unscored_samples=_duplicate_and_shuffle(rng, sum(unscored, [])),
        sleep_annotations=_duplicate_and_shuffle(rng, annotations),
        late_samples=_duplicate_and_shuffle(
            rng, _generate_uploads(rng, scored[1] + unscored[0])
        ),
        annotation_edits=_duplicate_and_shuffle(
            rng, _generate_edits(rng, series_annotations[2] + series_annotations[4])
        ),
        annotation_lines=[
            (n, "a.csv", n + 1, line)
            for n, line in enumerate(ANNOTATION_CSV_LINES + ANNOTATION_CSV_LINES[:3])
        ],
        event_candidates=_generate_candidates(rng, annotations),
    )


def _duplicate_and_shuffle(rng, rows):
    """Return the rows in random order with 10% of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_steps(rng):
    """Generate runs of steps, many crossing block boundaries, with isolated samples and full-day gaps."""
    steps = set()
    for block in rng.sample(range(1, 20), 11):
        boundary = block * BLOCK_STEPS
        before = rng.choice([0, 1, 70, 300])
        after = rng.choice([0, 1, 260])
        steps.update(range(boundary - before, boundary + after))
        start = boundary + rng.choice([500, 979, 980, 3_000])
        steps.update(range(start, start + rng.choice([1, 59, 60, 130])))
    sparse_start = rng.randrange(1, 3 * STEPS_PER_DAY)
    steps.update(
        range(
            sparse_start, sparse_start + 4 * STEPS_PER_DAY, rng.randrange(601, 1_100, 2)
        )
    )
    return sorted(steps)


def _generate_samples(rng, series_id, start, steps):
    state_by_segment = {}
    rows = []
    for step in steps:
        activity_state = state_by_segment.setdefault(
            (step + 400) // 1_600, rng.choice("still filler busy".split())
        )
        if activity_state == "filler":
            angle = float(step % STEPS_PER_DAY % 41)
        elif activity_state == "still":
            angle = round(step // STEPS_PER_DAY + rng.uniform(0, 2.3), 4)
        else:
            angle = rng.choice(
                [0.0, -0.0, 90.0, -90.0, None, round(rng.uniform(-90, 90), 4)]
            )
        enmo = rng.choice([None, 0.0, 0.005, 0.02, 0.05] * 4 + [0.1, 200.0])
        # The UTC offset changes, and later the clock resets to the start time while steps keep increasing.
        offset = "-0330" if step < 3 * BLOCK_STEPS else "+0100"
        timestamp = format_timestamp(step % (16 * BLOCK_STEPS), start, offset=offset)
        rows.append(
            (series_id, step, timestamp, None if rng.random() < 0.002 else angle, enmo)
        )
    return rows


def _generate_annotations(rng, series_id, start, steps):
    rows = []
    step = steps[0]
    nights = [block * NIGHTS_PER_BLOCK + n for block in (1, 2, 5) for n in range(-3, 4)]
    for night in sorted(rng.sample(nights, 18)):
        is_scored = rng.random() < 0.7
        for event in [*EVENTS, "Onset", "wakeup "]:
            if rng.random() > (0.93 if event in EVENTS else 0.07):
                continue
            recorded_steps = rng.choices(steps, k=4)
            step = rng.choice([step, step + 5, rng.randrange(200_000), *recorded_steps])
            timestamp = format_timestamp(step + rng.choice([0, 0, 0, 12]), start)
            values = (
                x if is_scored and rng.random() < 0.92 else None
                for x in (step, timestamp)
            )
            rows.append((series_id, night, event, *values))
    return rows


def _generate_uploads(rng, samples):
    rows = []
    samples_to_correct = [samples[0], *rng.sample(samples, 40)]
    for arrival_id in range(150):
        series_id, step, timestamp, _, _ = rng.choice(samples_to_correct)
        step += rng.choice([0, 0, -1, 40_000])
        valid_values = (series_id, step, timestamp, rng.choice([1.5, None]), 0.0)
        invalid_values = (
            [None, "", series_id[1:], series_id + "\n"],
            [None, -1],
            INVALID_TIMESTAMPS,
            [float("nan"), float("-inf"), 90.01],
            [float("nan"), float("inf"), -0.01],
        )
        fields = [
            rng.choice(invalid) if rng.random() < 0.08 else valid
            for valid, invalid in zip(valid_values, invalid_values)
        ]
        received_at = datetime(2023, 10, 15) + timedelta(seconds=rng.randrange(3) * 0.7)
        rows.append((arrival_id, received_at, *fields))
    return rows


def _generate_edits(rng, annotations):
    rows = []
    for edit_id in range(50):
        series_id, night, event, _, _ = rng.choice(annotations)
        edited_at = datetime(2024, 6, 1 + rng.randrange(3))
        key = (series_id, night + rng.choice([0, 0, 1]), event)
        values = rng.choice(annotations)[3:]
        rows.append((edit_id, edited_at, rng.random() < 0.3, *key, *values, None))
    return rows


def _generate_candidates(rng, annotations):
    rows = []
    for row_id in range(600):
        series_id, _, _, step, _ = rng.choice(annotations)
        step_error = rng.choice([0, 1, 12, 13, 120, 121, 360, 361, rng.randrange(900)])
        step = abs((step or 0) + rng.choice([-1, 1]) * step_error)
        score = rng.choice([None, *(n / 20 for n in range(21))])
        series_id = series_id if row_id % 50 else "f" * 12
        rows.append((row_id, series_id, step, rng.choice(EVENTS), score))
    return rows
