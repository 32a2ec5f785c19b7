"""Schemas, keys and value constants for a study's input tables and feature table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ONSET = "onset"
WAKEUP = "wakeup"
EVENTS = (ONSET, WAKEUP)

# Values of the ``target`` column.
ASLEEP = 0
AWAKE = 1
UNKNOWN = -1

SERIES_ID_PATTERN = "[0-9a-f]{12}"

SAMPLE_KEY = ["series_id", "step"]
ANNOTATION_KEY = ["series_id", "night", "event"]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_SAMPLE_TYPES = {
    "series_id": StringType(),
    "step": LongType(),
    "timestamp": StringType(),
    "anglez": DoubleType(),
    "enmo": DoubleType(),
}
# Annotation exports format steps as ``4992.0``, which only parses as a floating-point type.
_ANNOTATION_TYPES = {
    "series_id": StringType(),
    "night": LongType(),
    "event": StringType(),
    "step": DoubleType(),
    "timestamp": StringType(),
}

SAMPLES_SCHEMA = _build_schema(**_SAMPLE_TYPES)
ANNOTATIONS_SCHEMA = _build_schema(**_ANNOTATION_TYPES)
UPLOADS_SCHEMA = _build_schema(
    arrival_id=LongType(), received_at=TimestampNTZType(), **_SAMPLE_TYPES
)
EDITS_SCHEMA = _build_schema(
    edit_id=LongType(),
    edited_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    **_ANNOTATION_TYPES,
    note=StringType(),
)
LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_no=LongType(), line=StringType()
)
CANDIDATES_SCHEMA = _build_schema(
    row_id=LongType(),
    series_id=StringType(),
    step=LongType(),
    event=StringType(),
    score=DoubleType(),
)

_SCALED_TYPES = {
    "daily_step": DoubleType(),
    "anglez": DoubleType(),
    "enmo": DoubleType(),
    "dayofweek": DoubleType(),
    "anglez_nanexist": FloatType(),
    "anglez_nancounter": FloatType(),
    "anglez_daycounter": DoubleType(),
    "anglez_daymean": DoubleType(),
    "anglez_daystd": DoubleType(),
    "step_count": DoubleType(),
    "target": FloatType(),
    "target_sw": FloatType(),
}
SCALED_COLUMNS = list(_SCALED_TYPES)
FEATURES_SCHEMA = _build_schema(
    series_id=StringType(),
    day_index=LongType(),
    slot=LongType(),
    index=LongType(),
    is_pad=BooleanType(),
    step=LongType(),
    event_start=TimestampNTZType(),
    event_end=TimestampNTZType(),
    mask=IntegerType(),
    diff_anglez=DoubleType(),
    anglez_counter=LongType(),
    day=IntegerType(),
    month=IntegerType(),
    year=IntegerType(),
    time_label=StringType(),
    mask_label=StringType(),
    delta_label=StringType(),
    anglez_numrepeat=LongType(),
    maybe_not_nan=BooleanType(),
    valid=IntegerType(),
    anglez_valid=DoubleType(),
    anglez_sum=DoubleType(),
    valid_sum=LongType(),
    anglez_dev=DoubleType(),
    anglez_dev_sqr=DoubleType(),
    axay=DoubleType(),
    az=DoubleType(),
    **_SCALED_TYPES,
)
