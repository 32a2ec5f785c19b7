"""Read input files and enforce their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from actigrid.sources import schemas
from actigrid.sources.buckets import find_bucket_columns


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns, raising on missing columns that Spark would fill with nulls.

    Columns stored as a different type, such as 32-bit readings, are cast. Bucketed tables keep
    their bucket column so that downstream filters can prune partitions.
    """
    raw_df = spark.read.parquet(path)
    bucket_fields = (raw_df.schema[name] for name in find_bucket_columns(raw_df))
    conformed_df = conform_to_schema(
        raw_df, StructType([*schema, *bucket_fields]), path
    )
    if all(raw_df.schema[field.name].dataType == field.dataType for field in schema):
        return spark.read.schema(schema).parquet(path)
    return conformed_df


def conform_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Select and cast the declared columns of a batch or streaming DataFrame read from ``path``."""
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing}; it has {df.columns}")
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV whose header matches ``schema``. Empty fields are null; malformed rows fail."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def scan_samples(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.SAMPLES_SCHEMA)


def scan_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Read an annotation log: Parquet if the path ends in ``.parquet``, otherwise CSV."""
    reader = read_parquet if _is_parquet(path) else read_csv
    return reader(spark, path, schemas.ANNOTATIONS_SCHEMA)


def scan_series_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read any table's ``series_id`` column, detecting the format as in ``scan_annotations``."""
    df = (
        spark.read.parquet(path)
        if _is_parquet(path)
        else spark.read.csv(path, header=True)
    )
    return conform_to_schema(
        df, StructType([schemas.SAMPLES_SCHEMA["series_id"]]), path
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark reads without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
