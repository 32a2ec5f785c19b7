"""Read a study's tables, which are stored as Parquet in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from actigrid.operators.annotations import clean_annotations
from actigrid.operators.samples import prepare_samples
from actigrid.sources import schemas
from actigrid.sources.readers import read_parquet

TABLE_SCHEMAS = {
    "wrist_samples": schemas.SAMPLES_SCHEMA,
    "unscored_samples": schemas.SAMPLES_SCHEMA,
    "sleep_annotations": schemas.ANNOTATIONS_SCHEMA,
    "late_samples": schemas.UPLOADS_SCHEMA,
    "annotation_edits": schemas.EDITS_SCHEMA,
    "annotation_lines": schemas.LINES_SCHEMA,
    "event_candidates": schemas.CANDIDATES_SCHEMA,
}


@dataclass(frozen=True)
class Study:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a raw table, including any duplicate rows."""
        return read_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def samples(self) -> DataFrame:
        """Return the scored recordings, prepared for the operators."""
        return prepare_samples(self.table("wrist_samples"))

    def unscored_samples(self) -> DataFrame:
        """Return the recordings that need predictions, prepared for the operators."""
        return prepare_samples(self.table("unscored_samples"))

    def annotations(self) -> DataFrame:
        return self.table("sleep_annotations")

    def intervals(self) -> DataFrame:
        """Return the cleaned annotations."""
        return clean_annotations(self.annotations())
