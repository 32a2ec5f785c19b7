"""Write the feature table in batches (portions) so that an interrupted export can resume.

In the output folder, ``features/portion=N`` holds the rows for one batch of recordings and
``series/portion=N`` holds their ids. A batch is complete once the marker ``finished/N`` exists.
An incomplete batch always has the next available number, so a restart replaces its partial output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit
from pyspark.sql.types import StructType

from actigrid.operators.ranking import with_row_ids
from actigrid.plans.features import build_ordered_features
from actigrid.settings import DEFAULT_OPTIONS, FeatureOptions
from actigrid.sources import files
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import ASLEEP, FEATURES_SCHEMA
from actigrid.sources.scratch import checkpoint, scratch_scope, write_parquet
from actigrid.sources.writers import DAILY_PARQUET_OPTIONS


@dataclass(frozen=True)
class FeatureExport:
    """A resumable feature export that stores all of its progress in the output folder."""

    raw_samples: DataFrame
    annotations: DataFrame | None
    folder: str
    options: FeatureOptions = DEFAULT_OPTIONS

    @property
    def spark(self) -> SparkSession:
        return self.raw_samples.sparkSession

    @scratch_scope()
    def run(self, n_batches: int, stop_after: int | None = None) -> int:
        """Export pending recordings in up to ``n_batches`` batches and return the batch count.

        ``stop_after`` caps the batches written in this run, for exports with a time limit.
        """
        all_series = self.raw_samples.select("series_id").distinct()
        pending = checkpoint(
            all_series.join(self.finished_series(), "series_id", "left_anti")
        )
        id_ranges = _split_id_ranges(pending, n_batches)[:stop_after]
        for batch_id, (min_id, max_id) in enumerate(
            id_ranges, len(self._finished_portions())
        ):
            # Each batch is an id range, so predicate pushdown can skip files outside it.
            in_range = col("series_id").between(min_id, max_id)
            series = self._write_portion(pending.filter(in_range), "series", batch_id)
            samples = self.raw_samples.filter(in_range)
            with scratch_scope():
                features = build_ordered_features(
                    samples, self.annotations, self.options, series
                )
                self._write_portion(features, "features", batch_id)
            files.create_marker(self.spark, f"{self.folder}/finished/{batch_id}")
        return len(id_ranges)

    def finished_series(self) -> DataFrame:
        return self._read_finished("series", "series_id string")

    def read(self) -> DataFrame:
        """Read the features from all completed batches."""
        return self._read_finished("features", FEATURES_SCHEMA)

    def _write_portion(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = files.move_aside_if_exists(
            self.spark, f"{self.folder}/{table}", f"portion={batch_id}"
        )
        write_parquet(df, path, options=DAILY_PARQUET_OPTIONS)
        return self.spark.read.schema(df.schema).parquet(path)

    def _finished_portions(self) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/finished")

    def _read_finished(self, table: str, schema: StructType | str) -> DataFrame:
        paths = [
            f"{self.folder}/{table}/portion={n}" for n in self._finished_portions()
        ]
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def daily_control_totals(features: DataFrame) -> DataFrame:
    """Compute counts and sums per recording day for reconciling copies of the feature table."""
    return features.groupBy("series_id", "day_index").agg(
        count("*").alias("n_rows"),
        count_if("is_pad").alias("n_pad"),
        F.min("index").alias("first_index"),
        F.max("index").alias("last_index"),
        count_if(~col("is_pad") & (col("target") == ASLEEP)).alias("n_asleep"),
        count_if(col("anglez_numrepeat") > 0).alias("n_repeated"),
        F.sum(col("target_sw").cast("long")).alias("total_sw"),
        F.sum("enmo").alias("total_enmo"),
    )


def _split_id_ranges(series: DataFrame, n_batches: int) -> list[tuple[str, str]]:
    """Split recordings evenly into up to ``n_batches`` batches and return their min and max ids."""
    batch_id = lit(0)
    if n_batches > 1:
        batch_id = floor(col("row_id") * n_batches / max(series.count(), 1))
        series = with_row_ids(series, ["series_id"])
    bounds = series.groupBy(batch_id.alias("portion")).agg(
        F.min("series_id"), F.max("series_id")
    )
    return sorted((min_id, max_id) for _, min_id, max_id in bounds.collect())
