"""Save and load whitening models so that new vectors are projected into the same space.

Refitting could rotate the components, making new outputs incomparable with stored ones.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from actigrid.llm.vectors import as_lists, as_matrix
from actigrid.llm.whitening import WhiteningModel
from actigrid.sources import files
from actigrid.sources.writers import publish, published_path

MODEL_NAME = "whitening"

_DIMENSIONS_SCHEMA = "dimension long, covariance array<double>, loadings array<double>"
_SUMMARY_FILE = "_summary.json"


def save_whitening(spark: SparkSession, model: WhiteningModel, base_dir: str) -> None:
    """Save a model losslessly as a new version of ``base_dir/whitening``, one row per dimension."""
    dimensions = {
        "dimension": np.arange(len(model.sums)),
        "covariance": as_lists(model.covariance),
        "loadings": as_lists(model.components),
    }
    summary = {
        "grid": model.grid,
        "n": model.n,
        "sums": list(map(int, model.sums)),
        "variances": model.variances.tolist(),
        "identity_error": model.identity_error,
    }

    def write_model(path: str) -> None:
        spark.createDataFrame(pa.table(dimensions), _DIMENSIONS_SCHEMA).write.parquet(
            path
        )
        files.write_text(spark, f"{path}/{_SUMMARY_FILE}", json.dumps(summary))

    publish(spark, base_dir, MODEL_NAME, write_model)


def load_whitening(
    spark: SparkSession, base_dir: str, version: str | None = None
) -> WhiteningModel:
    """Load a saved model, by default the latest. Collects at most ``MAX_DIMENSIONS`` rows."""
    path = published_path(spark, base_dir, MODEL_NAME, version)
    summary = json.loads(files.read_text(spark, f"{path}/{_SUMMARY_FILE}"))
    sums = np.array(summary.pop("sums"), object)
    variances = np.array(summary.pop("variances"))
    table = (
        spark.read.schema(_DIMENSIONS_SCHEMA)
        .parquet(path)
        .toArrow()
        .sort_by("dimension")
    )
    return WhiteningModel(
        **summary,
        sums=sums,
        variances=variances,
        covariance=as_matrix(table["covariance"].combine_chunks(), len(sums)),
        components=as_matrix(table["loadings"].combine_chunks(), len(variances)),
    )
