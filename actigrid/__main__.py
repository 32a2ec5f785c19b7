"""Run the feature job: ``python -m actigrid params.json``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from actigrid.plans.features import ordered_preview, run_feature_job
from actigrid.settings import JobSettings


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="actigrid",
        description="Build the feature table from samples and sleep annotations.",
    )
    parser.add_argument(
        "parameters", help="JSON file with the input paths and the output folder"
    )
    parser.add_argument(
        "--preview", type=int, metavar="N", help="also print the first N rows"
    )
    args = parser.parse_args(argv)
    try:
        settings = JobSettings.from_json(args.parameters)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    features = run_feature_job(
        SparkSession.builder.appName("actigrid").getOrCreate(), settings
    )
    if args.preview:
        ordered_preview(features, args.preview).show(args.preview, vertical=True)


if __name__ == "__main__":
    main()
