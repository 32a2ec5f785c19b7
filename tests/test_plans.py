"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from actigrid.queries import activity, features, sleep


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def sample_path(capsys):
    """Return a function that extracts a plan's samples branch, from the root to the first scan."""

    def extract_operators(df):
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan
        )
        return plan[: plan.index("\n", plan.index("FileScan"))]

    return extract_operators


def extract_shuffle_keys(operators):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", operators)[::-1]


@pytest.mark.parametrize("query", [features.label_samples, sleep.label_samples_asof])
def test_labelling_shuffles_samples_once(large, sample_study, sample_path, query):
    operators = sample_path(query(large, sample_study))
    assert extract_shuffle_keys(operators) == ["series_id, block"]
    assert "FileScan parquet [series_id,step,timestamp]" in operators


def test_imputation_shuffles_samples_by_time_of_day_and_by_block(
    large, sample_study, sample_path
):
    operators = sample_path(features.impute_recordings(large, sample_study))
    assert extract_shuffle_keys(operators) == ["series_id, lane", "series_id, block"]
    assert "FileScan parquet [series_id,step,anglez,enmo]" in operators


def test_outliers_apply_partial_group_limit_before_series_shuffle(
    large, sample_study, sample_path
):
    operators = sample_path(activity.movement_outliers(large, sample_study))
    assert re.search(
        r"partitioning\(series_id, \d+\).*\n.*WindowGroupLimit.*Partial", operators
    )
