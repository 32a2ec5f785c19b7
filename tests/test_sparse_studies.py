"""Jobs with data-dependent control flow handle empty input."""

import pytest

from actigrid.queries import features, quality, sleep
from tests.helpers import make_annotation_rows
from tests.studies import write_study


@pytest.fixture(scope="module")
def empty_study(tmp_path_factory):
    return write_study(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        features.preview_features,
        features.publish_audited_features,
        features.export_features_resumable,
        features.export_day_sequences,
        features.resample_recordings,
        features.impute_recordings,
        features.backfill_daily_features,
        sleep.assemble_sleep_periods,
        quality.copied_day_groups,
        sleep.detect_sleep_windows,
        sleep.suppress_candidates,
    ],
)
def test_empty_study_returns_no_rows(spark, empty_study, query):
    assert query(spark, empty_study).isEmpty()
