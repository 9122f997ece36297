"""Tests for expiring old snapshots and data left behind by retries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelworks.errors import NoDataIngestedError
from panelworks.plans.retention import snapshot_retention
from tests.support import run_stamp

SNAPSHOT_DAYS = {"daily": (1, 2, 3, 4), "stale": (1, 2), "late": (4,)}

# Expected (feed, day, action) for each snapshot when retaining two runs.
EXPECTED_ACTIONS = [
    ("daily", 1, "expired"),
    ("daily", 2, "expired"),
    ("daily", 3, "kept_recent"),
    ("daily", 4, "kept_recent"),
    ("stale", 1, "expired"),
    ("stale", 2, "kept_newest"),
    ("late", 4, "kept_recent"),
]
RETAINED_RECORDS = [
    (name, run_stamp(day), f"{name} {day}", {"by": "test"})
    for name, day, action in EXPECTED_ACTIONS
    if action != "expired"
]


def list_data_files(lake) -> set[Path]:
    return set(Path(lake.path("bronze/records")).rglob("*.parquet"))


def test_retention_without_ingested_data_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(NoDataIngestedError):
        snapshot_retention(spark, str(tmp_path))
    assert not any(tmp_path.iterdir())
