"""Tests for landing, verifying, resuming and exporting snapshots."""

import json
from pathlib import Path

import pytest
from panelworks.plans.export import envelope_export
from tests.support import (
    document,
    make_feed_row,
    run_timestamp,
    make_response_rows,
    run_stamp,
)


@pytest.fixture
def run_of(inputs):
    """Return a factory that writes an input directory with one successful fetch per `feed_name=lines` argument."""

    def make_run_inputs(day, **bodies):
        fetch_ids = {name: 10 * day + idx for idx, name in enumerate(bodies)}
        return inputs(
            feeds=[make_feed_row(name) for name in bodies],
            fetches=[
                (fetch_ids[name], name, run_stamp(day), run_timestamp(day), 200)
                for name in bodies
            ],
            feed_lines=[
                row
                for name, lines in bodies.items()
                for row in make_response_rows(fetch_ids[name], "entity,v", *lines)
            ],
        )

    return make_run_inputs


def collect_stored_records(records_df):
    return sorted(
        (row.dataset_name, row.snapshot_id, *row.fields) for row in records_df.collect()
    )


def read_statuses(lake, spec):
    return {row.dataset_name: row.status for row in lake.table(spec).read().collect()}


def test_export_supports_arbitrary_feed_names(spark, run_of):
    names = ["заболеваемость_малярией_по_странам", "я" * 200, "../a/b:c*", "_hidden"]
    documents = envelope_export(
        spark, run_of(1, **dict.fromkeys(names, ["x,1"]))
    ).collect()
    dataset_by_file = {
        row.file_name: json.loads(row.body)["dataset_name"] for row in documents
    }
    assert dataset_by_file == {f"{name}_{run_stamp(1)}.json": name for name in names}
