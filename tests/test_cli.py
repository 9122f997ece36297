"""CLI tests, including an end-to-end run from downloaded files to the feature table."""

import os
from pathlib import Path

import pytest

from panelworks.catalog import JOBS
from panelworks.cli import build_parser, main
from panelworks.plans.gold import FEATURES
from tests.support import assert_same_rows, document, run_stamp


def test_builds_features_from_imported_files(spark, tmp_path, lake):
    downloads_dir = tmp_path / "downloads"
    tables_dir = str(tmp_path / "tables")
    downloads_dir.mkdir()
    header = ["Entity", "Year", "sh_mlr_incd_p3"]
    body = ",".join(header) + "\r\nKenya,2000,1\r\nWorld,2001,2\r\n"
    (downloads_dir / f"malaria_incidence_{run_stamp(3)}.csv").write_text(body)
    (downloads_dir / "notes.csv").write_text("not,a,download\n")
    for day, mtime in ((1, 2_000), (2, 1_000)):
        file = downloads_dir / f"malaria_incidence_{run_stamp(day)}.json"
        file.write_text(document(header, ("Yemen", "2000", str(day))))
        os.utime(file, (mtime, mtime))
    assert (
        main(["import_files", "--input", str(downloads_dir), "--output", tables_dir])
        == 0
    )

    def run_and_read_features(job):
        assert main([job, "--input", tables_dir, "--output", lake.root]) == 0
        return (
            lake.table(FEATURES)
            .read()
            .select(
                "country", "incidence_per_1000", "who_region", "is_aggregate_region"
            )
        )

    assert_same_rows(
        run_and_read_features("daily_refresh"),
        [("Kenya", 1.0, "AFRO", False), ("World", 2.0, "OTHER", True)],
    )
    assert_same_rows(
        run_and_read_features("transform_run"), [("Yemen", 1.0, "EMRO", False)]
    )


def test_write_job_requires_output_argument(awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["transform_run", "--input", awkward_dir])
    assert exc_info.value.code == 2
    assert "--output" in capsys.readouterr().err


def test_failed_job_exits_with_code_1(spark, awkward_dir, lake, caplog):
    assert (
        main(
            ["silver_clean", "--input", awkward_dir, "--output", lake.root, "--strict"]
        )
        == 1
    )
    assert "cannot be cleaned" in caplog.text


def test_audits_log_results(spark, awkward_dir, lake, caplog):
    for job in ("landing_audit", "latest_snapshot"):
        assert main([job, "--input", awkward_dir, "--output", lake.root]) == 0
    assert "Landing audit failed: 9 expected objects are missing" in caplog.text
    assert "4 feeds have no snapshot" in caplog.text


def test_report_is_printed_or_written_to_output(spark, awkward_dir, lake, capsys):
    assert main(["fetch_outages", "--input", awkward_dir]) == 0
    assert "recovered_at" in capsys.readouterr().out
    assert (
        main(
            [
                "top_burden_places",
                "--input",
                awkward_dir,
                "--output",
                lake.root,
                "--top",
                "2",
            ]
        )
        == 0
    )
    assert {
        row.burden_rank
        for row in spark.read.parquet(lake.path("reports/top_burden_places")).collect()
    } == {1, 2}


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
