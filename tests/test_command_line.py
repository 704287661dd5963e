import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.sinks.snapshots import SnapshotError
from tests.archives import (
    ARRIVAL,
    csv,
    with_obs_ids,
    reading,
    to_table,
    write_archive,
    write_files,
)

DATE = "--execution_date 2025-01-05"
RUN = f"--input_path {{inbox}} --output_path {{new}} {DATE}"
COUNTS = {"rows_read": 3, "rows_kept": 2, "summary_rows": 2}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on small test inputs and parses its JSON output."""
    rows = with_obs_ids(
        [reading("2020", "A", 1), reading("2020", "A", 99), reading("junk", "A")]
    )
    files = {
        "a.csv": csv("2020,A,1,1,1,1,1", "junk,A,1,1,1,1,1"),
        "b.csv": csv("2021,A,,1,1,1,1"),
    }
    paths = {
        "inbox": write_files(tmp_path / "inbox", files),
        "empty": write_files(tmp_path / "empty", {}),
        "landed": write_files(tmp_path / "landed", {}),
        "new": tmp_path / "new",
        "archive": write_archive(
            tmp_path,
            observations=rows,
            cities=[{"city": "A", "temp_offset": -20}],
            daily_runs=[
                {"run_id": 1, "execution_date": date(2025, 1, 5), "started_at": ARRIVAL}
            ],
        ),
    }
    pq.write_table(
        to_table("observations", rows), tmp_path / "landed" / "first.parquet"
    )

    def run_command(line: str) -> dict:
        main([arg.format(**paths) for arg in line.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize(
    ("line", "outcome"),
    [
        (f"summary {RUN} --files 2", COUNTS),
        (f"gated-summary {RUN} --rows_per_file 1", {"rows_read": 2, "summary_rows": 1}),
        (f"refresh {RUN} --state_path {{empty}}", COUNTS),
        (
            "quality --input_path {inbox} --report_path {new}",
            {"total_rows": 3, "issue_count": 1},
        ),
        (
            "damage --input_path {inbox} --output_path {empty} --report_path {new}",
            {"bad_dates": 1},
        ),
        ("sample-input --input_path {empty} --first_day 2024-12-30", {"filled": True}),
        ("ingest --input_path {inbox} --state_path {new}", {"rows": 2}),
        (
            "maintain --view weekly-summary --inbox_path {landed} --state_path {new}",
            {"rows": 1},
        ),
        (
            "baseline-alerts --inbox_path {landed} --state_path {new}"
            " --cities_path {archive}/cities.parquet",
            {"rows": 1},
        ),
        (
            "backfill --data_dir {archive} --output_path {new}",
            {"execution_dates": ["2025-01-05"]},
        ),
        (
            "reconcile --data_dir {archive} --output_path {empty} --report_path {new}",
            {"rows_read": 3, "invalid_date": 1},
        ),
        ("export --data_dir {archive} --output_path {new}", {"files": 1}),
        ("upsert --data_dir {archive} --state_path {new}", {"rows": 1}),
        ("archive --data_dir {archive} --state_path {new}", {"rows": 3}),
        (
            "compact --state_path {empty} --file_bytes 1000",
            {"years": 0, "superseded": []},
        ),
        ("apply-changes --data_dir {archive} --state_path {new}", {"summary_rows": 1}),
        (
            "query --name parse_dates --data_dir {archive} --report_path {new}",
            {"rows": 3},
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_prints_expected_result(run, line, outcome):
    result = run(line)
    assert {key: result[key] for key in outcome} == outcome


def test_validate_passes_only_for_daily_run_execution_date(run):
    audit = run(f"daily-run {RUN}")
    assert (audit["input_files"], audit["issue_count"], audit["summary_rows"]) == (
        2,
        1,
        2,
    )
    assert run(f"validate --output_path {{new}} {DATE}")["status"] == "ok"
    with pytest.raises(SnapshotError):
        run("validate --output_path {new} --execution_date 2025-01-06")


@pytest.mark.parametrize("date_option", ["", "--execution_date ../elsewhere"])
def test_rejects_missing_or_invalid_execution_date(run, date_option):
    with pytest.raises(SystemExit) as exc_info:
        run(f"summary --input_path {{inbox}} --output_path {{new}} {date_option}")
    assert exc_info.value.code != 0
