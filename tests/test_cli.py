"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from sensorloom import cli
from sensorloom.schemas import FEED, OUTPUT_SCHEMAS, SENSORS
from tests.compare import assert_same_rows
from tests.tables import write_stream_file, make_reading, read_saved_table, write_tables


@pytest.fixture
def config_file(tmp_path):
    for sensor in SENSORS:
        write_stream_file(tmp_path / sensor, [make_reading(1, sensor, 0)], FEED)
    lines = [f'state_dir = "{tmp_path / "state"}"']
    for section, names in (("feeds", SENSORS), ("outputs", OUTPUT_SCHEMAS)):
        lines += [f'{section}.{name}.location = "{tmp_path / name}"' for name in names]
    path = tmp_path / "service.toml"
    path.write_text("\n".join(lines))
    return str(path)


def test_listed_jobs_are_documented_in_readme(capsys):
    cli.main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert "session_stats" in job_names
    assert [name for name in job_names if f"`{name}`" not in readme] == []


def test_run_writes_report_and_forwards_options(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", light=[make_reading(1, "a", 0)])
    cli.main(
        [
            "run",
            "device_time_stats",
            data_dir,
            "--out",
            str(tmp_path),
            "--zone",
            "Asia/Tokyo",
        ]
    )
    report_df = read_saved_table(spark, tmp_path / "device_time_stats")
    assert_same_rows(report_df.select("clock"), [("09:00:00:000",)])


def test_rebuild_writes_and_lists_outputs(spark, config_file, tmp_path, capsys):
    cli.main(["rebuild", config_file])
    assert "linear_acceleration_rounded" in capsys.readouterr().out
    assert read_saved_table(spark, tmp_path / "user_ids").count() == len(SENSORS)


def test_serve_runs_only_selected_flows(spark, config_file, tmp_path):
    cli.main(
        ["serve", config_file, "--once", "--flow", "stats", "--flow", "all_sensors"]
    )
    assert spark.read.parquet(str(tmp_path / "stats")).count() == len(SENSORS)
    assert not (tmp_path / "user_ids").exists()


def test_invalid_arguments_exit_with_error_message(spark, config_file, tmp_path):
    error_cases = {
        "the flows are": ["serve", config_file, "--flow", "weather"],
        "No such file": ["rebuild", str(tmp_path / "missing.toml")],
        "takes no zone": ["run", "arrival_gaps", str(tmp_path), "--zone", "UTC"],
        "does not exist": ["run", "consolidate_sensors", str(tmp_path / "nowhere")],
    }
    for message, arguments in error_cases.items():
        with pytest.raises(SystemExit, match=message):
            cli.main(arguments)
