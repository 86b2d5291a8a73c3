import re

import pandas as pd
import pytest

from roostcast import cli
from roostcast.plans.catalog import PLANS
from roostcast.plans.polling import POLL_TO_STORED_WINDOWS_SQL
from roostcast.plans.reports import final_aggregates
from roostcast.schemas import MESSAGE_SCHEMA, RAW_TOPIC
from tests.compare import assert_matches_sql
from tests.tables import make_dataframe, make_raw_message, make_reading


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    monkeypatch.setattr(cli.signal, "signal", lambda *_: None)
    monkeypatch.setattr(
        cli.Settings, "from_environment", lambda: cli.Settings(home=str(tmp_path))
    )

    def run_command(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_plan_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_exports_plan_result_to_csv(run, awkward_dir, tmp_path):
    run("run", "ingest_summary", awkward_dir, "--export", str(tmp_path))
    (csv_path,) = tmp_path.glob("ingest_summary-*/*.csv")
    assert pd.read_csv(csv_path).total_readings[0] == len(
        pd.read_parquet(f"{awkward_dir}/stored_readings.parquet")
    )


def test_run_accepts_time_range_overrides(run, awkward_dir):
    output = run(
        "run",
        "lake_range_scan",
        awkward_dir,
        "--set",
        "start=2025-04-01T04:00",
        "--set",
        "end=2025-04-02",
    )
    assert "Ōrere" in output
    with pytest.raises(SystemExit, match="no date or time called begin"):
        run("run", "lake_range_scan", awkward_dir, "--set", "begin=2025-04-01")


def test_end_to_end_from_polls_to_reports(run, spark, awkward_dir, tmp_path):
    run(
        "flow",
        f"{awkward_dir}/stations.parquet",
        "--responses",
        f"{awkward_dir}/api_responses.parquet",
    )
    run("stream", "averages", "consumers", "recent_windows", "--catch-up")
    run("snapshot", str(tmp_path / "copy"))
    for data_dir in ("store", "copy"):
        aggregates = (
            final_aggregates(spark, str(tmp_path / data_dir))
            .where("updates = 1")
            .drop("id", "updates")
        )
        assert_matches_sql(aggregates, POLL_TO_STORED_WINDOWS_SQL, awkward_dir)

    assert "Avg Temp (°C)" in run("show", "recent_windows")
    assert "2025-04-07T15:00" in run(
        "lake", "SELECT DISTINCT observed_at FROM weather_raw", "--database", "deployed"
    )
    assert "|2025-04-07|" in run("compact", "2025-04-07")
    assert "|0  |" in run(
        "lake",
        "SELECT count(*) AS n FROM weather_raw",
        "--hours",
        "2025-04-06",
        "2025-04-07",
    )
    assert "2025" not in run("repair-store")


def test_stream_supports_latest_starting_offset_and_grace_period(run, spark, tmp_path):
    def publish(day: int) -> None:
        message = make_raw_message(0, make_reading(observed_at=f"2025-04-0{day}T12:00"))
        cli.Settings(str(tmp_path)).log(spark).publish(
            RAW_TOPIC, make_dataframe(spark, MESSAGE_SCHEMA, [message]), str(day)
        )

    for day in (5, 4, 1):
        publish(day)
        run(
            "stream",
            "new_observations",
            "--catch-up",
            "--start",
            "latest",
            "--grace",
            "86400",
        )
    assert re.findall(r"2025-04-\d\d", run("show", "new_observations")) == [
        "2025-04-04"
    ]
    assert "new_observations/queue/version=0000000001" in run(
        "superseded", "new_observations"
    )
