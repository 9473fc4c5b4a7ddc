import re
from datetime import UTC, datetime
from pathlib import Path

from docketbell.cli import build_parser, main
from docketbell.functions.dates import court_today
from docketbell.jobs import all_jobs
from tests.scenarios import TODAY


def test_runs_job_by_name(spark, scenario_dir, out_dir, capsys):
    command = [
        "multi_lead_reminders",
        scenario_dir,
        "--as-of",
        str(TODAY),
        "--lead-days",
        "2",
        "8",
    ]
    main(command)
    assert "2025550146" in capsys.readouterr().out
    main([*command, "--save", out_dir, "--save-format", "json"])
    assert spark.read.json(out_dir).count() == 4


def test_date_and_time_options_use_court_time_zone():
    parse = build_parser().parse_args
    assert parse(["hearing_reminders", "tables"]).as_of == court_today()
    assert parse(["predict_failed_delivery", "tables"]).cutoff.date() == court_today()
    options = parse(
        ["classify_replies", "tables", "--cutoff", "2024-01-01", "--no-retrain"]
    )
    assert (options.cutoff, options.retrain) == (
        datetime(2024, 1, 1, 5, tzinfo=UTC),
        False,
    )


def test_job_warns_when_using_default_as_of_date(spark, scenario_dir, caplog):
    all_jobs()["due_hearings"](spark, scenario_dir, as_of=TODAY)
    assert not caplog.messages
    all_jobs()["due_hearings"](spark, scenario_dir)
    assert caplog.messages == ["due_hearings was given no as_of and uses 2024-03-05."]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert all_jobs().keys() <= set(re.findall(r"`(\w+)`", readme))
