"""Compare every job that has reference SQL against the result of that query in DuckDB."""

import pytest

from docketbell.jobs import all_jobs, plain_sql
from docketbell.settings import HOT_GROUP_ROWS
from tests.support import assert_matches_sql, settings

JOBS = {name: job for name, job in all_jobs().items() if plain_sql(job)}

# These jobs return a fixed set of rows or read back their own output, so empty input is an edge case for them.
EMPTY_CASES = [
    "assign_keys",
    "audit_records",
    "backfill_reminders",
    "build_court_database",
    "check_not_null",
    "daily_docket",
    "duplicate_party_groups",
    "export_daily_reminders",
    "load_with_quarantine",
    "maintain_court_database",
    "profile_text_columns",
    "refresh_reminder_lists",
    "reminder_coverage",
    "stream_conversations",
    "stream_reminders",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), JOBS[name], small_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_with_skewed_groups_split(spark, awkward_dir, name):
    with settings(spark, {HOT_GROUP_ROWS: 5}):
        assert (
            assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)
            > 0
        )
