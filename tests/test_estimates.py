from collections import Counter, defaultdict
from datetime import date

import pytest

from docketbell.jobs import plain_sql
from docketbell.plans.estimates.hearings import (
    approx_case_age_quantiles,
    sample_hearings_for_review,
)
from docketbell.plans.estimates.recipients import (
    approx_monthly_recipients,
    recipients_between,
)
from docketbell.plans.reminders.send_lists import recipient_digest
from tests.support import assert_same_rows, rows, run_sql, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_recipient_estimates_are_within_tolerance_by_month_and_date_range(
    spark, data_dir, out_dir
):
    texts = rows(
        run_sql(
            f"SELECT hearing_date - 7, e164 FROM ({plain_sql(recipient_digest)})",
            data_dir,
        )
    )
    exact = Counter(
        month
        for month, _ in {
            (period, e164) for day, e164 in texts for period in ("all", f"{day:%Y-%m}")
        }
    )
    estimates = dict(rows(approx_monthly_recipients(spark, data_dir, out_dir=out_dir)))
    assert estimates == pytest.approx(dict(exact), rel=0.05, abs=2)

    start, end = date(2024, 2, 20), date(2024, 3, 4)
    range_estimate = recipients_between(
        spark.read.parquet(f"{out_dir}/recipient_sketches"), start, end
    ).first()[0]
    assert range_estimate == pytest.approx(
        len({e164 for day, e164 in texts if start <= day <= end}), rel=0.05, abs=2
    )


def test_recipient_estimate_is_zero_for_empty_input(spark, empty_dir):
    assert rows(approx_monthly_recipients(spark, empty_dir)) == [("all", 0)]


def test_case_age_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    sql = """
        SELECT type_code, list(CAST(start_at AS DATE) - filed_date)
        FROM hearings JOIN cases USING (case_id) JOIN hearing_types USING (hearing_type_id)
        WHERE filed_date IS NOT NULL GROUP BY ALL
    """
    ages = dict(rows(run_sql(sql, data_dir)))
    estimates = rows(approx_case_age_quantiles(spark, data_dir))
    assert {code: count for code, count, *_ in estimates} == {
        code: len(values) for code, values in ages.items()
    }
    for code, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in ages[code]
            assert sum(age < value for age in ages[code]) / count <= probability + 0.005
            assert (
                sum(age <= value for age in ages[code]) / count >= probability - 0.005
            )


def test_stratified_sample_fills_every_stratum_without_bias(spark, data_dir):
    strata = defaultdict(list)
    for hearing_id, _, _, type_id, start in sorted(
        rows(run_sql("FROM hearings", data_dir))
    ):
        strata[start.date().replace(day=1), type_id].append(hearing_id)
    sample = rows(sample_hearings_for_review(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(20, len(ids)) for stratum, ids in strata.items()
    }
    assert all(
        size == len(strata[month, type_id]) for _, month, type_id, _, size in sample
    )
    positions = [
        (strata[month, type_id].index(key) + 0.5) / size
        for key, month, type_id, _, size in sample
    ]
    assert sum(positions) / len(sample) == pytest.approx(
        0.5, abs=1.5 / len(sample) ** 0.5
    )


def test_sample_depends_on_seed_but_not_row_order(
    spark, awkward, awkward_dir, tmp_path
):
    sample = rows(sample_hearings_for_review(spark, awkward_dir))
    reversed_dir = write_tables(tmp_path, hearings=awkward["hearings"][::-1])
    assert_same_rows(sample_hearings_for_review(spark, reversed_dir), sample)
    assert set(rows(sample_hearings_for_review(spark, awkward_dir, seed=1))) != set(
        sample
    )
