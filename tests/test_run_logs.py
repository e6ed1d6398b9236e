"""Tests for the metrics that jobs log alongside their results."""

import logging

import pytest

from crashlake.jobs import JOBS


@pytest.mark.parametrize(
    "name, message",
    [
        ("curate_landed_files", "Set aside 6 deliveries"),
        ("relayout_by_year", "Selected 8 files and skipped 2"),
        ("drop_table_partitions", "Dropping 5 partitions"),
        ("preview_stored_files", "crash_date, location, operator"),
        ("survival_rate", "Computed 6 survival rates"),
    ],
)
def test_job_logs_run_summary(spark, odd_dir, caplog, name, message):
    with caplog.at_level(logging.INFO, logger="crashlake"):
        JOBS[name](spark, odd_dir)
    assert message in caplog.text


@pytest.mark.parametrize(
    "name, wording, error",
    [
        (
            "country_crash_forecast",
            "error of the backtest",
            "sqrt(avg(pow(predicted - actual, 2)))",
        ),
        (
            "estimate_missing_aboard",
            "holdout crashes",
            "avg(abs(estimate - aboard)) FILTER (WHERE role = 'holdout')",
        ),
    ],
)
def test_logged_error_metric_matches_returned_predictions(
    spark, small_dir, caplog, name, wording, error
):
    with caplog.at_level(logging.INFO, logger="crashlake"):
        (expected,) = JOBS[name](spark, small_dir).selectExpr(error).first()
    (message,) = [message for message in caplog.messages if wording in message]
    assert float(message.split()[-1]) == pytest.approx(expected) and expected > 0
