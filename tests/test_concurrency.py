"""Tests for running actions concurrently."""

import threading

import pytest

from crashlake.concurrency import run_concurrently
from crashlake.scratch import pin, scratch_scope
from crashlake.sources.filesystem import exists


def test_runs_actions_concurrently_and_preserves_result_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, [lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")]
    ) == ["first", "second"]


def test_waits_for_other_actions_and_removes_scratch_tables_on_failure(spark):
    scratch_files = []

    def fail():
        raise OSError("made up for the test")

    with pytest.raises(OSError, match="made up"), scratch_scope():
        run_concurrently(
            spark,
            [fail, lambda: scratch_files.extend(pin(spark.range(3)).inputFiles())],
        )
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
