"""Tests for concurrent step execution."""

import threading
import time

import pytest

from skyledger.runtime import run_concurrently


def test_steps_run_concurrently_preserve_result_order_and_inherit_local_properties(
    spark,
):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "digests")
    try:
        assert run_concurrently(spark, lambda: run_step(3), lambda: run_step(1)) == [
            (3, "digests"),
            (1, "digests"),
        ]
    finally:
        sc.setLocalProperty("team", None)


def test_error_is_raised_only_after_other_steps_finish(spark):
    finished = threading.Event()

    def run_slow_step():
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)

    assert finished.is_set()
