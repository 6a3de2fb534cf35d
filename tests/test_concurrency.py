"""Tests that concurrent steps inherit the caller's Spark local properties and propagate exceptions."""

import threading

import pytest

from portal_lake.concurrency import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=60)

    def get_scheduler_pool() -> str:
        start_barrier.wait()
        return sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "ingest")
    try:
        assert run_concurrently(spark, get_scheduler_pool, get_scheduler_pool) == [
            "ingest",
            "ingest",
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_raises_error_only_after_all_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
