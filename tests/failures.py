"""Fault injection helpers that simulate a crash during a write or the loss of a worker."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from roadtally.sources.warehouse import Table


@contextmanager
def stop_while_writing(table_name: str, rows_written: int | None) -> Iterator[None]:
    """Inject and expect a failure in the table's first write, after `rows_written` rows (all if None)."""
    original_write = Table._write

    def failing_write(table, rows, mode):
        if table.spec.name != table_name:
            return original_write(table, rows, mode)
        original_write(
            table, rows if rows_written is None else rows.limit(rows_written), mode
        )
        raise OSError("stopped by the test")

    with patch.object(Table, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def losing_the_machine(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the worker that holds all existing shuffle files, once per job."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().shuffleServerId().host()
    stop_event, affected_job_ids = Event(), set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost by the test"
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "No stage was repeated."
