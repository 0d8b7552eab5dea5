"""Collect input and shuffle metrics for the Spark jobs run in a block of code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class TaskMetrics:
    input_bytes: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_bytes_in_a_task: int = 0
    most_rows_in_a_task: int = 0
    most_rows_held_by_a_scan: int = 0


@contextmanager
def measured(spark):
    """Yield a ``TaskMetrics`` that is populated on exit. Per-task maximums measure shuffle reads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if not tracker.getStageInfo(stage_id):
            continue
        stage = status_store.lastStageAttempt(stage_id)
        metrics.input_bytes += stage.inputBytes()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        if not stage.shuffleReadRecords():
            buffered_rows = (
                stage.shuffleWriteRecords() if stage.peakExecutionMemory() else 0
            )
            metrics.most_rows_held_by_a_scan = max(
                metrics.most_rows_held_by_a_scan, buffered_rows
            )
            continue
        tasks = status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
        for task in map(tasks.apply, range(tasks.size())):
            if task.taskMetrics().isDefined():
                shuffle_read = task.taskMetrics().get().shuffleReadMetrics()
                bytes_read = (
                    shuffle_read.localBytesRead() + shuffle_read.remoteBytesRead()
                )
                metrics.most_bytes_in_a_task = max(
                    metrics.most_bytes_in_a_task, bytes_read
                )
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, shuffle_read.recordsRead()
                )
