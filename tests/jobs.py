"""Count the Spark jobs triggered by a block of code and collect their task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def get_task_metrics(spark: SparkSession, job_ids: list[int]) -> list:
    """Return the metrics recorded for each task of the given completed jobs."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = (
        jvm_sc.statusStore().taskList(stage_id, 0, 100_000) for stage_id in stage_ids
    )
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return [metrics.get() for metrics in task_metrics if metrics.isDefined()]
