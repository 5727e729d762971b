"""Fault injection that simulates the loss of an executor's shuffle output while jobs are running."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from resultframe.session import setting


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job, mid-stage. Yield a set that is filled with retried job IDs on exit.

    Completed tasks keep their results while the rest read recomputed input, so rows are lost or duplicated unless
    partitioning is deterministic. Shuffle partitions outnumber cores so that some tasks are still pending.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    faulted_stage_by_job = {}
    retried_job_ids = set()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            for job_id in set(status_tracker.getActiveJobsIds()) - set(
                faulted_stage_by_job
            ):
                stage_ids = list(
                    getattr(status_tracker.getJobInfo(job_id), "stageIds", ())
                )
                stage = (
                    status_tracker.getStageInfo(max(stage_ids))
                    if len(stage_ids) > 1
                    else None
                )
                if stage and stage.numActiveTasks + stage.numCompletedTasks:
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    faulted_stage_by_job[job_id] = stage.stageId

    with setting(
        spark, "spark.sql.shuffle.partitions", str(2 * sc.defaultParallelism + 1)
    ):
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(inject_shuffle_loss)
            try:
                yield retried_job_ids
            finally:
                stop_event.set()
            future.result()
    stage_infos = {
        job_id: status_tracker.getStageInfo(stage_id)
        for job_id, stage_id in faulted_stage_by_job.items()
    }
    retried_job_ids.update(
        job_id
        for job_id, stage in stage_infos.items()
        if stage and stage.currentAttemptId > 0
    )
