"""Simulate executor loss by removing shuffle output from running jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from heapq import nlargest
from threading import Event
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.status import SparkStageInfo

T = TypeVar("T")

_MAX_ATTEMPTS = 5
_POLL_SECONDS = 0.002
_RECENT_SHUFFLES = 3


def create_multi_wave_session(spark: SparkSession) -> SparkSession:
    """Create a session with more tasks per stage than cores, so loss can occur between tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    return session


def run_with_shuffle_loss(spark: SparkSession, action: Callable[[], T]) -> T:
    """Run ``action`` while removing half of the map outputs in each job, and return its result.

    A stage's early tasks read the original output, while its later tasks read recomputed
    output, so a nondeterministic transformation drops or duplicates rows.
    A run is accepted only if Spark actually retried at least one stage.
    """
    context = spark.sparkContext
    for _ in range(_MAX_ATTEMPTS):
        ended = Event()
        with ThreadPoolExecutor(1) as pool:
            injection_future = pool.submit(_inject_shuffle_loss_until, context, ended)
            try:
                result = action()
            finally:
                ended.set()
        stages = filter(
            None, map(context.statusTracker().getStageInfo, injection_future.result())
        )
        if any(stage.currentAttemptId for stage in stages):
            return result
    raise AssertionError("no stage was disturbed")


def _inject_shuffle_loss_until(context: SparkContext, ended: Event) -> list[int]:
    """Inject shuffle loss until ``ended`` is set; return IDs of stages active during a loss."""
    status_tracker = context.statusTracker()
    affected_stage_by_job = {}
    while not ended.wait(_POLL_SECONDS):
        unaffected_job_ids = (
            set(status_tracker.getActiveJobsIds()) - affected_stage_by_job.keys()
        )
        stages = map(
            status_tracker.getStageInfo,
            status_tracker.getActiveStageIds() if unaffected_job_ids else (),
        )
        for stage in filter(None, stages):
            if stage.numTasks > context.defaultParallelism and _has_completed_task(
                context, stage
            ):
                _unregister_map_output(context)
                affected_stage_by_job |= dict.fromkeys(
                    unaffected_job_ids, stage.stageId
                )
    return list(affected_stage_by_job.values())


def _has_completed_task(context: SparkContext, stage: SparkStageInfo) -> bool:
    """Return whether any task has succeeded. Query the scheduler, as the status tracker lags."""
    scheduler = context._jsc.sc().taskScheduler()
    task_set_manager = scheduler.taskSetManagerForAttempt(
        stage.stageId, stage.currentAttemptId
    )
    return task_set_manager.isDefined() and task_set_manager.get().tasksSuccessful() > 0


def _unregister_map_output(context: SparkContext) -> None:
    spark_env = context._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses()
    for shuffle_id in nlargest(
        _RECENT_SHUFFLES, map(int, shuffle_statuses.keys().mkString(" ").split())
    ):
        if (status_option := shuffle_statuses.get(shuffle_id)).isDefined():
            shuffle_status = status_option.get()
            for map_index in range(0, len(shuffle_status.mapStatuses()), 2):
                shuffle_status.removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()
