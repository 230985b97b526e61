"""Helpers for measuring input and shuffle row counts from Spark metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class TrafficMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    # Maximum across stages of the mean shuffle records written per task.
    rows_shuffled_per_task: float = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Yield row metrics for all stages run inside the block. They are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = TrafficMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In long sessions Spark evicts skipped stages from the status store; they have no rows anyway.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        rows_per_task = stage.shuffleWriteRecords() / max(stage.numTasks(), 1)
        metrics.rows_shuffled_per_task = max(
            metrics.rows_shuffled_per_task, rows_per_task
        )


def get_max_input_rows(df: DataFrame, node_name: str) -> int:
    """Return the maximum input row count across plan nodes named ``node_name``.

    ``df`` must already have been collected.
    """

    def get_children(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(i) for i in range(node.children().size())]

    def count_output_rows(node) -> int:
        for metric in ("numOutputRows", "shuffleRecordsWritten"):
            if node.metrics().contains(metric):
                return node.metrics().apply(metric).value()
        return sum(map(count_output_rows, get_children(node)))

    def get_subtree_max(node) -> int:
        input_rows = (
            sum(map(count_output_rows, get_children(node)))
            if node.nodeName() == node_name
            else 0
        )
        return max([input_rows, *map(get_subtree_max, get_children(node))])

    return get_subtree_max(df._jdf.queryExecution().executedPlan())
