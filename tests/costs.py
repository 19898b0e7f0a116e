"""Collect stage metrics for the Spark jobs triggered by the code under test."""

from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    rows_written: int
    memory_bytes: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return metrics for each stage completed during the call, summed over the stage's tasks."""
    jvm_context = spark.sparkContext._jsc.sc()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    action()
    return [
        StageMetrics(
            stage.numTasks(),
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
            stage.peakExecutionMemory(),
        )
        for stage in takewhile(
            lambda stage: stage.stageId() > previous_stage_id,
            iter_stages_newest_first(),
        )
        if stage.status().toString() == "COMPLETE"
    ]
