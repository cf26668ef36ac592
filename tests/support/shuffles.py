"""Collect shuffle write metrics for Spark actions."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle rows written per stage and total shuffle bytes written."""

    rows: list[int] = field(default_factory=list)
    bytes: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle writes within a ``with`` block. The metrics are populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ShuffleMetrics()

    def iter_stages_latest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_latest_first()), -1
    )
    yield metrics
    for stage in iter_stages_latest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows.append(stage.shuffleWriteRecords())
        metrics.bytes += stage.shuffleWriteBytes()
