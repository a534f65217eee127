"""Count rows read by Parquet scans using Spark SQL metrics."""

from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def rows_read(spark, *marks: str) -> Iterator[list[int]]:
    """Record the row count of each executed Parquet scan whose description contains every string in `marks`.

    The yielded list is only populated when the context exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    to_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    yield row_counts
    for execution_id in range(start_id, get_latest_execution_id()):
        if status_store.execution(execution_id).isEmpty():
            continue
        metric_values = status_store.executionMetrics(execution_id).mkString(
            "|", "|", "|"
        )
        for node in to_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and all(
                substring in node.desc() for substring in marks
            ):
                (rows_metric,) = (
                    metric
                    for metric in to_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                if count := metric_values.partition(
                    f"|{rows_metric.accumulatorId()} -> "
                )[2].partition("|")[0]:
                    row_counts.append(int(count.replace(",", "")))
