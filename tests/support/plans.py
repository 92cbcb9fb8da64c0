"""Helpers for inspecting the physical plans executed by a job."""

from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final plan of every query executed in the block."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(0).collect()
    baseline_id = get_executions().last().executionId()
    plans = []
    yield plans
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(
            execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        )


def count_listed_files(spark):
    """Return the cumulative number of data files Spark has discovered while listing directories for scans."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def find_scans(plans, path):
    """Return the FileScan lines in ``plans`` that contain ``path``."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and path in line
    ]


def find_writes(plans, path):
    return [
        plan
        for plan in plans
        for line in plan.splitlines()
        if "InsertIntoHadoopFs" in line and path in line
    ]
