"""Capture the Spark jobs and query plans executed by a block of code."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class SparkActivity:
    """The job count and the physical plan of each executed query."""

    jobs: int = 0
    plans: list[str] = field(default_factory=list)

    def queries_with(self, pattern: str) -> int:
        """Count the physical plans that match the regex ``pattern``."""
        return sum(bool(re.search(pattern, plan)) for plan in self.plans)


@contextmanager
def capture_spark_activity(spark: SparkSession) -> Iterator[SparkActivity]:
    """Yield a :class:`SparkActivity` that is populated when the block exits."""
    sc = spark.sparkContext
    activity = SparkActivity()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        yield activity
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    activity.jobs = len(sc.statusTracker().getJobIdsForGroup(job_group))
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while (
        executions.hasNext()
        and (execution := executions.next()).description() == job_group
    ):
        activity.plans.append(execution.physicalPlanDescription())
