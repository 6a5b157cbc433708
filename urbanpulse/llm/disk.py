"""Disk and memory use of operators that take many steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a session setting another value for the steps that run inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let Spark remove the shuffle files of each finished step of ``operator``,
    whose first argument is a DataFrame, at once. Otherwise they stay until the
    driver happens to collect garbage, and many steps fill the disks. Each step
    ends in a checkpoint or a table, so that no later one needs the files."""
    @wraps(operator)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        with setting(documents.sparkSession, _CLEANUP, "true"):
            return operator(documents, *args, **kwargs)

    return run
