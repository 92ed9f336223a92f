"""Tables that are published together: readers see all of a publication or none of it.

The tables of a period are written aside, each under its own name, partitioned by
period end and run. One small commit record then makes them the ones that readers
get. A run that stops earlier leaves nothing that a reader sees, and the next run of
that period writes over it. Publishing a period again adds a run, so readers of the
one before are not disturbed, and no other period is touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "period_end string, run long"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT)


class Publication:
    """One run of publishing a period's tables under ``root``; ``period_end`` is a yyyy-MM-dd label."""

    def __init__(self, spark: SparkSession, root: str, period_end: str):
        self.spark = spark
        self.root = root
        self.period_end = period_end
        self.run = _commits(spark, root).where(F.col("period_end") == period_end).count()

    def write(self, name: str, table: DataFrame) -> None:
        """Writes one table aside. Readers don't see it yet."""
        table.write.mode("overwrite").parquet(_path(self.root, name, self.period_end, self.run))

    def commit(self) -> None:
        """Makes all tables written so far the ones that readers get for the period."""
        record = self.spark.createDataFrame([(self.period_end, self.run)], _COMMIT)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def _path(root: str, name: str, period_end: str, run: int) -> str:
    return f"{root}/{name}/period_end={period_end}/run={run}"


def newest_publication(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named tables of the newest complete publication: the latest period's last run."""
    newest = _commits(spark, root).agg(F.max(F.struct("period_end", "run"))).first()[0]
    if newest is None:
        raise ValueError(f"nothing is published under {root}")
    return [spark.read.parquet(_path(root, name, newest.period_end, newest.run)) for name in names]
