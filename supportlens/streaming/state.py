"""Versioned state of a stream: the newest version per key of one or more logs.

Structured Streaming cannot rank rows of a stream, so the newest-version rule
is applied inside ``foreachBatch``: state and batch are unioned and reduced
with the same ``latest_per_key`` the batch jobs use. Because that reduction is
a maximum, the result does not depend on how the input was split into
batches.

Each micro-batch writes the newest version per key among its own records into
a folder of its own, and then records the batch in a small commit table there. Reading the state reduces the last whole version and the batches since;
every ``MERGE_EVERY`` batches, one writes a whole version again. A batch always
starts from the committed ones with a lower id, so a retried batch (after a
crash, a lost executor or a restart) rewrites its folder instead of applying
its records twice.

There are ``SLOTS`` folders, and batches take them in turn. A batch writes over one
that is older than the last whole version, which no reader or restart needs, so
the state on disk stays bounded however many batches there were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators.latest import latest_per_key

SEED_VERSION = -1
#: Batches between whole versions of the state.
MERGE_EVERY = 20
#: Folders for versions: those that a read needs, and as many again for tables that readers still hold.
SLOTS = 2 * (MERGE_EVERY + 2)
_COMMIT = "version long, whole boolean"


class KeyedState:
    """Newest version per key of named record logs, kept as versioned Parquet tables.

    ``keys`` maps each table name to its key column or columns. Versions count up by one.
    With ``partition_by``, one of the key columns, a filter on it reads only its folders;
    the tables' ``schema`` then has to be given, as such a table without rows has no file to tell it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: dict[str, str | list[str]],
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.keys = dict(keys)
        self.partition_by = [partition_by] if partition_by else []
        self.schema = schema

    def table_path(self, version: int, name: str) -> str:
        return f"{self.root}/slot-{version % SLOTS}/{name}"

    def _committed(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT).parquet(f"{self.root}/slot-*/commit")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest below ``before``."""
        commits = self._committed()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).first()[0]

    def _parts(self, version: int) -> list[int]:
        """The last whole version up to ``version`` and the committed ones after it."""
        commits = self._committed().where(F.col("version") <= version)
        whole = commits.where("whole").agg(F.max("version")).first()[0]
        return sorted(r.version for r in commits.where(F.col("version") >= whole).distinct().collect())

    def read(self, version: int) -> dict[str, DataFrame]:
        return self._read(self._parts(version))

    def _read(self, parts: list[int]) -> dict[str, DataFrame]:
        tables = {}
        for name, key in self.keys.items():
            reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
            table = reduce(DataFrame.unionByName, [reader.parquet(self.table_path(part, name)) for part in parts])
            tables[name] = table if len(parts) == 1 else latest_per_key(table, key)
        return tables

    def write(self, version: int, tables: dict[str, DataFrame], whole: bool = True) -> None:
        """Writes every table of a version, then commits the version."""
        for name, df in tables.items():
            df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.table_path(version, name))
        commit = self.spark.createDataFrame([(version, whole)], _COMMIT).coalesce(1)
        commit.write.mode("overwrite").parquet(self.table_path(version, "commit"))

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Starts the state from full logs, unless a version is already committed."""
        if self.committed() is None:
            self.write(SEED_VERSION, {n: latest_per_key(df, self.keys[n]) for n, df in tables.items()})

    def merge(self, version: int, batch: dict[str, DataFrame]) -> None:
        """Commits ``version``: the committed state before it with the batch's records folded in."""
        previous = self.committed(before=version)
        parts = [] if previous is None else self._parts(previous)
        whole = not parts or len(parts) > MERGE_EVERY
        before = self._read(parts) if parts and whole else {}
        newest = {}
        for name, key in self.keys.items():
            records = batch[name]
            if before:
                records = before[name].unionByName(records.select(*before[name].columns))
            newest[name] = latest_per_key(records, key)
        self.write(version, newest, whole)

    def current(self) -> dict[str, DataFrame]:
        """Tables of the newest committed version."""
        version = self.committed()
        if version is None:
            raise ValueError(f"no committed state under {self.root}")
        return self.read(version)
