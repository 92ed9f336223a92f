"""Writing snapshots and report tables.

Snapshots go to Parquet with nested values intact; the CSV export turns
structs and arrays into JSON text, which CSV cannot hold otherwise. Report
tables are partitioned by period end and written with dynamic partition
overwrite, so a rerun of one period replaces only that period's folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting: quotes doubled, fields with separators or line breaks quoted.
# Outer spaces belong to the text.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Saves a table as Parquet, replacing any earlier one at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Struct, array and map columns as JSON text; other columns unchanged."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Saves a table as a CSV folder with a header, replacing earlier output."""
    (
        nested_as_json(df)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder read back with its header and every column as text."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str, partitions: Sequence[str]) -> None:
    """Replaces the named partitions of a folder by the rows of ``df``, which holds no others.

    A partition without rows ends up as an empty table, so rows of an earlier run go too.
    """
    df = df.persist()
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(path)
        )
        held = {str(r[0]) for r in df.select(partition_column).distinct().collect()}
        for partition in set(partitions) - held:
            empty = df.drop(partition_column).limit(0)
            empty.write.mode("overwrite").parquet(f"{path}/{partition_column}={partition}")
    finally:
        df.unpersist()
