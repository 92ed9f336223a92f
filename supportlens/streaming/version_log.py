"""Appending ticket records from landed pages to a version log exactly once.

Replayed pages, pages fetched twice and restarts must not duplicate a record.
Each micro-batch keeps, per distinct record, its earliest arrival, drops the
records the log already holds, and writes the rest to a folder named by the
batch id, replacing that folder on a retry. Records are the same when the SHA-256
of their fields is. The log's digests are kept beside it, partitioned by their
first digit: a batch reads only the partitions its own records fall into, and never the
log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.operators.latest import ARRIVAL
from supportlens.schemas import EXPORT_PAGE, TICKET
from supportlens.sources.pages import page_tickets
from supportlens.streaming.state import KeyedState

FIELDS = [f.name for f in TICKET.fields]
KEY = ["prefix", "digest"]
_DIGESTS = "prefix string, digest binary, updated_at string, page_seq long, page_pos int"


def first_arrivals(records: DataFrame) -> DataFrame:
    """One row per distinct record, at its earliest (page_seq, page_pos), with its digest and the digest's first digit."""
    digest = F.sha2(F.to_json(F.struct(*FIELDS)), 256)
    keyed = records.withColumns({"prefix": F.left(digest, F.lit(1)), "digest": F.unhex(digest)})
    order = F.row_number().over(Window.partitionBy(*KEY).orderBy(*ARRIVAL))
    return keyed.withColumn("__arrival", order).where(F.col("__arrival") == 1).drop("__arrival")


def digest_index(spark: SparkSession, checkpoint_dir: str) -> KeyedState:
    """The digests of a log's records."""
    return KeyedState(spark, f"{checkpoint_dir}/digests", {"records": KEY}, "prefix", _DIGESTS)


def append_page_tickets(
    spark: SparkSession, pages_path: str, log_dir: str, checkpoint_dir: str, pages_per_batch: int = 1000
) -> DataFrame:
    """Appends every ticket record of the pages landed under ``pages_path`` to the log once.

    ``checkpoint_dir`` holds the stream's progress and the digests of the log's records.
    """
    known = digest_index(spark, checkpoint_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        records = first_arrivals(page_tickets(batch)).persist()
        try:
            new = records
            before = known.committed(before=batch_id)
            if before is not None:
                prefixes = [r.prefix for r in records.select("prefix").distinct().collect()]
                held = known.read(before)["records"].where(F.col("prefix").isin(prefixes))
                new = records.join(held, KEY, "left_anti")
            arrival = [F.col(c).alias(f"first_{c}") for c in ARRIVAL]
            new.select(*arrival, *FIELDS).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
            known.merge(batch_id, {"records": new.select(*KEY, "updated_at", *ARRIVAL)})
        finally:
            records.unpersist()

    query = (
        spark.readStream.schema(EXPORT_PAGE)
        .option("maxFilesPerTrigger", pages_per_batch)
        .parquet(pages_path)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(log_dir).drop("batch")
