"""A current user directory kept from the user log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.schemas import USER_LOG
from supportlens.streaming.state import KeyedState


def user_directory(spark: SparkSession, users_path: str, work_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Newest version of every user id, folding in every user log file landed under ``users_path``.

    Versions that arrive after a newer one lose, whatever the batch split; a
    stop and restart resumes from the checkpoint under ``work_dir``.
    """
    state = KeyedState(spark, f"{work_dir}/state", {"users": "id"})

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch_id, {"users": batch})

    query = (
        spark.readStream.schema(USER_LOG)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(users_path)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if state.committed() is None:
        return spark.createDataFrame([], USER_LOG)
    return state.current()["users"]
