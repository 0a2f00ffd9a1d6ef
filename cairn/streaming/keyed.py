"""Run a streaming keyed aggregate into a table of latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a retried batch idempotent.
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")

    return write


def start_table(spark: SparkSession, folder: str, schema) -> None:
    """Give a table of batches its columns, so that it can be read before anything has arrived."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch_id=-1")


def run_to_table(aggregated: DataFrame, folder: str, available_now: bool = True):
    """Start ``aggregated`` (a streaming aggregate) in update mode.

    Each micro-batch writes the keys it changed to ``folder/updates/batch_id=N``; progress
    and state go to ``folder/checkpoint``. With ``available_now`` the query consumes what has
    arrived and stops; otherwise it keeps running and the caller owns the returned query.
    """
    start_table(aggregated.sparkSession, f"{folder}/updates", aggregated.schema)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _newest_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, int] | None:
    """The newest snapshot whose job committed, and the last batch it covers, if any."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(f"{folder}/snapshots")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    for upto in sorted((int(name.removeprefix("upto=")) for name in names if name.startswith("upto=")), reverse=True):
        path = f"{folder}/snapshots/upto={upto}"
        if files.exists(hadoop.Path(f"{path}/_SUCCESS")):
            return spark.read.parquet(path), upto
    return None


def latest(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current table: for every key the values written by the latest batch.

    Reads the newest snapshot (see ``compact``) and only the batches written after it.
    """
    updates = spark.read.parquet(f"{folder}/updates").select(*keys, *values, "batch_id")
    snapshot = _newest_snapshot(spark, folder)
    if snapshot is not None:
        base, upto = snapshot
        updates = updates.where(F.col("batch_id") > upto).unionByName(
            base.select(*keys, *values, F.lit(upto).cast(updates.schema["batch_id"].dataType).alias("batch_id"))
        )
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> int | None:
    """Fold every batch written so far into a snapshot ``folder/snapshots/upto=N``.

    Later reads start from the newest snapshot, so their cost does not grow with the number
    of batches. Batch folders are kept. Returns N, the last batch covered.
    """
    try:
        written = spark.read.parquet(f"{folder}/updates")
    except AnalysisException:
        return None
    upto = written.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    snapshot = _newest_snapshot(spark, folder)
    if snapshot is not None and snapshot[1] >= upto:
        return upto
    current = latest(spark, folder, keys, values)
    current.write.mode("overwrite").parquet(f"{folder}/snapshots/upto={upto}")
    return upto
