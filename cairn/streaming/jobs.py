"""Streaming station means, yearly means, word counts and link graph.

Sources are read with the file stream source, so files added to a landing folder are picked up
as they arrive. No watermark is set: a late row always updates its key, and the state kept is
one row per key (station, station-year or word), not per input row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import climate, linkgraph, rank_updates, words
from cairn.session import state_folder, table_path
from cairn.sources.weather import temperature_readings
from cairn.streaming.keyed import compact, latest, run_to_table, start_table

WEATHER_SCHEMA = "file_name string, line_no bigint, line string, loaded_at timestamp"
CORPUS_SCHEMA = "file_name string, line_no bigint, line string"


# Every batch costs a look at the whole state, so a backlog is read in few large ones.
BATCH_BYTES = 8 * 1024**3


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The parquet files at ``path``, one file or a folder of them, as an unbounded stream.

    A batch takes all files that have arrived, up to ``BATCH_BYTES``, or ``files_per_batch`` of them if that is given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    return reader.option("recursiveFileLookup", "true").parquet(path)  # without it a single file is refused


def station_totals_stream(lines: DataFrame, *keys: str) -> DataFrame:
    """Streaming sums and counts per key over arriving weather lines."""
    temps = climate.split_elements(
        climate.drop_invalid(temperature_readings(lines.select("line"))), "station", "obs_date"
    )
    if "year" in keys:
        temps = climate.with_year(temps)
    return climate.totals(temps, *keys)


def maintain_station_means(lines: DataFrame, folder: str, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Consume ``lines`` into ``folder`` and return the current means per key."""
    run_to_table(station_totals_stream(lines, *keys), folder)
    compact(lines.sparkSession, folder, list(keys), list(climate.TOTAL_COLUMNS))
    current = latest(lines.sparkSession, folder, list(keys), list(climate.TOTAL_COLUMNS))
    return climate.means_from_totals(current, *keys)


def streaming_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Station means kept current while weather lines arrive."""
    lines = stream_table(spark, table_path(folder, "weather_lines"), WEATHER_SCHEMA)
    return maintain_station_means(lines, state_folder(spark, "streaming_station_means"))


def streaming_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly station means kept current; late lines still update their own year."""
    lines = stream_table(spark, table_path(folder, "weather_lines"), WEATHER_SCHEMA)
    means = maintain_station_means(lines, state_folder(spark, "streaming_yearly_means"), ("station", "year"))
    return means.select("station", F.col("year").cast("int").alias("year"), "mean_tmin", "mean_tmax")


def maintain_word_count(lines: DataFrame, folder: str) -> DataFrame:
    """Consume text ``lines`` into ``folder`` and return the current word counts."""
    run_to_table(words.word_count(words.tokens(lines.select("line"))), folder)
    compact(lines.sparkSession, folder, ["word"], ["count"])
    return latest(lines.sparkSession, folder, ["word"], ["count"])


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept current while text lines arrive."""
    lines = stream_table(spark, table_path(folder, "corpus_lines"), CORPUS_SCHEMA)
    return maintain_word_count(lines, state_folder(spark, "streaming_word_count"))


DUMP_SCHEMA = "file_name string, line string"


def _save_records(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Parse a batch of dump lines once; save its records, and the discarded lines with their reason."""
    classified = linkgraph.classify(batch.select("file_name", "line")).persist()
    try:
        kept = linkgraph.with_targets(classified.where(F.col("reason").isNull()))
        kept.write.mode("overwrite").parquet(f"{folder}/records/batch_id={batch_id}")
        bad = linkgraph.quarantine(classified)
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
    finally:
        classified.unpersist()


def _consume(lines: DataFrame, folder: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand all lines that have arrived to ``write``, batch by batch, from the saved progress on."""
    start_table(lines.sparkSession, f"{folder}/records", "page string, targets array<string>")
    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def maintain_link_graph(lines: DataFrame, folder: str) -> DataFrame:
    """Consume dump ``lines`` into ``folder`` and return the current adjacency lists.

    Each micro-batch writes the kept records to ``folder/records/batch_id=N`` and the discarded lines to
    ``folder/quarantine/batch_id=N``; a retried batch overwrites its own folders, so nothing is lost or repeated. The
    adjacency lists merge the records of a page across batches.
    """
    _consume(lines, folder, lambda batch, batch_id: _save_records(batch, batch_id, folder))
    return linkgraph.adjacency(lines.sparkSession.read.parquet(f"{folder}/records").select("page", "targets"))


def maintain_ranks(lines: DataFrame, folder: str, alpha: float = 0.15) -> DataFrame:
    """Consume dump ``lines`` into ``folder`` and return the current page ranks, ``(id, rank)``.

    After each micro-batch the ranks settle again, from those of the batch before; only pages whose rank still changes
    take part. Like its records, a batch's values lie in a folder of its own, ``folder/values/batch_id=N``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _save_records(batch, batch_id, folder)
        spark = batch.sparkSession
        records = spark.read.parquet(f"{folder}/records").where(F.col("batch_id") <= batch_id).select("page", "targets")
        values = rank_updates.settle(linkgraph.vertices(records), linkgraph.edges(records), _values(spark, folder, batch_id), alpha)
        values.write.mode("overwrite").parquet(f"{folder}/values/batch_id={batch_id}")

    start_table(lines.sparkSession, f"{folder}/values", "id string, value double")
    _consume(lines, folder, write)
    return rank_updates.ranks(_values(lines.sparkSession, folder))


def _values(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The values of the last batch, or of the last one before ``before``."""
    values = spark.read.parquet(f"{folder}/values")
    if before is not None:
        values = values.where(F.col("batch_id") < before)
    newest = values.agg(F.max("batch_id")).first()[0]
    return values.where(F.col("batch_id") == F.lit(newest)).select("id", "value")


def streaming_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Page ranks kept current while dump lines arrive."""
    lines = stream_table(spark, table_path(folder, "wiki_dump"), DUMP_SCHEMA)
    return maintain_ranks(lines, state_folder(spark, "streaming_ranks"))


def streaming_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lists kept current while dump lines arrive."""
    lines = stream_table(spark, table_path(folder, "wiki_dump"), DUMP_SCHEMA)
    return maintain_link_graph(lines, state_folder(spark, "streaming_link_graph"))
