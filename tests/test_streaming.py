"""Streaming jobs end equal to their batch versions, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cairn.plans import climate, words
from cairn.streaming import jobs
from tests.oracle import rows


def _land(df, folder, parts):
    # deliver the table as several files, in loaded order when there is such a column
    df.repartition(parts).write.mode("append").parquet(folder)


def test_word_count_across_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    corpus = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    first, second = corpus.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, 3)
    state = os.path.join(scratch, "state")
    stream = jobs.stream_table(spark, landing, jobs.CORPUS_SCHEMA)
    jobs.maintain_word_count(stream, state)
    _land(second, landing, 2)
    stream = jobs.stream_table(spark, landing, jobs.CORPUS_SCHEMA)
    result = jobs.maintain_word_count(stream, state)
    assert rows(result) == rows(words.word_count(spark, sf001))


def test_station_means_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    for day in range(3):
        part = lines.where(F.dayofmonth("loaded_at") % 3 == day)
        _land(part, landing, 2)
    stream = jobs.stream_table(spark, landing, jobs.WEATHER_SCHEMA, files_per_batch=2)
    result = jobs.maintain_station_means(stream, os.path.join(scratch, "state"))
    assert rows(result) == rows(climate.station_means(spark, sf001))


def test_registered_streams(spark, sf001):
    assert rows(jobs.streaming_yearly_means(spark, sf001)) == rows(climate.station_yearly_means(spark, sf001))
    assert rows(jobs.streaming_station_means(spark, sf001)) == rows(climate.station_means(spark, sf001))


def test_link_graph_stream_across_restart(spark, sf001, scratch):
    from cairn.plans import links

    landing = os.path.join(scratch, "landing")
    dump = spark.read.parquet(f"{sf001}/wiki_dump.parquet")
    first, second = dump.randomSplit([0.5, 0.5], seed=11)
    _land(first, landing, 2)
    state = os.path.join(scratch, "state")
    jobs.maintain_link_graph(jobs.stream_table(spark, landing, jobs.DUMP_SCHEMA), state)
    _land(second, landing, 2)
    result = jobs.maintain_link_graph(jobs.stream_table(spark, landing, jobs.DUMP_SCHEMA), state)
    assert rows(result) == rows(links.adjacency(spark, sf001))
    bad = spark.read.parquet(os.path.join(state, "quarantine")).count()
    assert bad == links.malformed_pages(spark, sf001).count()


def test_snapshot_then_new_batches(spark, scratch):
    from cairn.streaming.keyed import compact, latest

    folder = os.path.join(scratch, "table")
    rows = [("a", 1, 0), ("b", 2, 0), ("a", 3, 1)]
    for key, value, batch in rows:
        spark.createDataFrame([(key, value)], "k string, v bigint").write.mode("append").parquet(
            f"{folder}/updates/batch_id={batch}"
        )
    assert compact(spark, folder, ["k"], ["v"]) == 1
    spark.createDataFrame([("b", 5)], "k string, v bigint").write.parquet(f"{folder}/updates/batch_id=2")
    got = {r.k: r.v for r in latest(spark, folder, ["k"], ["v"]).collect()}
    assert got == {"a": 3, "b": 5}


def test_tables_stored_as_folders_and_empty_tables(spark, sf0001, scratch):
    from cairn.plans import links

    jobs_of = {
        "corpus_lines": [(jobs.streaming_word_count, words.word_count)],
        "weather_lines": [(jobs.streaming_station_means, climate.station_means), (jobs.streaming_yearly_means, climate.station_yearly_means)],
        "wiki_dump": [(jobs.streaming_link_graph, links.adjacency)],
    }
    for table, pairs in jobs_of.items():
        whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
        whole.repartition(3).write.parquet(f"{scratch}/parts/{table}.parquet")
        whole.limit(0).write.parquet(f"{scratch}/none/{table}.parquet")
        for stream, batch in pairs:
            assert rows(stream(spark, f"{scratch}/parts")) == rows(batch(spark, sf0001))
            assert stream(spark, f"{scratch}/none").collect() == []


def test_a_backlog_of_many_files_is_read_in_one_batch(spark, scratch):
    lines = spark.createDataFrame([("f", i, f"word{i % 3}") for i in range(30)], jobs.CORPUS_SCHEMA)
    _land(lines, f"{scratch}/landing", 5)
    found = jobs.maintain_word_count(jobs.stream_table(spark, f"{scratch}/landing", jobs.CORPUS_SCHEMA), f"{scratch}/state")
    assert rows(found) == [("word0", 10), ("word1", 10), ("word2", 10)]
    batches = [name for name in os.listdir(f"{scratch}/state/checkpoint/offsets") if name.isdigit()]
    assert batches == ["0"]
