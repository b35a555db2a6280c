"""Loaders and streams against their DuckDB statements, plus restart and increment laws."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.plans import ingest
from reelrank.plans.common import current_ratings_of, load_sql
from reelrank.sources import loaders, ratings_log
from reelrank.sources.tables import read_film_ratings, read_films, read_members
from reelrank.streaming import ratings as streams
from tests.compare import assert_same, data_dir, duck, rows_of_spark

JOBS = {
    "load_members": ingest.load_members,
    "load_films": ingest.load_films,
    "load_film_ratings": ingest.load_film_ratings,
    "rating_quarantine_summary": ingest.rating_quarantine_summary,
    "rating_stream_upsert": streams.rating_stream_upsert,
    "rating_stream_dedup": streams.rating_stream_dedup,
    "rating_stream_daily_counts": streams.rating_stream_daily_counts,
    "film_rating_stream_stats": streams.film_rating_stream_stats,
}


def _land_in_chunks(folder, n_chunks):
    """Copy the deliveries into arrival-ordered chunk files of a fresh landing folder."""
    table = pq.read_table(f"{folder}/film_ratings.parquet").sort_by("received_at")
    landing = tempfile.mkdtemp(prefix="run-")
    size = -(-table.num_rows // n_chunks)
    paths = []
    for i in range(n_chunks):
        path = f"{landing}/film_ratings_{i:03d}.parquet"
        paths.append((path, table.slice(i * size, size)))
    return landing, paths


def test_upsert_survives_restart(spark):
    folder = data_dir("odd")
    landing, chunks = _land_in_chunks(folder, 4)
    work = tempfile.mkdtemp(prefix="run-")
    members, films = read_members(spark, folder), read_films(spark, folder)
    for i, (path, part) in enumerate(chunks):
        pq.write_table(part, path)
        # Each run stops when it has caught up; the next resumes from the checkpoint.
        q = streams.start_upsert(
            streams.deliveries_stream(spark, f"{landing}/film_ratings_*.parquet"),
            members, films, f"{work}/table", f"{work}/ck", {"availableNow": True},
        )
        q.awaitTermination()
    want = rows_of_spark(current_ratings_of(spark, folder))
    assert rows_of_spark(ratings_log.read_current(spark, f"{work}/table")) == want
    ratings_log.compact(spark, f"{work}/table")
    assert rows_of_spark(ratings_log.read_current(spark, f"{work}/table")) == want


def test_rating_merge_in_increments_equals_one_pass(spark):
    folder = data_dir("odd")
    deliveries = read_film_ratings(spark, folder)
    members, films = read_members(spark, folder), read_films(spark, folder)
    cut = deliveries.selectExpr("percentile_approx(received_at, 0.5) AS t").collect()[0]["t"]
    table = tempfile.mkdtemp(prefix="run-") + "/current"
    loaders.merge_ratings(deliveries.where(deliveries.received_at <= cut), members, films, table)
    merged = loaders.merge_ratings(deliveries.where(deliveries.received_at > cut), members, films, table)
    again = loaders.merge_ratings(deliveries.where(deliveries.received_at > cut), members, films, table)
    once = loaders.merge_ratings(deliveries, members, films, tempfile.mkdtemp(prefix="run-") + "/current")
    assert rows_of_spark(merged) == rows_of_spark(once) == rows_of_spark(again)


def test_dedup_and_daily_counts_survive_restart(spark):
    folder = data_dir("odd")
    landing, chunks = _land_in_chunks(folder, 3)
    work = tempfile.mkdtemp(prefix="run-")
    for path, part in chunks:
        pq.write_table(part, path)
        source = streams.deliveries_stream(spark, f"{landing}/film_ratings_*.parquet")
        q1 = streams.start_dedup(source, f"{work}/events", f"{work}/ck_events", {"availableNow": True})
        q1.awaitTermination()
        q2 = streams.start_daily_counts(
            streams.deliveries_stream(spark, f"{landing}/film_ratings_*.parquet"),
            f"{work}/daily",
            f"{work}/ck_daily",
            {"availableNow": True},
        )
        q2.awaitTermination()
    events = streams.read_events(spark, f"{work}/events")
    con = duck(folder)
    assert_same(events, con, load_sql("rating_stream_dedup"))
    assert_same(streams.read_daily_counts(spark, f"{work}/daily"), con, load_sql("rating_stream_daily_counts"))


def test_streams_take_files_in_any_order(spark):
    """Files that hold ratings spread over the whole time lose none of them, whatever the batches."""
    folder = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="run-")
    read_film_ratings(spark, folder).repartition(4, "user_id").write.parquet(f"{landing}/film_ratings.parquet")
    con = duck(folder)
    for files in (1, 3):
        work = tempfile.mkdtemp(prefix="run-")
        for start, name in ((streams.start_dedup, "events"), (streams.start_daily_counts, "daily")):
            source = streams.deliveries_stream(spark, f"{landing}/film_ratings*.parquet", files)
            start(source, f"{work}/{name}", f"{work}/ck_{name}", {"availableNow": True}).awaitTermination()
        assert_same(streams.read_events(spark, f"{work}/events"), con, load_sql("rating_stream_dedup"))
        assert_same(streams.read_daily_counts(spark, f"{work}/daily"), con, load_sql("rating_stream_daily_counts"))


def test_replayed_batch_stores_events_once(spark):
    """A batch that stopped after writing its events is written again with the same result."""
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="run-")
    deliveries = read_film_ratings(spark, folder)
    for batch_id in (0, 1, 1):
        streams._new_events(deliveries.where(F.col("user_id") % 3 <= batch_id), batch_id, work)
    want = deliveries.where(F.col("user_id") % 3 <= 1).distinct()
    assert rows_of_spark(streams.read_events(spark, work)) == rows_of_spark(want)


def test_repeated_load_adds_no_rows(spark):
    folder = data_dir("odd")
    table = tempfile.mkdtemp(prefix="run-") + "/current"
    inputs = read_film_ratings(spark, folder), read_members(spark, folder), read_films(spark, folder)
    counts = []
    for _ in range(2):
        loaders.merge_ratings(*inputs, table)
        counts.append([spark.read.parquet(f"{table}/{part}").count() for part in ("log", "_quarantine")])
    assert counts[0] == counts[1]


def test_uncommitted_log_batch_is_ignored(spark):
    folder = data_dir("odd")
    deliveries = read_film_ratings(spark, folder)
    members, films = read_members(spark, folder), read_films(spark, folder)
    table = tempfile.mkdtemp(prefix="run-") + "/current"
    want = rows_of_spark(loaders.merge_ratings(deliveries, members, films, table))
    # A made-up rating written like a batch that stopped before its commit marker.
    stray = spark.createDataFrame(
        [(1, 1, 5.0, 4102444800, None)], "user_id long, item_id long, rating double, ts long, received_at timestamp"
    )
    stray.write.parquet(f"{table}/log/batch=7")
    os.remove(f"{table}/log/batch=7/_SUCCESS")
    assert rows_of_spark(loaders.current_table(spark, table)) == want
    assert ratings_log.next_batch_id(spark, table) == 1
