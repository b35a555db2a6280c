"""Structured Streaming over rating deliveries.

Every job reads deliveries with a declared schema from a landing path (a
folder or glob of Parquet files, in any order) and keeps its
progress in a checkpoint folder under the shared checkpoint root, so a stopped
job resumes where it left off. Results are exactly-once: every ``foreachBatch`` writer keys its output by the
batch id and overwrites it, so a batch replayed after a failure rewrites the
same rows instead of adding them again.

Results are read back as batch DataFrames once the stream has caught up
(``trigger(availableNow=True)``); a production deployment runs the same
``start_*`` functions with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.operators.ratings import (
    rating_in_range,
    rejection_reason,
    valid_ratings,
    with_membership_flags,
)
from reelrank.session import fresh_path
from reelrank.sources import ratings_log, versioned
from reelrank.sources.tables import FILM_RATINGS, read_films, read_members

LATE_AFTER = "48 hours"
EVENT_KEY = ["user_id", "item_id", "ts"]


def utc_day(ts: str) -> "F.Column":
    """The UTC calendar day of Unix seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))


def deliveries_stream(spark: SparkSession, landing: str, files_per_batch: int = 200) -> DataFrame:
    """Rating deliveries as a stream, one or more landed files per micro-batch."""
    return (
        spark.readStream.schema(FILM_RATINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def landing_of(data_dir: str) -> str:
    """Delivery files of a table folder: ``film_ratings*.parquet``."""
    return f"{data_dir.rstrip('/')}/film_ratings*.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = versioned.filesystem(spark, path)
    return fs.exists(root)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- current-ratings upsert -------------------------------------------------


def start_upsert(
    stream: DataFrame, members: DataFrame, films: DataFrame, table: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Merge each micro-batch into the current-ratings table (see ``sources.ratings_log``).

    Invalid deliveries go to ``<table>/_quarantine/batch=<id>`` with a reason;
    valid ones, reduced to the latest per pair, to ``<table>/log/batch=<id>``.
    Each batch writes only its own rows, so a batch costs what the batch
    holds, not what the table holds; both writes replace an earlier attempt of
    the same batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged = with_membership_flags(batch, members, films).withColumn("reason", rejection_reason())
        flagged.where(F.col("reason").isNotNull()).select(*ratings_log.COLUMNS, "reason").write.mode(
            "overwrite"
        ).parquet(f"{table}/_quarantine/batch={batch_id}")
        ratings_log.write_batch(flagged.where(F.col("reason").isNull()), table, batch_id, batch.count())
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def rating_stream_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming ingest keeping the current-ratings table up to date across restarts."""
    base = work or fresh_path(spark, "rating_upsert")
    table = f"{base}/current_ratings"
    _run(
        start_upsert(
            deliveries_stream(spark, landing_of(data_dir)),
            read_members(spark, data_dir),
            read_films(spark, data_dir),
            table,
            f"{base}/_checkpoint",
            {"availableNow": True},
        )
    )
    return ratings_log.read_current(spark, table).select(*ratings_log.COLUMNS)


# -- de-duplication ---------------------------------------------------------


def _new_events(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The batch's rating events that no earlier batch holds, written to ``<out>/log/batch=<id>``.

    Copies of an event share ``received_at``, so only stored events of the 30-day periods in which
    the batch's rows were received are looked through.  This needs no order of arrival
    and no state.  A batch replayed after a failure ignores its own first attempt.
    """
    spark = batch.sparkSession
    period = F.floor(F.unix_seconds("received_at") / (86400 * 30)).cast("int")
    events = batch.dropDuplicates(EVENT_KEY).withColumn("period", period)
    before = [b for b in ratings_log.committed_batches(spark, out) if b < batch_id]
    if before:
        periods = [r[0] for r in events.select("period").distinct().collect()]  # one value for each 30 days
        stored = _stored_events(spark, out, before).where(F.col("period").isin(periods))
        events = events.join(stored.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    path = f"{out}/log/batch={batch_id}"
    events.select(*ratings_log.COLUMNS, "period").repartition("period").write.mode("overwrite").partitionBy("period").parquet(path)
    return _stored_events(spark, out, [batch_id]).select(*ratings_log.COLUMNS)


def _stored_events(spark: SparkSession, out: str, batches: list[int]) -> DataFrame:
    schema = f"{ratings_log.LOG_SCHEMA}, period int"
    return spark.read.schema(schema).option("basePath", f"{out}/log").parquet(*[f"{out}/log/batch={b}" for b in batches])


def start_dedup(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Store each rating event of the stream once (see ``read_events``)."""
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: _new_events(batch, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """All events stored so far."""
    batches = ratings_log.committed_batches(spark, out)
    if not batches:
        return spark.createDataFrame([], FILM_RATINGS)
    return _stored_events(spark, out, batches).select(*ratings_log.COLUMNS)


def rating_stream_dedup(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming de-duplication of repeated deliveries; each event stored once."""
    base = work or fresh_path(spark, "rating_dedup")
    _run(start_dedup(deliveries_stream(spark, landing_of(data_dir)), base, f"{base}/_checkpoint", {"availableNow": True}))
    return read_events(spark, base)


# -- daily counts by event time ----------------------------------------------


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Per (film, UTC day of ts) partial counts and sums of on-time ratings.

    Rows arriving more than 48 hours after ``ts`` go to ``<out>/late``.  Each
    batch's partial aggregates go to ``<out>/partials/batch=<id>``; the daily
    table is their sum.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _new_events(batch, batch_id, f"{out}/events").withColumn("rated_at", F.timestamp_seconds("ts")).persist()
        late = F.col("received_at") > F.col("rated_at") + F.expr(f"INTERVAL {LATE_AFTER}")
        batch.where(late).drop("rated_at").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        (
            batch.where(~late)
            .groupBy("item_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
            .write.mode("overwrite")
            .parquet(f"{out}/partials/batch={batch_id}")
        )
        batch.unpersist()

    return (
        stream.where(rating_in_range()).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    schema = "item_id bigint, day date, n bigint, s double, batch int"
    if not _exists(spark, f"{out}/partials"):
        return spark.createDataFrame([], "item_id bigint, day date, n_ratings bigint, mean_rating double")
    parts = spark.read.schema(schema).parquet(f"{out}/partials")
    return parts.groupBy("item_id", "day").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )


def rating_stream_daily_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-film daily counts and means by event time; very late rows set aside."""
    base = work or fresh_path(spark, "rating_daily")
    _run(
        start_daily_counts(
            deliveries_stream(spark, landing_of(data_dir)), base, f"{base}/_checkpoint", {"availableNow": True}
        )
    )
    return read_daily_counts(spark, base)


# -- per-film statistics over current ratings --------------------------------

STATE_BUCKETS = 1024

BUCKET_STATE = T.StructType(
    [
        T.StructField("user_id", T.ArrayType(T.LongType())),
        T.StructField("item_id", T.ArrayType(T.LongType())),
        T.StructField("ts", T.ArrayType(T.LongType())),
        T.StructField("received_us", T.ArrayType(T.LongType())),
        T.StructField("rating", T.ArrayType(T.DoubleType())),
    ]
)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("d_n", T.LongType()),
        T.StructField("d_sum", T.DoubleType()),
    ]
)
_PAIR = ["user_id", "item_id"]
_FIELDS = ["user_id", "item_id", "ts", "received_us", "rating"]


def _latest(frame: pd.DataFrame) -> pd.DataFrame:
    ordered = frame.sort_values(["ts", "received_us"], kind="stable")
    return ordered.drop_duplicates(_PAIR, keep="last")


def _bucket_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one bucket's new deliveries into its pairs' current ratings.

    The state holds, for every (member, film) pair hashed to this bucket, its
    current (ts, received_at, rating).  A delivery replaces it only when it is
    newer; each replacement or new pair yields a change of the film's count
    and rating sum, pre-summed per film before it leaves the group.
    """
    new = _latest(pd.concat(list(batches), ignore_index=True)[_FIELDS])
    if state.exists:
        arrays = state.get
        old = pd.DataFrame({name: list(arrays[i]) for i, name in enumerate(_FIELDS)})
    else:
        old = pd.DataFrame({name: pd.Series(dtype="int64") for name in _FIELDS[:-1]} | {"rating": pd.Series(dtype="float64")})
    both = new.merge(old, on=_PAIR, how="left", suffixes=("", "_old"))
    seen = both["ts_old"].notna()
    newer = ~seen | (both["ts"] > both["ts_old"]) | (
        (both["ts"] == both["ts_old"]) & (both["received_us"] > both["received_us_old"])
    )
    changed = both[newer]
    if len(changed) == 0:
        return
    d_n = (~changed["ts_old"].notna()).astype("int64")
    d_sum = changed["rating"] - changed["rating_old"].fillna(0.0)
    merged = pd.concat([old, changed[_FIELDS]], ignore_index=True).drop_duplicates(_PAIR, keep="last")
    state.update(tuple(merged[name].tolist() for name in _FIELDS))
    deltas = pd.DataFrame({"item_id": changed["item_id"].to_numpy(), "d_n": d_n.to_numpy(), "d_sum": d_sum.to_numpy()})
    yield deltas.groupby("item_id", as_index=False).agg(d_n=("d_n", "sum"), d_sum=("d_sum", "sum"))


def start_film_stats(
    stream: DataFrame,
    members: DataFrame,
    films: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Per-film count and rating sum over current ratings, as per-batch deltas.

    State is keyed by a hash bucket of the (member, film) pair, so a film
    rated by a large share of members spreads over every bucket, and a batch
    costs one vectorised pandas call per touched bucket rather than one per
    pair.  ``buckets`` should grow with the number of pairs (a few thousand
    pairs per bucket keeps each state value small).  Each batch's deltas are
    pre-summed per film and written under ``<out>/deltas/batch=<id>``.
    """
    valid = valid_ratings(stream, members, films).select(
        "user_id",
        "item_id",
        "ts",
        F.unix_micros("received_at").alias("received_us"),
        F.col("rating").cast("double").alias("rating"),
        F.pmod(F.xxhash64("user_id", "item_id"), F.lit(buckets)).alias("bucket"),
    )
    deltas = valid.groupBy("bucket").applyInPandasWithState(
        _bucket_deltas,
        outputStructType=DELTA_SCHEMA,
        stateStructType=BUCKET_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("item_id")
            .agg(F.sum("d_n").alias("d_n"), F.sum("d_sum").alias("d_sum"))
            .write.mode("overwrite")
            .parquet(f"{out}/deltas/batch={batch_id}")
        )

    return (
        deltas.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_film_stats(spark: SparkSession, out: str) -> DataFrame:
    schema = "item_id bigint, d_n bigint, d_sum double, batch int"
    if not _exists(spark, f"{out}/deltas"):
        return spark.createDataFrame([], "item_id bigint, n_ratings bigint, mean_rating double")
    parts = spark.read.schema(schema).parquet(f"{out}/deltas")
    agg = parts.groupBy("item_id").agg(F.sum("d_n").alias("n_ratings"), F.sum("d_sum").alias("_s"))
    return agg.where(F.col("n_ratings") > 0).select(
        "item_id", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("mean_rating")
    )


def film_rating_stream_stats(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming per-film count and mean rating where re-ratings replace earlier ones."""
    base = work or fresh_path(spark, "film_stats")
    _run(
        start_film_stats(
            deliveries_stream(spark, landing_of(data_dir)),
            read_members(spark, data_dir),
            read_films(spark, data_dir),
            base,
            f"{base}/_checkpoint",
            {"availableNow": True},
        )
    )
    return read_film_stats(spark, base)
