"""Streaming jobs over usage lines arriving as files.

The source is any folder of Parquet files with the usage-line columns
(``line_id, source_file, arrived_at, line``), read with Structured Streaming.
Each job is one streaming query whose ``foreachBatch`` quarantines the
micro-batch's invalid lines and aggregates its valid ones.  The summary and
the per-day totals are additive, so every micro-batch writes only its own
aggregate, as a batch of plain Parquet (:mod:`audiencelens.sources.batches`),
and readers add the batches up; no cross-batch state is kept in the query,
whatever the stream's lifetime.  Source offsets are checkpointed under the job
folder.  A micro-batch that Spark repeats after a stop takes the place of its
first try, so no line is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelens.functions.time import epoch_ms_to_day
from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.reports import day_app_lateness, day_app_totals
from audiencelens.operators.sizing import MAX_BROADCAST_BYTES, estimated_bytes
from audiencelens.operators.store import latest_rows, profile_store_rows
from audiencelens.operators.summary import checked_sum
from audiencelens.operators.weights import attach_weights
from audiencelens.schemas import SCORES, STORE_SCHEMA, USAGE_LINES_SCHEMA
from audiencelens.sources.batches import BATCH, read_batches, write_batches
from audiencelens.sources.usage_log import parse_usage_lines

RUNNING_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("mdn", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("use_count", T.LongType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("last_event_ms", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

DAY_APP_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("late_lines", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StreamFolders:
    """Checkpoint, quarantine and result folders of one streaming job."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/quarantine/usage_lines"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def usage_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming DataFrame of usage lines from Parquet files under ``source``."""
    reader = spark.readStream.schema(USAGE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(
    lines: DataFrame,
    folders: StreamFolders,
    name: str,
    handle,
    available_now: bool,
    timeout_s: float | None,
    processing_time: str | None = None,
):
    """Start the job's one query: drain what is available and stop, or keep running.

    With ``available_now=False`` the query keeps running (every
    ``processing_time``, e.g. ``"1 minute"``, or as fast as data arrives) and
    the started query is returned to the caller.
    """
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", folders.checkpoint(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        finished = query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
        if timeout_s is not None and not finished:
            query.stop()
            raise TimeoutError(f"{name} had input left after {timeout_s} seconds; run it again to go on from there")
    return query


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    write_batches(rows.withColumn(BATCH, F.lit(_batch_name(batch_id))), folder)


def _parse_once(batch: DataFrame, folders: StreamFolders, batch_id: int, *keep: str) -> DataFrame:
    """The micro-batch's lines, parsed and persisted; invalid ones have a ``reason`` and are also set aside."""
    parsed = parse_usage_lines(batch, keep=("line_id", "source_file", *keep)).persist()
    _write(parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason"), folders.rejects, batch_id)
    return parsed


def rejected_lines(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Lines that the stream has set aside so far: ``line_id, source_file, reason``."""
    return read_batches(spark, folders.rejects, REJECT_SCHEMA).drop(BATCH)


def running_summary(spark: SparkSession, folders: StreamFolders, touched_by: int | None = None) -> DataFrame:
    """Aggregates of all micro-batches so far, added up per ``(mdn, app_id)``; see :func:`published_summary`."""
    rows = read_batches(spark, folders.table("usage_summary"), RUNNING_SUMMARY_SCHEMA)
    if touched_by is not None:
        touched = rows.where(F.col(BATCH) == _batch_name(touched_by)).select("mdn").distinct()
        rows = rows.join(touched, "mdn", "left_semi")
    return rows.groupBy("mdn", "app_id").agg(
        F.sum("use_count").alias("use_count"),
        checked_sum("total_duration").alias("total_duration"),
        F.max("last_event_ms").alias("last_event_ms"),
    )


def batch_summary(parsed: DataFrame) -> DataFrame:
    """Aggregate of one micro-batch's valid lines per ``(mdn, app_id)``."""
    return parsed.where(F.col("reason").isNull()).groupBy("mdn", "app_id").agg(
        F.count(F.lit(1)).alias("use_count"),
        checked_sum("duration").alias("total_duration"),
        F.max("event_ms").alias("last_event_ms"),
    )


def published_summary(spark: SparkSession, folders: StreamFolders, touched_by: int | None = None) -> DataFrame:
    """The usage summary as published by the stream so far.

    With ``touched_by``, only that of the subscribers with valid lines in this micro-batch.
    """
    return running_summary(spark, folders, touched_by).select(
        epoch_ms_to_day(F.col("last_event_ms")).alias("day"), "mdn", "app_id", "use_count", "total_duration"
    )


def run_summary_stream(
    spark: SparkSession,
    lines: DataFrame,
    folders: StreamFolders,
    available_now: bool = True,
    timeout_s: float | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Maintain the usage summary from a stream of usage lines.

    Returns the published summary once the available input is drained, or,
    with ``available_now=False``, the running query (read the result with
    :func:`published_summary`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_once(batch, folders, batch_id)
        _write(batch_summary(parsed), folders.table("usage_summary"), batch_id)
        parsed.unpersist()

    query = _run(lines, folders, "usage_summary", handle, available_now, timeout_s, processing_time)
    return published_summary(spark, folders) if available_now else query


def published_day_app_usage(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Totals per day and app as published by the stream so far."""
    rows = read_batches(spark, folders.table("day_app_usage"), DAY_APP_SCHEMA)
    return rows.groupBy("day", "app_id").agg(*(F.sum(c).alias(c) for c in ("events", "total_duration", "late_lines")))


def run_day_app_stream(
    spark: SparkSession,
    lines: DataFrame,
    folders: StreamFolders,
    grace_hours: int = 48,
    available_now: bool = True,
    timeout_s: float | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Per UTC event day and app: on-time lines and duration, late lines counted apart.

    A line is on time when it arrived before its event day's end plus
    ``grace_hours``, a property of the line alone, so a day's on-time totals
    stop changing once arrivals pass its close and the totals never depend on
    batch boundaries.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_once(batch, folders, batch_id, "arrived_at")
        events = parsed.where(F.col("reason").isNull())
        _write(day_app_totals(day_app_lateness(events, grace_hours * 3_600_000)), folders.table("day_app_usage"), batch_id)
        parsed.unpersist()

    query = _run(lines, folders, "day_app_usage", handle, available_now, timeout_s, processing_time)
    return published_day_app_usage(spark, folders) if available_now else query


def run_profile_stream(
    spark: SparkSession,
    lines: DataFrame,
    weights: DataFrame,
    initial_store: DataFrame,
    folders: StreamFolders,
    available_now: bool = True,
    timeout_s: float | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Keep profiles and the keyed store current while usage lines stream in; returns the store.

    After each micro-batch, every subscriber with lines in it gets its profile
    recomputed over all of its lines received so far (same fold and rounding
    as the batch job) and upserted into the store.
    """
    small_weights = estimated_bytes(weights.select("app_id", *SCORES)) <= MAX_BROADCAST_BYTES

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_once(batch, folders, batch_id)
        _write(batch_summary(parsed), folders.table("usage_summary"), batch_id)
        parsed.unpersist()
        touched = published_summary(spark, folders, touched_by=batch_id)
        profiles = build_profiles(attach_weights(touched, weights, with_name=False, broadcast=small_weights))
        _write(profile_store_rows(profiles), folders.table("profile_store"), batch_id)

    query = _run(lines, folders, "profile_refresh", handle, available_now, timeout_s, processing_time)
    return published_store(spark, folders, initial_store) if available_now else query


def published_store(spark: SparkSession, folders: StreamFolders, initial_store: DataFrame) -> DataFrame:
    """The profile store as published by the stream so far: each ``mdn`` as last written, else as in ``initial_store``."""
    return latest_rows(initial_store, read_batches(spark, folders.table("profile_store"), STORE_SCHEMA))
