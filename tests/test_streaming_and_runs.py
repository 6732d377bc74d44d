"""Streaming jobs and batch runs: same result as one batch job, and restarts neither lose nor repeat.

Usage rows are made up for the test; they span three arrival days and include
invalid lines, repeated lines and a late line.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.reports import day_app_lateness, day_app_totals
from audiencelens.operators.store import profile_store_rows, upsert_store
from audiencelens.operators.summary import summarize_usage
from audiencelens.operators.weights import attach_weights
from audiencelens.plans.runs import (
    RunFolders,
    daily_batch_upsert,
    lines_of_arrival_day,
    merge_daily_summaries,
    run_profiling,
    store_as_of,
    store_versions,
)
from audiencelens.schemas import SCORES, STORE_SCHEMA, USAGE_LINES_SCHEMA
from audiencelens.sources.app_weights import current_weights
from audiencelens.sources.batches import read_batches
from audiencelens.sources.usage_log import project_usage_fields
from audiencelens.streaming.jobs import (
    StreamFolders,
    rejected_lines,
    run_day_app_stream,
    run_profile_stream,
    run_summary_stream,
    usage_line_stream,
)
from tests.helpers import rows_of, usage_line, weight_frame

UTC = dt.timezone.utc
DAY = 86_400_000
T0 = 1709251200000  # 2024-03-01 00:00 UTC

WEIGHTS = ["10|A|0.8|0.2|0.1|0.4|0.3|0.1|0.1", "9|B|0.3|0.7|0.2|0.2|0.2|0.2|0.2", "95|C|3|1|0|0|0|0|0"]


def _rows():
    rows = []
    n = 0
    for day in range(3):
        arrived = dt.datetime(2024, 3, 1 + day, 12, tzinfo=UTC)
        for i in range(12):
            mdn = ["m1", "m2", "m3", "", "m4 "][i % 5]
            app = ["10", "9", "95", "404", ""][(i + day) % 5]
            line = usage_line(mdn, T0 + day * DAY + i * 1000, i + day, app)
            rows.append((n, f"gw001-2024030{1 + day}12.dat", arrived, line))
            n += 1
        rows.append((n, "gw002.dat", arrived, "short|line"))
        n += 1
        rows.append((n, "gw002.dat", arrived, usage_line("m1", "bad", 3, "10")))
        n += 1
    # a repeated line and a line arriving five days late
    rows.append((n, "gw003.dat", dt.datetime(2024, 3, 3, 18, tzinfo=UTC), rows[0][3]))
    rows.append((n + 1, "gw003.dat", dt.datetime(2024, 3, 6, 1, tzinfo=UTC), usage_line("m2", T0, 7, "9")))
    return rows


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(_rows(), USAGE_LINES_SCHEMA)


@pytest.fixture()
def weights(spark):
    return current_weights(weight_frame(spark, WEIGHTS))


def _batch_summary(lines):
    return summarize_usage(project_usage_fields(lines, keep=()))


def _write_stream_files(spark, lines, folder, parts):
    bounds = [int(i * 44 / parts) for i in range(parts + 1)]
    for lo, hi in zip(bounds, bounds[1:]):
        lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_summary_stream_equals_batch_and_survives_restart(spark, lines, scratch):
    source = os.path.join(scratch, "source")
    _write_stream_files(spark, lines.where("line_id < 30"), source, 2)
    folders = StreamFolders(os.path.join(scratch, "job"))
    run_summary_stream(spark, usage_line_stream(spark, source), folders)
    # stop, more files arrive, start again with the same folders
    _write_stream_files(spark, lines.where("line_id >= 30"), source, 2)
    result = run_summary_stream(spark, usage_line_stream(spark, source), folders)
    assert rows_of(result) == rows_of(_batch_summary(lines))
    # a run with nothing new changes nothing
    again = run_summary_stream(spark, usage_line_stream(spark, source), folders)
    assert rows_of(again) == rows_of(result)
    assert rejected_lines(spark, folders).count() == 6


def test_day_app_stream_equals_batch(spark, lines, scratch):
    source = os.path.join(scratch, "source")
    _write_stream_files(spark, lines, source, 4)
    result = run_day_app_stream(spark, usage_line_stream(spark, source), StreamFolders(os.path.join(scratch, "job")))
    batch = day_app_totals(day_app_lateness(project_usage_fields(lines, keep=("arrived_at",))))
    assert rows_of(result) == rows_of(batch.select("day", "app_id", "events", "total_duration", "late_lines"))
    assert result.agg(F.sum("late_lines")).first()[0] == 1


def test_profile_stream_store_equals_batch_upsert(spark, lines, weights, scratch):
    source = os.path.join(scratch, "source")
    _write_stream_files(spark, lines, source, 3)
    initial = spark.createDataFrame([("m1", "1.0", "0.0", "1.0", "0", "0", "0", "0"), ("z9", "", "1", "1", "1", "1", "1", "1")], STORE_SCHEMA)
    folders = StreamFolders(os.path.join(scratch, "job"))
    result = run_profile_stream(spark, usage_line_stream(spark, source), weights, initial, folders)
    expected = upsert_store(initial, profile_store_rows(build_profiles(attach_weights(_batch_summary(lines), weights))))
    assert rows_of(result.select("mdn", *SCORES)) == rows_of(expected)


def test_summary_of_touched_subscribers_covers_all_their_lines(spark, lines, scratch):
    from audiencelens.streaming.jobs import published_summary

    source = os.path.join(scratch, "source")
    _write_stream_files(spark, lines.where("line_id < 43"), source, 1)
    _write_stream_files(spark, lines.where("line_id >= 43"), source, 1)
    folders = StreamFolders(os.path.join(scratch, "job"))
    run_summary_stream(spark, usage_line_stream(spark, source), folders)
    # Only m2 has a line in the second micro-batch.
    found = published_summary(spark, folders, touched_by=1)
    assert rows_of(found) == rows_of(_batch_summary(lines).where("mdn = 'm2'"))


def test_full_run_twice_gives_same_outputs(spark, lines, scratch):
    wl = weight_frame(spark, WEIGHTS + ["short|line"])
    initial = spark.createDataFrame([("m1", "1.0", "0.0", "1.0", "0", "0", "0", "0")], STORE_SCHEMA)
    folders = RunFolders(os.path.join(scratch, "run"))
    first = rows_of(run_profiling(spark, lines, wl, initial, folders))
    store_first = rows_of(spark.read.parquet(_latest(spark, folders.store)))
    second = rows_of(run_profiling(spark, lines, wl, initial, folders))
    assert first == second
    assert rows_of(spark.read.parquet(_latest(spark, folders.store))) == store_first


def _latest(spark, root):
    from audiencelens.sources.snapshots import VersionedTable

    return VersionedTable(spark, root).latest()["path"]


def test_daily_batches_resume_after_stop(spark, lines, weights, scratch):
    initial = spark.createDataFrame([("m9", "1.0", "0.0", "1.0", "0", "0", "0", "0")], STORE_SCHEMA)
    fresh = daily_batch_upsert(spark, lines, weights, initial, RunFolders(os.path.join(scratch, "fresh")))
    folders = RunFolders(os.path.join(scratch, "resumed"))
    first_day = lines_of_arrival_day(lines, "20240301")
    daily_batch_upsert(spark, first_day, weights, initial, folders)
    resumed = daily_batch_upsert(spark, lines, weights, initial, folders)
    assert rows_of(resumed) == rows_of(fresh)
    # each mdn holds the profile of the latest arrival day in which it had a matched app
    last_day = lines_of_arrival_day(lines, "20240306")
    last = build_profiles(attach_weights(_batch_summary(last_day), weights))
    m2 = profile_store_rows(last).where("mdn = 'm2'").first()
    assert resumed.where("mdn = 'm2'").first().male == m2.male


def test_store_history_holds_the_store_of_every_day(spark, lines, weights, scratch):
    initial = spark.createDataFrame([("m1", *["1.0"] * 7), ("m9", *["0.5"] * 7)], STORE_SCHEMA)
    folders = RunFolders(os.path.join(scratch, "history"))
    days = [dt.date(2024, 3, d) for d in (1, 2, 3, 6)]
    stores = {}
    for day in days:
        arrived = lines.where(F.col("arrived_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)))
        stores[day] = rows_of(daily_batch_upsert(spark, arrived, weights, initial, folders))
    versions = store_versions(spark, initial, folders)
    once = rows_of(versions)
    for day, store in stores.items():
        assert rows_of(store_as_of(versions, day)) == store
    assert rows_of(store_as_of(versions)) == stores[days[-1]]
    assert rows_of(store_as_of(versions, dt.date(2024, 2, 1))) == rows_of(initial)
    assert versions.where("mdn = 'm9'").count() == 1 and versions.where("mdn = 'm1'").count() > 2
    # A rerun adds no versions, and neither does one that was stopped before it finished.
    daily_batch_upsert(spark, lines, weights, initial, folders)
    read_batches(spark, folders.store, STORE_SCHEMA).withColumn("male", F.lit("stopped")).write.partitionBy("batch").parquet(f"{folders.store}/run=9")
    os.rename(f"{folders.store}/run=9/_SUCCESS", os.path.join(scratch, "unfinished"))
    assert rows_of(store_versions(spark, initial, folders)) == once


def test_summary_merge_rerun_does_not_double_count(spark, lines, scratch):
    folders = RunFolders(os.path.join(scratch, "merge"))
    merge_daily_summaries(spark, lines_of_arrival_day(lines, "20240301"), folders)
    once = merge_daily_summaries(spark, lines, folders)
    twice = merge_daily_summaries(spark, lines, folders)
    assert rows_of(once) == rows_of(_batch_summary(lines)) == rows_of(twice)


def test_profile_file_load_is_idempotent(spark, data_root, scratch):
    from audiencelens.plans.runs import load_profile_files
    from audiencelens.sources import tables

    folder = f"{data_root}/sf0.001"
    folders = RunFolders(os.path.join(scratch, "load"))
    lines, store = tables.profile_lines(spark, folder), tables.profile_store(spark, folder)
    once = rows_of(load_profile_files(spark, lines, store, folders))
    twice = rows_of(load_profile_files(spark, lines, store, folders))
    assert once == twice
    assert all("''," not in r[:4] for r in once)


def test_weight_refresh_empty_and_missing(spark, scratch):
    from pyspark.errors import AnalysisException

    from audiencelens.plans.runs import refresh_weights
    from audiencelens.sources import tables

    empty = spark.createDataFrame([], "line_no bigint, line string")
    assert refresh_weights(spark, empty, RunFolders(os.path.join(scratch, "w"))).count() == 0
    with pytest.raises(AnalysisException):
        tables.app_weight_lines(spark, os.path.join(scratch, "missing")).count()


def test_summary_stream_keeps_running_until_stopped(spark, lines, scratch):
    from audiencelens.streaming.jobs import published_summary

    source = os.path.join(scratch, "source")
    _write_stream_files(spark, lines, source, 3)
    folders = StreamFolders(os.path.join(scratch, "job"))
    query = run_summary_stream(
        spark, usage_line_stream(spark, source), folders, available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(published_summary(spark, folders)) == rows_of(_batch_summary(lines))
