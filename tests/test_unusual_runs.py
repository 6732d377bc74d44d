"""Runs over a log that is still growing, and over lines that are valid but unusual."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelens.plans.runs import RunFolders, daily_batch_upsert, merge_daily_summaries, run_profiling
from audiencelens.schemas import SCORES, STORE_SCHEMA
from audiencelens.sources.batches import read_batches
from audiencelens.sources.text_output import read_text_output
from audiencelens.streaming.jobs import StreamFolders, run_summary_stream, usage_line_stream
from tests.helpers import usage_frame, usage_line, weight_frame

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
EVENT = 1_709_290_000_000
REJECTS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("reason", T.StringType())])


def test_lines_that_arrive_later_the_same_day_are_merged(spark, scratch):
    lines = [usage_line("10000000001", EVENT + i, 10, "a") for i in range(4)]
    folders = RunFolders(scratch)
    merge_daily_summaries(spark, usage_frame(spark, lines[:2], NOON), folders)
    row = merge_daily_summaries(spark, usage_frame(spark, lines, NOON), folders).first()
    assert (row["use_count"], row["total_duration"]) == (4, 40)
    next_day = usage_frame(spark, lines[:1], NOON + dt.timedelta(days=1))
    row = merge_daily_summaries(spark, usage_frame(spark, lines, NOON).unionByName(next_day), folders).first()
    assert (row["use_count"], row["total_duration"]) == (5, 50)


@pytest.mark.parametrize("job", ["upsert", "merge"])
def test_lines_without_arrival_time_are_quarantined(spark, scratch, job):
    dated = usage_frame(spark, [usage_line("10000000001", EVENT, 10, "a")], NOON)
    undated = usage_frame(spark, [usage_line("10000000002", EVENT, 10, "a")], NOON).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    lines, folders = dated.unionByName(undated), RunFolders(scratch)
    if job == "merge":
        merge_daily_summaries(spark, lines, folders)
    else:
        weights = spark.createDataFrame([("a", *[0.5] * len(SCORES))], ["app_id", *SCORES])
        daily_batch_upsert(spark, lines, weights, spark.createDataFrame([], STORE_SCHEMA), folders)
    rejected = read_batches(spark, folders.usage_rejects, REJECTS).collect()
    assert [(r.line_id, r.reason) for r in rejected] == [(undated.first().line_id, "no_arrival_time")]


def test_stream_that_runs_out_of_time_says_so(spark, scratch):
    for i in range(3):
        usage_frame(spark, [usage_line(f"1000000000{i}", EVENT, 1, "a")], NOON).write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(TimeoutError):
        run_summary_stream(spark, usage_line_stream(spark, f"{scratch}/in"), StreamFolders(f"{scratch}/job"), timeout_s=0.01)


def test_unusual_valid_lines_go_through_a_full_run(spark, scratch):
    # A time in nanoseconds, one before year 1, and an id with a carriage return; all made up.
    lines = [
        usage_line("10000000001", EVENT * 1_000_000, 5, "a"),
        usage_line("10000000002", -(2**62), 5, "a"),
        usage_line("10000000003", EVENT, 5, "a\r"),
        usage_line("10000000004", EVENT, 5, "a"),
    ]
    weights = weight_frame(spark, ["a|name|1|3|1|1|1|1|0"])
    store = spark.createDataFrame([], "mdn string, male string, female string, age1 string, age2 string, age3 string, age4 string, age5 string")
    folders = RunFolders(scratch)
    profiles = run_profiling(spark, usage_frame(spark, lines, NOON), weights, store, folders).collect()
    assert {(r["day"], r["mdn"], r["male"]) for r in profiles} == {
        ("", "10000000001", 0.25),
        ("", "10000000002", 0.25),
        ("20240301", "10000000004", 0.25),
    }
    assert "20240301|10000000003|a\r|1|5" in {r["line"] for r in read_text_output(spark, folders.summary_text).collect()}
