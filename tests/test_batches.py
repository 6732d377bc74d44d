"""Results kept as batches: which run's rows count, and that they are read once."""

import os

from pyspark.sql import types as T

from audiencelens.sources.batches import newest_batch, read_batches, write_batches

SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def _write(spark, root, *rows):
    write_batches(spark.createDataFrame(rows, "batch string, n long"), root)


def test_the_last_finished_run_of_each_batch_is_read_in_one_scan(spark, scratch):
    _write(spark, scratch, ("1", 1), ("2", 2), ("2", 2), ("a b:c=%[d]", 3), (None, 4), ("", 5))
    _write(spark, scratch, ("2", 20), ("3", None))
    _write(spark, scratch)
    finished = set(os.listdir(scratch))
    _write(spark, scratch, ("1", 100))
    (stopped,) = set(os.listdir(scratch)) - finished
    os.rename(f"{scratch}/{stopped}/_SUCCESS", f"{scratch}/unfinished")
    found = read_batches(spark, scratch, SCHEMA)
    # Rows without a batch belong to none.
    assert sorted((r.batch, r.n) for r in found.collect()) == [("1", 1), ("2", 20), ("3", None), ("a b:c=%[d]", 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Join" not in plan, plan


def test_no_batches_give_no_rows(spark, scratch):
    assert read_batches(spark, scratch, SCHEMA).collect() == []
    _write(spark, scratch)
    found = read_batches(spark, scratch, SCHEMA)
    assert set(found.columns) == {"n", "batch"} and found.collect() == []


def test_the_newest_batch_is_known_without_reading_rows(spark, scratch):
    context = spark.sparkContext
    context.setJobGroup("newest batch", "")
    assert newest_batch(spark, scratch) is None
    context.setLocalProperty("spark.jobGroup.id", None)
    _write(spark, scratch, ("20240301", 1), ("20240302", 2), (None, 3))
    _write(spark, scratch, ("2024:03", 1), ("20240229", 4))
    context.setJobGroup("newest batch", "")
    assert newest_batch(spark, scratch) == "2024:03"
    context.setLocalProperty("spark.jobGroup.id", None)
    assert not context.statusTracker().getJobIdsForGroup("newest batch")
