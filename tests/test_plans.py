"""Physical plan shape of the profile job and independence from input order and partitioning."""

from pyspark.sql import functions as F

from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.summary import summarize_usage
from audiencelens.operators.weights import attach_weights
from audiencelens.plans import common
from audiencelens.sources import tables
from audiencelens.sources.usage_log import project_usage_fields
from tests.helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_shape(spark, sf001):
    df = common.profiles(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    initial = df._jdf.queryExecution().optimizedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastHashJoin" in str(plan)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in text and python_node not in initial
    # Scan of the log reads only the line column.
    assert "ReadSchema: struct<line:string>" in df._jdf.queryExecution().toString() or "struct<line:string>" in text


def test_log_side_has_two_shuffles(spark, sf001):
    events = project_usage_fields(tables.usage_lines(spark, sf001, "line_id", "line"), keep=())
    weights = common.weights(spark, sf001)
    df = build_profiles(attach_weights(summarize_usage(events), weights, with_name=False, broadcast=True))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    prepared = df._jdf.queryExecution().executedPlan().toString()
    # The weight side is a broadcast; exchanges of the log side: (mdn, app_id) for the summary, mdn for the fold.
    log_exchanges = [line for line in prepared.splitlines() if "Exchange hashpartitioning(mdn" in line]
    assert len(log_exchanges) <= 2, prepared
    assert "SortMergeJoin" not in physical


def test_profiles_do_not_depend_on_order_or_partitions(spark, sf001):
    lines = tables.usage_lines(spark, sf001, "line_id", "source_file", "line")
    weights = common.weights(spark, sf001)
    base = build_profiles(attach_weights(summarize_usage(project_usage_fields(lines, keep=())), weights))
    shuffled = lines.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    other = build_profiles(attach_weights(summarize_usage(project_usage_fields(shuffled, keep=())), weights))
    assert rows_of(base) == rows_of(other)


def test_summary_counts_add_up_to_valid_lines(spark, sf001):
    events = common.usage_events(spark, sf001, keep=())
    summary = summarize_usage(events)
    total = summary.agg(F.sum("use_count")).first()[0]
    assert total == events.count()
    assert summary.agg(F.sum("total_duration")).first()[0] == events.agg(F.sum("duration")).first()[0]


def test_unrounded_scores_sum_to_one_for_non_negative_weights(spark, sf001):
    from audiencelens.operators.profiles import unrounded_profiles

    joined = common.matched_summary(spark, sf001)
    clean = joined.where(
        " AND ".join(f"{c} >= 0" for c in ("male", "female", "age1", "age2", "age3", "age4", "age5"))
        + " AND total_duration >= 0"
    )
    mdns_with_negative = joined.subtract(clean).select("mdn").distinct()
    scores = unrounded_profiles(clean).join(mdns_with_negative, "mdn", "left_anti")
    for r in scores.collect():
        g = r.male + r.female
        a = r.age1 + r.age2 + r.age3 + r.age4 + r.age5
        assert abs(g - 1) < 1e-6 or g == 0  # the seed is a float32 ratio
        assert abs(a - 1) < 1e-6 or a == 0
