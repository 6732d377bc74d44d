"""Edge cases of usage-line validation and weight-line parsing (lines made up for the test)."""

import pytest
from pyspark.sql import functions as F

from audiencelens.sources.app_weights import classify_weight_lines, scan_app_weights
from audiencelens.sources.usage_log import UsageLayout, project_usage_fields, scan_usage_log, validate_usage_log
from tests.helpers import usage_frame, usage_line, weight_frame

GOOD = usage_line("13800000000", 1704067200000, 5, "42")


def _reasons(spark, lines, layout=UsageLayout()):
    df = usage_frame(spark, lines)
    got = {r.line_id: r.reason for r in validate_usage_log(df, layout).collect()}
    return [got.get(i) for i in range(len(lines))]


@pytest.mark.parametrize(
    "line, reason",
    [
        (GOOD, None),
        ("", "too_few_fields"),
        ("|||||||||||||||||", "too_few_fields"),
        ("a|b|c", "too_few_fields"),
        # exactly 16 fields, the last empty: trailing empties are dropped
        (usage_line("1", 1704067200000, 5, "", tail=None), "too_few_fields"),
        # 16 fields with a non-empty last one
        (usage_line("1", 1704067200000, 5, "7", tail=None), None),
        # empty app id but a later non-empty field keeps the line long enough
        (usage_line("1", 1704067200000, 5, "", tail="agent"), None),
        (usage_line("1", "2024-03-11 07:58:42", 5, "7"), "bad_event_time"),
        (usage_line("1", 1704067200000, "5.0", "7"), "bad_duration"),
        (usage_line("1", 1704067200000, " 5", "7"), "bad_duration"),
        (usage_line("1", 1704067200000, "", "7"), "bad_duration"),
        (usage_line("1", 1704067200000, "+5", "7"), None),
        (usage_line("1", 1704067200000, "-5", "7"), None),
        (usage_line("1", 1704067200000, "9223372036854775807", "7"), None),
        (usage_line("1", 1704067200000, "9223372036854775808", "7"), "bad_duration"),
        (usage_line("1", 1704067200000, "-9223372036854775808", "7"), None),
        (usage_line("1", 1704067200000, "00000000000000000000000000005", "7"), None),
        (usage_line("1", "x", "y", "7"), "bad_event_time"),
    ],
)
def test_validation_reason(spark, line, reason):
    assert _reasons(spark, [line]) == [reason]


def test_projection_values(spark):
    lines = [usage_line(" 1 ", 1704067200000, "+5", "a7"), usage_line("", -1, "-3", "")]
    rows = sorted(project_usage_fields(usage_frame(spark, lines)).collect())
    assert [(r.mdn, r.event_ms, r.duration, r.app_id) for r in rows] == [
        (" 1 ", 1704067200000, 5, "a7"),
        ("", -1, -3, ""),
    ]


def test_scan_keeps_trailing_empty_fields(spark):
    rows = {r.line_id: (r.field_count, r.fields) for r in scan_usage_log(usage_frame(spark, ["a|b||", ""])).collect()}
    assert rows[0] == (4, ["a", "b", "", ""])
    assert rows[1] == (1, [""])


def test_other_positions_and_separator(spark):
    layout = UsageLayout(mdn=1, event_ms=0, duration=2, app_id=3, sep=";")
    df = usage_frame(spark, ["1704067200000;m1;4;app", "1704067200000;m1;4;", "x;m;4;a"])
    assert _reasons(spark, ["1704067200000;m1;4;app", "1704067200000;m1;4;", "x;m;4;a"], layout) == [
        None,
        "too_few_fields",
        "bad_event_time",
    ]
    row = project_usage_fields(df, layout).first()
    assert (row.mdn, row.event_ms, row.duration, row.app_id) == ("m1", 1704067200000, 4, "app")


def test_weight_lines(spark):
    lines = [
        "1|A, with comma|3|1|0|0|0|0|0",
        "2|Short|0.5|0.5|0.2",
        "3|Bad|NaN|1|0|0|0|0|0",
        "4|Bad|n/a|1|0|0|0|0|0",
        "",
        "5|Neg|-1|2|0.1|0.2|0.3|0.2|0.2|extra|v2",
        "6|Huge|" + "9" * 45 + "|1|0|0|0|0|0",
        "7|Frac|.5|5.|0|0|0|0|0",
    ]
    df = weight_frame(spark, lines)
    problems = {r.line_no: r.problem for r in classify_weight_lines(df).collect()}
    assert problems == {
        1: None, 2: "too_few_fields", 3: "bad_number", 4: "bad_number", 5: "too_few_fields",
        6: None, 7: "bad_number", 8: None,
    }
    parsed = {r.line_no: r for r in scan_app_weights(df).collect()}
    assert sorted(parsed) == [1, 6, 8]
    assert parsed[1].app_name == "A, with comma" and parsed[1].male == 3.0
    assert parsed[6].male == -1.0
    assert parsed[8].male == 0.5 and parsed[8].female == 5.0


def test_weight_floats_are_nearest_float32(spark):
    import numpy as np

    texts = ["0.1", "0.7", "0.3333333333333333", "16777217", "3.4028235e38".replace("e38", "")]
    df = weight_frame(spark, [f"{i}|n|{t}|1|1|1|1|1|1" for i, t in enumerate(texts)])
    got = {r.app_id: r.male for r in scan_app_weights(df).select("app_id", F.col("male").cast("double").alias("male")).collect()}
    for i, t in enumerate(texts):
        assert got[str(i)] == float(np.float32(t))


def test_fail_mode_stops_on_invalid_line(spark):
    df = usage_frame(spark, [GOOD, "short|line"])
    assert project_usage_fields(df, on_error="drop").count() == 1
    with pytest.raises(Exception, match="too_few_fields"):
        project_usage_fields(df, on_error="fail").collect()
    assert project_usage_fields(usage_frame(spark, [GOOD]), on_error="fail").count() == 1


def test_missing_line_is_rejected_not_lost(spark):
    df = spark.createDataFrame([(1, "f", None)], "line_id bigint, source_file string, line string")
    assert [(r.line_id, r.reason) for r in validate_usage_log(df).collect()] == [(1, "too_few_fields")]
    assert project_usage_fields(df).count() == 0
    w = weight_frame(spark, [None])
    assert [r.problem for r in classify_weight_lines(w).collect()] == ["too_few_fields"]
