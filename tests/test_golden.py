"""A hand-built end-to-end case whose expected rows were worked out by hand.

All rows are made up for the test.  Each subscriber pins down one rule of the
profile fold (see the comments).
"""

from pyspark.sql import functions as F

from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.store import profile_store_rows, store_cells, upsert_store
from audiencelens.operators.summary import summarize_usage
from audiencelens.operators.weights import attach_weights
from audiencelens.schemas import SCORES, STORE_SCHEMA
from audiencelens.sources.app_weights import current_weights
from audiencelens.sources.text_output import profile_text, usage_summary_text
from audiencelens.sources.usage_log import project_usage_fields
from tests.helpers import usage_frame, weight_frame

WEIGHTS = [
    "10|Alpha|0.8|0.2|0.1|0.4|0.3|0.1|0.1",
    "9|Stale|1|0|1|0|0|0|0",
    "9|Beta|0.3|0.7|0.2|0.2|0.2|0.2|0.2",
    "95|Gamma|3|1|0|0|0|0|0",
    "0|Zero|0|0|0|0|0|0|0",
    "77|Tie|1|15|1|1|1|0|0|extra",
]

D1, D2, D3 = 1704067200000, 1704153600000, 1704240000000
LOG = [
    ("u1", D1, 10, "10"), ("u1", D2, 20, "10"), ("u1", D3, 3, "9", None),
    ("u2", D1, 8, "404"), ("u2", D2, 999, "95"),
    ("u3", D1, 5, "0"),
    ("u4", D1, 7, "0"), ("u4", D1, 4, "9"),
    ("u5", D1, 1, "10"), ("u5", D1, 0, "9"),
    ("u6", D1, 2, "95"), ("u6", D1, 1, "9"), ("u6", D1, 1, "10"),
    ("u7", D1, 4, "404"), ("u7", D1, 2, ""),
    ("u8", D1, 1, "77"),
    ("", D1, 6, "10"),
]

EXPECTED_SUMMARY = {
    "20240101||10|1|6", "20240102|u1|10|2|30", "20240103|u1|9|1|3", "20240101|u2|404|1|8",
    "20240102|u2|95|1|999", "20240101|u3|0|1|5", "20240101|u4|0|1|7", "20240101|u4|9|1|4",
    "20240101|u5|10|1|1", "20240101|u5|9|1|0", "20240101|u6|10|1|1", "20240101|u6|9|1|1",
    "20240101|u6|95|1|2", "20240101|u7||1|2", "20240101|u7|404|1|4", "20240101|u8|77|1|1",
}

EXPECTED_PROFILES = {
    "20240101||0.8|0.2|0.1|0.4|0.3|0.1|0.1|",
    # days merge; '10' sorts before '9'; the seed's duration is unused; the later line for app 9 wins
    "20240102|u1|0.425|0.575|0.175|0.25|0.225|0.175|0.175|",
    # unknown app neither seeds nor supplies the day; gender and age guards are independent
    "20240102|u2|0.75|0.25|0.0|0.0|0.0|0.0|0.0|",
    # all-zero weights still give a row
    "20240101|u3|0.0|0.0|0.0|0.0|0.0|0.0|0.0|",
    # a zero seed carries no mass into the next step
    "20240101|u4|0.3|0.7|0.2|0.2|0.2|0.2|0.2|",
    # zero duration changes nothing
    "20240101|u5|0.8|0.2|0.1|0.4|0.3|0.1|0.1|",
    # three steps, renormalised each time
    "20240101|u6|0.728|0.272|0.15|0.3|0.25|0.15|0.15|",
    # exact ties round up: 0.0625 -> 0.063, 0.9375 -> 0.938
    "20240101|u8|0.063|0.938|0.333|0.333|0.333|0.0|0.0|",
}


def _log(spark):
    from tests.helpers import usage_line

    lines = [usage_line(r[0], r[1], r[2], r[3], *(r[4:] if len(r) > 4 else ())) for r in LOG]
    return usage_frame(spark, lines)


def _profiles(spark):
    events = project_usage_fields(_log(spark))
    summary = summarize_usage(events)
    weights = current_weights(weight_frame(spark, WEIGHTS))
    return summary, build_profiles(attach_weights(summary, weights))


def test_summary_lines(spark):
    summary, _ = _profiles(spark)
    assert {r.value for r in usage_summary_text(summary).collect()} == EXPECTED_SUMMARY


def test_profile_lines(spark):
    _, profiles = _profiles(spark)
    assert {r.value for r in profile_text(profiles).collect()} == EXPECTED_PROFILES


def test_fold_order_matters(spark):
    _, profiles = _profiles(spark)
    u1 = profiles.where("mdn = 'u1'").first()
    # (0.8 + 0.3 * 3) / 4; folding '9' first would give 0.784
    assert u1.male == 0.425


def test_load_keeps_unrelated_rows_and_is_idempotent(spark):
    _, profiles = _profiles(spark)
    rows = profile_store_rows(profiles)
    assert store_cells(rows).count() == 56
    old = spark.createDataFrame(
        [("u1", "1.0", "0.0", "0.2", "0.2", "0.2", "0.2", "0.2"), ("u9", "0.5", "0.5", "", "0.1", "0.1", "0.1", "0.1")],
        STORE_SCHEMA,
    )
    once = upsert_store(old, rows)
    assert once.count() == 8
    u1 = once.where("mdn = 'u1'").first()
    assert (u1.male, u1.female) == ("0.425", "0.575")
    u9 = once.where("mdn = 'u9'").first()
    assert u9.age1 == ""
    twice = upsert_store(once, rows)
    key = sorted(map(tuple, twice.select("mdn", *SCORES).collect()))
    assert key == sorted(map(tuple, once.select("mdn", *SCORES).collect()))
    assert once.where(F.col("mdn") == "").count() == 0
