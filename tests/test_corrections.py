"""Laws of the jobs that recompute only what changed, over the given tables and odd rows."""

import pytest
from pyspark.sql import functions as F

from audiencelens.operators.corrections import corrected, daily_editions, daily_totals_by_lateness, previous_weights, reprofile
from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.summary import summarize_usage_by_day
from audiencelens.operators.weights import attach_weights
from audiencelens.plans import common, outputs, panel, profiles
from audiencelens.schemas import SCORES
from audiencelens.sources import tables
from audiencelens.sources.app_weights import dedupe_app_weights, scan_app_weights
from tests.helpers import rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_corrections_turn_the_first_edition_into_the_final_one(spark, folder):
    events, weights = common.usage_events(spark, folder, keep=("arrived_at",)), common.weights(spark, folder)
    first, corrections = daily_editions(daily_totals_by_lateness(events), weights)
    final = profiles.daily_user_profiles(spark, folder)
    assert rows_of(corrected(first, corrections).select(final.columns)) == rows_of(final)
    # The first edition is what the lines in time give on their own.
    in_time = events.where("to_date(to_utc_timestamp(arrived_at, current_timezone())) <= date_from_unix_date(cast(floor(event_ms / 86400000) as int))")
    joined = attach_weights(summarize_usage_by_day(in_time).withColumn("event_day", F.col("day")), weights, with_name=False)
    assert rows_of(build_profiles(joined, ("event_day", "mdn")).drop("event_day").select(final.columns)) == rows_of(first.select(final.columns))
    old = {(r.day, r.mdn): r[2:] for r in first.select("day", "mdn", *SCORES).collect()}
    found = corrections.collect()
    assert found and all(r.late_lines >= 1 for r in found)
    assert all((r.status == "added") == ((r.day, r.mdn) not in old) and r[4:] != old.get((r.day, r.mdn)) for r in found)


def test_only_updated_apps_change_profiles(spark, folder):
    parsed, summary = scan_app_weights(tables.app_weight_lines(spark, folder)), common.usage_summary(spark, folder)
    current, updated = dedupe_app_weights(parsed), previous_weights(parsed)
    apps = {r.app_id for r in updated.collect()}
    rows = reprofile(summary, current, updated).collect()
    users = {}
    for r in summary.collect():
        if r.app_id in apps:
            users[r.mdn] = users.get(r.mdn, 0) + 1
    assert {r.mdn: r.updated_apps for r in rows} == users
    before = current.join(updated.select("app_id"), "app_id", "left_anti").select("app_id", *SCORES).unionByName(updated.select("app_id", *SCORES))
    old = {r.mdn: r[2:] for r in build_profiles(attach_weights(summary, before, with_name=False)).collect()}
    new = {r.mdn: r[2:] for r in common.profiles(spark, folder).collect()}
    assert {**old, **{r.mdn: r[6:] for r in rows}} == new

    def segment(p):
        return ("male" if p[0] > p[1] else "female" if p[1] > p[0] else "tie"), (0 if not any(p[2:]) else 1 + p[2:].index(max(p[2:])))

    assert all((r.gender_before, r.band_before) == segment(old[r.mdn]) and (r.gender_after, r.band_after) == segment(new[r.mdn]) for r in rows)


def test_backtest_counts_and_leaks_nothing(spark, folder):
    summary, catalogue = common.usage_summary(spark, folder), common.weights(spark, folder)
    answers, split = tables.panel_labels(spark, folder), tables.read_table(spark, folder, "panel_split", "mdn", "held_out")
    found = {(r.kind, r.weights): r for r in panel.backtest_panel_weights(summary, catalogue, answers, split).collect()}
    assert found.keys() == {(k, w) for k in ("gender", "age_band") for w in ("catalogue", "panel")}
    for r in found.values():
        assert r.correct <= r.profiled <= r.labelled and r.accuracy == (r.correct / r.labelled if r.labelled else None)
    assert found["gender", "catalogue"].labelled == found["gender", "panel"].labelled > 0
    # With every held-out answer swapped, right and wrong swap too if the weights stay the same.
    held = split.where("held_out").select("mdn", F.lit(True).alias("held"))
    swapped = F.when(F.lower(F.trim("gender")).isin("m", "male"), "F").when(F.lower(F.trim("gender")).isin("f", "female"), "M")
    other = answers.join(held, "mdn", "left").withColumn("gender", F.when(F.col("held"), swapped).otherwise(F.col("gender"))).drop("held")
    again = {(r.kind, r.weights): r for r in panel.backtest_panel_weights(summary, catalogue, other, split).collect()}
    ties = found["gender", "panel"].profiled - found["gender", "panel"].correct - again["gender", "panel"].correct
    assert 0 <= ties <= found["gender", "panel"].profiled // 10
    assert again["age_band", "panel"] == found["age_band", "panel"]
    none = panel.backtest_panel_weights(summary, catalogue, answers.limit(0), split).collect()
    assert len(none) == 4 and all(r.labelled == 0 and r.accuracy is None for r in none)


def test_profile_files_are_sorted_by_subscriber(spark, data_root, scratch):
    built = common.profiles(spark, f"{data_root}/sf0.01")
    path = outputs.write_sorted_profiles(spark, built.repartition(6), scratch, lines_per_file=40)
    rows = outputs.read_text_files_with_positions(spark, path).orderBy("file", "position").collect()
    keys = [r.line.split("|")[1].encode() for r in rows]
    assert len({r.file for r in rows}) > 3 and keys == sorted(keys)
    outputs.write_sorted_profiles(spark, built, scratch)
    assert sorted(r.line for r in rows) == sorted(r.line for r in outputs.read_text_output(spark, scratch).collect())
    assert sorted(r.line for r in rows) == sorted(r.value for r in outputs.profile_text(built).collect())
