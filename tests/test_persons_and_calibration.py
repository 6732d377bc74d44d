"""Persons behind subscriber ids, calibrated scores and the log archive on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from audiencelens.operators.persons import ids_of_persons, resolve_persons, summary_of_persons
from audiencelens.plans import profiles
from audiencelens.plans.panel import calibrate_by_panel
from audiencelens.plans.runs import RunFolders, archive_usage_log
from audiencelens.schemas import AGE
from tests.helpers import norm, rows_of, usage_frame, usage_line


def test_ids_that_share_a_sim_are_one_person(spark):
    # mdn, imsi, app, lines (made up): a chain 1 - s1 - 2 - s2 - no number, a number named like a SIM, and nobody.
    uses = [("1", "s1", "a", 2), ("2", "s1", "a", 3), ("2", "s2", "b", 1), ("", "s2", "a", 5), ("s2", "", "a", 1), ("", "", "a", 9), ("", "s9", "a", 1)]
    summary = spark.createDataFrame([(*u, u[3] * 10, "20240301") for u in uses], "mdn string, imsi string, app_id string, use_count long, total_duration long, day string")
    persons = resolve_persons(summary)
    assert rows_of(ids_of_persons(persons)) == ["('2', 2, 7)", "('s2', 1, 0)"]
    total = summary_of_persons(summary, persons).select("mdn", "app_id", "use_count", "total_duration")
    assert rows_of(total) == ["('2', 'a', 10, 100)", "('2', 'b', 1, 10)", "('s2', 'a', 1, 10)"]


def test_persons_without_moved_lines_keep_their_profile(spark, data_root):
    for folder in ("sf0.001", "odd"):
        own = {r.mdn: r for r in profiles.user_profiles(spark, f"{data_root}/{folder}").collect()}
        found = profiles.resolved_subscriber_profiles(spark, f"{data_root}/{folder}").collect()
        assert len({r.mdn for r in found}) == len(found) > 0
        for r in found:
            if r.moved_lines == 0:
                assert norm(tuple(r)[3:]) == norm(tuple(own[r.mdn][c] for c in ("male", "female", *AGE)))


def closest_rising(points: dict[float, list[float]]) -> dict[float, float]:
    """Isotonic regression by its definition as a maximum of minima of means."""
    xs = sorted(points)

    def mean(i, j):
        values = [v for x in xs[i : j + 1] for v in points[x]]
        return sum(values) / len(values)

    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_calibration_matches_its_definition(spark):
    # Scores and answers are made up.
    taught = [(0.2, "M"), (0.2, "F"), (0.4, "F"), (0.5, "M"), (0.6, "F"), (0.7, "M"), (0.7, "M"), (0.9, "F"), (0.95, "M")]
    rows = [(f"t{i}", male, 1 - male, *[0.0] * 5) for i, (male, _) in enumerate(taught)]
    rows += [("low", 0.1, 0.9, 1.0, 0.0, 0.0, 0.0, 0.0), ("between", 0.3, 0.7, *[0.0] * 5), ("zero", *[0.0] * 7), ("held", 0.65, 0.35, *[0.0] * 5)]
    scores = spark.createDataFrame(rows, "mdn string, male double, female double, age1 double, age2 double, age3 double, age4 double, age5 double")
    at = dt.datetime(2024, 1, 1)

    def run(held):
        panel = [(f"t{i}", at, g, None) for i, (_, g) in enumerate(taught)] + [("zero", at, "M", 1), ("held", at, held, 9)]
        panel = spark.createDataFrame(panel, "mdn string, recorded_at timestamp, gender string, age_band int")
        split = spark.createDataFrame([("held", True), ("t0", None), ("t1", False)], "mdn string, held_out boolean")
        calibrated, errors = calibrate_by_panel(scores, panel, split)
        return {r.mdn: r for r in calibrated.collect()}, {r["score"]: r for r in errors.collect()}

    found, errors = run("M")
    points = {}
    for male, gender in taught:
        points.setdefault(male, []).append(float(gender == "M"))
    want = closest_rising(points)
    assert all(abs(found[f"t{i}"].male - want[male]) < 1e-9 for i, (male, _) in enumerate(taught))
    assert abs(found["low"].male - want[0.2]) < 1e-9 and abs(found["between"].male - (want[0.2] + want[0.4]) / 2) < 1e-9
    assert found["zero"].male is None and found["zero"].female is None and found["low"].age1 is None
    assert errors["male"].profiles == 1 and abs(errors["male"].before - 0.35**2) < 1e-9
    assert run("F")[0] == found


def test_archive_restarts_and_keeps_the_first_copy(spark, scratch):
    late, early = usage_line("1", 86_400_000, 5, "a"), usage_line("2", 0, 7, "b")
    first = usage_frame(spark, [late, early, late, "broken"])
    again = usage_frame(spark, [late, usage_line("3", 5, 1, "")], dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc))
    again = again.withColumn("line_id", F.col("line_id") + 10)
    folders = RunFolders(f"{scratch}/archive")
    archive_usage_log(spark, first, folders)
    found = rows_of(archive_usage_log(spark, first.union(again), folders).select("line_id", "arrival_day", "day", "mdn"))
    assert found == ["(0, '20240110', '19700102', '1')", "(1, '20240110', '19700101', '2')", "(11, '20240111', '19700101', '3')"]
    assert rows_of(archive_usage_log(spark, first.union(again), folders).select("line_id", "arrival_day", "day", "mdn")) == found
