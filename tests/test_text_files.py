"""Raw text files: numbered lines, separators given as patterns, and a store rebuilt from files.

All lines are made up for the test.
"""

import os
import random

import pytest

from audiencelens.functions.text import SeparatorPattern, separator_of
from audiencelens.plans.runs import RunFolders, rebuild_store
from audiencelens.sources.snapshots import VersionedTable
from audiencelens.sources.text_files import read_lines, read_numbered_lines
from audiencelens.sources.usage_log import UsageLayout, parse_usage_lines, validate_usage_log
from tests.helpers import rows_of, usage_line

EVENT = 1_709_290_000_000
WEIGHTS = ["9|B|1|0|1|0|0|0|0", "10|A|1|3|0|1|0|0|0", "short|line", "9|B|0|1|0|0|1|0|0", "9|B|n/a|1|0|0|1|0|0"]
PROFILES = ["20240201|m1|0.5|0.5|0|0|0|0|1.0|", "20240203|m7|0.1|0.9|0|0|0|0|1.0|", "20240202|m7|0.2|0.8|0|0|0|0|1.0|", "20240201||1|1|1|1|1|1|1|", "20240201|m8|1", ""]
EXPECTED = {"m1": ("0.0", "run"), "m2": ("0.25", "run"), "m7": ("0.1", "file")}


def _write(folder, *files):
    os.makedirs(folder)
    for i, lines in enumerate(files):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", newline="", encoding="utf-8") as file:
            file.writelines(line + "\n" for line in lines)
    return folder


def test_lines_are_numbered_in_file_order(spark, scratch):
    draw = random.Random(2)
    lines = [f"{i}\r" + "é" * draw.randint(0, 60) if i % 7 else "" for i in range(5000)]
    folder = _write(os.path.join(scratch, "files"), lines, ["only"], [])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # many blocks a file
    try:
        found = read_numbered_lines(spark, folder)
        assert found.rdd.getNumPartitions() > 10
        rows = {(r.source_file, r.line_no): r.line for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == {("part-0.txt", i + 1): line for i, line in enumerate(lines)} | {("part-1.txt", 1): "only"}
    plain = read_lines(spark, folder).collect()
    assert sorted(r.line for r in plain) == sorted([*lines, "only"]) and len({r.line_id for r in plain}) == 5001


@pytest.mark.parametrize("pattern, separator", [(r"\|", "|"), ("[|]", "|"), (",", ","), (r"\s*;\s*", None), (".", None), ("[|;]", None), (r"\t", None)])
def test_patterns_of_one_character_are_literal(pattern, separator):
    assert separator_of(pattern) == (separator or SeparatorPattern(pattern))


def test_fields_parted_by_a_pattern(spark):
    good, short = usage_line("m1", EVENT, 5, "9"), "a|b||||||||||||||||"
    rows = [(i, "f", line) for i, line in enumerate([good, short, usage_line("m1", "soon", 5, "9"), good.replace("|", ";"), ""])]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    literal, either = UsageLayout(), UsageLayout(sep=separator_of("[|;]"))
    assert rows_of(validate_usage_log(lines.where("line_id != 3"), either)) == rows_of(validate_usage_log(lines.where("line_id != 3"), literal))
    parsed = {r.line_id: (r.reason, r.mdn, r.event_ms, r.duration, r.app_id) for r in parse_usage_lines(lines, either).collect()}
    assert parsed[0] == parsed[3] == (None, "m1", EVENT, 5, "9")
    assert (parsed[1][0], parsed[2][0]) == ("too_few_fields", "bad_event_time")


def test_the_spread_of_lines_over_files_changes_nothing(spark, scratch):
    log = [usage_line("m1", EVENT, 5, "9"), usage_line("m2", EVENT, 5, "10"), usage_line("", EVENT, 5, "9"), "short", usage_line("m3", EVENT, 5, "none")]
    weights = _write(os.path.join(scratch, "weights"), WEIGHTS)
    spreads = [([log], [PROFILES]), ([log[3:], [], log[:3][::-1]], [[p] for p in reversed(PROFILES)])]
    stores = []
    for i, (logs, profiles) in enumerate(spreads):
        folders = RunFolders(os.path.join(scratch, f"run{i}"))
        inputs = _write(os.path.join(scratch, f"log{i}"), *logs), weights, _write(os.path.join(scratch, f"profiles{i}"), *profiles)
        stores += [rebuild_store(spark, *inputs, folders) for _ in range(2)]  # the second is a rerun
        assert {r.mdn: (r.male, r.origin) for r in stores[-1].collect()} == EXPECTED
        rejected = {name: VersionedTable(spark, getattr(folders, name)).read().count() for name in ("usage_rejects", "weight_rejects", "profile_rejects")}
        assert rejected == {"usage_rejects": 1, "weight_rejects": 2, "profile_rejects": 2}
    assert all(rows_of(s) == rows_of(stores[0]) for s in stores)
