"""Multi-step profiling runs with side outputs, batches and restart safety.

Outputs lie under a run folder, as a :class:`~audiencelens.sources.snapshots.VersionedTable`
or as daily batches (:mod:`audiencelens.sources.batches`).  A rerun or a restart
after a stop adds new versions and readers always see the latest complete one,
so nothing half-written is ever visible and nothing is counted twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelens.functions.text import separator_of
from audiencelens.functions.time import epoch_ms_to_day, timestamp_to_day
from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.store import (
    latest_profile_per_mdn,
    latest_rows,
    profile_store_rows,
    upsert_store,
)
from audiencelens.operators.summary import checked_sum, drop_empty, line_digest, summarize_usage
from audiencelens.operators.weights import attach_weights
from audiencelens.schemas import ARCHIVE_SCHEMA, SCORES, STORE_SCHEMA, USAGE_SUMMARY_COLUMNS, USAGE_SUMMARY_SCHEMA
from audiencelens.sources import tables
from audiencelens.sources.app_weights import classify_weight_lines, dedupe_app_weights
from audiencelens.sources.batches import BATCH, newest_batch, read_batches, write_batches
from audiencelens.sources.profile_text import (
    classify_profile_lines,
    is_loadable,
    parse_usage_summary_lines,
    scan_profiles,
)
from audiencelens.sources.snapshots import VersionedTable
from audiencelens.sources.text_files import read_lines, read_numbered_lines
from audiencelens.sources.text_output import profile_text, read_text_output, usage_summary_text, write_text_output
from audiencelens.sources.usage_log import (
    DEFAULT_LAYOUT,
    UsageLayout,
    parse_usage_lines,
)
from audiencelens.sources.workspace import new_run_folder

# Reason and tag of quarantined lines that belong to no arrival day.
NO_ARRIVAL_TIME = "no_arrival_time"
# Where a row of a rebuilt store comes from.
ORIGIN_FILE = "file"
ORIGIN_RUN = "run"


@dataclass(frozen=True)
class RunFolders:
    """Where one profiling run keeps its outputs."""

    root: str

    @property
    def usage_rejects(self) -> str:
        return f"{self.root}/quarantine/usage_lines"

    @property
    def weight_rejects(self) -> str:
        return f"{self.root}/quarantine/weight_lines"

    @property
    def profile_rejects(self) -> str:
        return f"{self.root}/quarantine/profile_lines"

    @property
    def weights(self) -> str:
        return f"{self.root}/weights"

    @property
    def summary_text(self) -> str:
        return f"{self.root}/usage_summary"

    @property
    def profile_text(self) -> str:
        return f"{self.root}/profiles"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def summary_table(self) -> str:
        return f"{self.root}/summary_table"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


def refresh_weights(spark: SparkSession, weight_lines: DataFrame, folders: RunFolders, tag: str | None = None) -> DataFrame:
    """Quarantine malformed weight lines, publish the current weights table and return it."""
    classified = classify_weight_lines(weight_lines)
    rejects = classified.where(F.col("problem").isNotNull()).select("line_no", "app_id", F.col("problem").alias("reason"))
    VersionedTable(spark, folders.weight_rejects).write(rejects, tag)
    current = dedupe_app_weights(
        classified.where(F.col("problem").isNull()).select("line_no", "app_id", "app_name", *SCORES)
    )
    table = VersionedTable(spark, folders.weights)
    table.write(current, tag)
    return table.read()


def current_store(spark: SparkSession, folders: RunFolders, initial_store: DataFrame) -> DataFrame:
    """Latest committed store snapshot of the run, or ``initial_store`` before the first commit."""
    snap = VersionedTable(spark, folders.store).read(STORE_SCHEMA)
    return snap if snap is not None else initial_store.select("mdn", *SCORES)


def profile_log(
    spark: SparkSession,
    usage_lines: DataFrame,
    weight_lines: DataFrame,
    folders: RunFolders,
    tz: str = "UTC",
    layout: UsageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Raw log and weight file to summary text and profile text; returns the profiles.

    Steps: parse each usage line once and set invalid ones aside; publish the
    current weights; write the usage summary text and read it back (cutting the
    lineage to the raw log); fold the profiles and write their text.
    """
    weights = refresh_weights(spark, weight_lines, folders)
    parsed = parse_usage_lines(usage_lines, layout).persist(StorageLevel.DISK_ONLY)
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason")
    VersionedTable(spark, folders.usage_rejects).write(rejects)
    write_text_output(spark, usage_summary_text(summarize_usage(parsed.where(F.col("reason").isNull()), tz)), folders.summary_text)
    parsed.unpersist()
    summary = parse_usage_summary_lines(read_text_output(spark, folders.summary_text).withColumnRenamed("line", "value"))

    profiles = build_profiles(attach_weights(summary, weights, with_name=False))
    write_text_output(spark, profile_text(profiles), folders.profile_text)
    return read_profile_text(spark, folders.profile_text)


def run_profiling(
    spark: SparkSession,
    usage_lines: DataFrame,
    weight_lines: DataFrame,
    initial_store: DataFrame,
    folders: RunFolders,
    tz: str = "UTC",
) -> DataFrame:
    """Raw log and weight file to summary text, profile text and an upserted store; returns the profiles.

    See :func:`profile_log`; the loadable profiles are then upserted into the
    store.  Rerunning gives the same outputs.
    """
    written = profile_log(spark, usage_lines, weight_lines, folders, tz)
    store = upsert_store(current_store(spark, folders, initial_store), profile_store_rows(written))
    VersionedTable(spark, folders.store).write(store)
    return written


def rebuild_store(
    spark: SparkSession,
    log_folder: str,
    weight_file: str,
    profile_folder: str,
    folders: RunFolders,
    separator: str = r"\|",
    tz: str = "UTC",
) -> DataFrame:
    """A new profile store from raw text files alone; returns it with the ``origin`` of each row.

    Stored profile texts are loaded first (see :func:`load_profile_files`), then
    the profiles of the whole log take the place of those with the same ``mdn``.
    ``origin`` is ``run`` for profiles of the log and ``file`` for the others.
    ``separator`` is the regular expression that parts the fields of a usage
    line.  Nothing of an earlier store is kept, and how lines are spread over
    files changes nothing.  Bad lines of all three inputs are set aside.
    """
    lines = read_lines(spark, profile_folder)
    short = lines.where(~is_loadable()).select("source_file", "line_id", "line")
    VersionedTable(spark, folders.profile_rejects).write(short)
    stored = latest_profile_per_mdn(drop_empty(scan_profiles(lines), "mdn"))
    layout = UsageLayout(sep=separator_of(separator))
    profiled = profile_log(spark, read_lines(spark, log_folder), read_numbered_lines(spark, weight_file), folders, tz, layout)
    both = stored.withColumn("origin", F.lit(ORIGIN_FILE)).unionByName(
        profile_store_rows(profiled).withColumn("origin", F.lit(ORIGIN_RUN))
    )
    best = F.max_by(F.struct(*SCORES, "origin"), F.col("origin") == ORIGIN_RUN).alias("row")
    table = VersionedTable(spark, folders.store)
    table.write(both.groupBy("mdn").agg(best).select("mdn", "row.*"))
    return table.read()


def read_profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles read back from their text output, scores as doubles."""
    lines = read_text_output(spark, folder).select(F.monotonically_increasing_id().alias("line_id"), "line")
    parsed = classify_profile_lines(lines).where("loadable")
    return parsed.select("day", "mdn", *[F.col(c).cast("double").alias(c) for c in SCORES])


def load_profile_files(
    spark: SparkSession, profile_lines: DataFrame, initial_store: DataFrame, folders: RunFolders
) -> DataFrame:
    """Upsert stored profile text lines into the store; returns the store afterwards.

    Short lines are quarantined, empty ``mdn`` skipped, and among several lines
    for one ``mdn`` the greatest day (then greatest score texts) wins.  Texts
    are loaded verbatim.  Loading the same lines again changes nothing.
    """
    classified = classify_profile_lines(profile_lines)
    VersionedTable(spark, folders.profile_rejects).write(classified.where(~F.col("loadable")).select("line_id"))
    rows = drop_empty(classified.where("loadable"), "mdn")
    store = upsert_store(current_store(spark, folders, initial_store), latest_profile_per_mdn(rows))
    table = VersionedTable(spark, folders.store)
    table.write(store)
    return table.read(STORE_SCHEMA)


def _arrival_window(day: str) -> tuple[_dt.datetime, _dt.datetime]:
    start = _dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=_dt.timezone.utc)
    return start, start + _dt.timedelta(days=1)


def lines_of_arrival_day(usage_lines: DataFrame, day: str) -> DataFrame:
    """Lines that arrived on UTC date ``day``, as a range filter the Parquet scan can push down."""
    start, end = _arrival_window(day)
    return usage_lines.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))


def parse_new_batches(spark: SparkSession, usage_lines: DataFrame, finished: str, rejects: str, *keep: str) -> DataFrame:
    """Lines of the batches that ``finished`` lacks, parsed once, with their UTC arrival date as ``batch``.

    More lines may have arrived for the newest finished batch, so it is read
    again.  Lines with a ``reason`` are invalid and go to the batches in
    ``rejects``, those without an arrival time under their own name.  The columns
    ``keep`` are passed on.  The result is kept on disk until it is unpersisted.
    """
    since = newest_batch(spark, finished)
    if since is not None:
        usage_lines = usage_lines.where(F.col("arrived_at").isNull() | (F.col("arrived_at") >= F.lit(_arrival_window(since)[0])))
    parsed = parse_usage_lines(usage_lines, keep=("line_id", "source_file", "arrived_at", *keep))
    undated = F.when(F.col("arrived_at").isNull(), F.lit(NO_ARRIVAL_TIME))
    day = F.coalesce(undated, timestamp_to_day(F.col("arrived_at")))
    parsed = parsed.withColumns({BATCH: day, "reason": F.coalesce(undated, "reason")}).persist(StorageLevel.DISK_ONLY)
    write_batches(parsed.where(F.col("reason").isNotNull()).select(BATCH, "line_id", "source_file", "reason"), rejects)
    return parsed


def write_daily_profiles(spark: SparkSession, usage_lines: DataFrame, weights: DataFrame, folders: RunFolders) -> None:
    """Profile each new arrival day's lines on their own and write them as batches of store rows, in one job."""
    parsed = parse_new_batches(spark, usage_lines, folders.store, folders.usage_rejects)
    keys = (BATCH, "mdn")
    summary = summarize_usage(parsed.where(F.col("reason").isNull()), keys=(*keys, "app_id"))
    joined = attach_weights(summary, weights, with_name=False)
    write_batches(profile_store_rows(build_profiles(joined, keys), keys), folders.store)
    parsed.unpersist()


def store_versions(spark: SparkSession, initial_store: DataFrame, folders: RunFolders) -> DataFrame:
    """Every version of each stored profile: ``mdn, version, valid_from, valid_to`` and seven score texts.

    ``initial_store`` has the first versions, with ``valid_from`` NULL.  A batch
    starts a version on its date if it writes other texts than the open version
    has; the store as of a day has the versions that started by then and had not
    ended.  ``valid_to`` is NULL for open versions.
    """
    first = initial_store.select("mdn", *SCORES, F.lit(None).cast("string").alias(BATCH))
    rows = first.unionByName(read_batches(spark, folders.store, STORE_SCHEMA))
    in_time = Window.partitionBy("mdn").orderBy(BATCH)
    cells = F.struct(*SCORES)
    changed = rows.withColumn("_same", cells.eqNullSafe(F.lag(cells).over(in_time))).where(~F.col("_same"))
    start = F.to_date(BATCH, "yyyyMMdd")
    return changed.select(
        "mdn",
        F.row_number().over(in_time).cast("int").alias("version"),
        start.alias("valid_from"),
        F.lead(start).over(in_time).alias("valid_to"),
        *SCORES,
    )


def store_as_of(versions: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """The store after the batch of ``day``, or after the last one: ``mdn`` and seven score texts."""
    if day is None:
        return versions.where(F.col("valid_to").isNull()).select("mdn", *SCORES)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select("mdn", *SCORES)


def daily_batch_upsert(
    spark: SparkSession, usage_lines: DataFrame, weights: DataFrame, initial_store: DataFrame, folders: RunFolders
) -> DataFrame:
    """Profile each arrival day's lines on their own and upsert them into the store; returns the store.

    Each subscriber has the profile of the last batch with a matched app, else
    its row of ``initial_store``.  A restart resumes at the first unfinished
    batch; the last one stays open, as more of its lines may arrive.
    """
    write_daily_profiles(spark, usage_lines, weights, folders)
    return latest_rows(initial_store, read_batches(spark, folders.store, STORE_SCHEMA))


def merge_daily_summaries(spark: SparkSession, usage_lines: DataFrame, folders: RunFolders) -> DataFrame:
    """Merge each new arrival day's usage summary into the stored one; returns the stored summary.

    Each day is stored as a batch of its own.  Adding them up gives what merging
    day by day would, and a day that is written again takes its own place, so
    no line is counted twice.
    """
    parsed = parse_new_batches(spark, usage_lines, folders.summary_table, folders.usage_rejects)
    events = parsed.where(F.col("reason").isNull())
    write_batches(summarize_usage(events, keys=(BATCH, "mdn", "app_id")), folders.summary_table)
    parsed.unpersist()
    rows = read_batches(spark, folders.summary_table, USAGE_SUMMARY_SCHEMA)
    totals = (F.max("day").alias("day"), *(checked_sum(c).alias(c) for c in ("use_count", "total_duration")))
    return rows.groupBy("mdn", "app_id").agg(*totals).select(*USAGE_SUMMARY_COLUMNS)


def archive_usage_log(spark: SparkSession, usage_lines: DataFrame, folders: RunFolders) -> DataFrame:
    """Add the valid lines of new arrival days to a typed archive, divided by event day; returns the archive.

    Identical lines are archived once, the earliest batch's smallest ``line_id``.
    A restart resumes at the first unfinished batch.  A filter on ``day`` reads
    only the files of that day.
    """
    since = newest_batch(spark, folders.archive)
    digests = usage_lines.withColumn("digest", line_digest())
    parsed = parse_new_batches(spark, digests, folders.archive, folders.usage_rejects, "digest")
    events = parsed.where(F.col("reason").isNull()).withColumn("day", epoch_ms_to_day(F.col("event_ms")))
    columns = [f.name for f in ARCHIVE_SCHEMA]
    first = F.min_by(F.struct(*(c for c in columns if c != "digest")), F.struct(BATCH, "line_id")).alias("row")
    new = events.groupBy("digest").agg(first, F.min(BATCH).alias(BATCH)).select(BATCH, "digest", "row.*")
    if since is not None:
        # The newest batch is written anew as a whole.
        older = read_batches(spark, folders.archive, ARCHIVE_SCHEMA).where(F.col(BATCH) < since)
        new = new.join(older.select("digest"), "digest", "left_anti")
    write_batches(new, folders.archive, "day")
    parsed.unpersist()
    # Times without a day text lie in a part without a name, which reads as NULL.
    archive = read_batches(spark, folders.archive, ARCHIVE_SCHEMA).withColumn("day", F.coalesce("day", F.lit("")))
    return archive.select("line_id", "source_file", F.col(BATCH).alias("arrival_day"), "day", "mdn", "event_ms", "duration", "app_id")


# Jobs over a folder of input tables -------------------------------------------------


def profile_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end profiling run into a fresh run folder; returns the profiles."""
    folders = RunFolders(new_run_folder(spark, "profile_run"))
    return run_profiling(
        spark,
        tables.usage_lines(spark, tables_dir, "line_id", "source_file", "line"),
        tables.app_weight_lines(spark, tables_dir),
        tables.profile_store(spark, tables_dir),
        folders,
    )


def profile_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored profile lines into the keyed store; returns the store afterwards."""
    folders = RunFolders(new_run_folder(spark, "profile_load"))
    return load_profile_files(
        spark, tables.profile_lines(spark, tables_dir), tables.profile_store(spark, tables_dir), folders
    )


def daily_batch_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile and upsert one arrival day at a time; returns the final store."""
    folders = RunFolders(new_run_folder(spark, "daily_profile_batches"))
    weights = refresh_weights(spark, tables.app_weight_lines(spark, tables_dir), folders)
    return daily_batch_upsert(
        spark,
        tables.usage_lines(spark, tables_dir, "line_id", "source_file", "arrived_at", "line"),
        weights,
        tables.profile_store(spark, tables_dir),
        folders,
    )


def profile_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each stored profile over the daily batches, with the dates from and to which it held."""
    folders = RunFolders(new_run_folder(spark, "profile_store_history"))
    weights = refresh_weights(spark, tables.app_weight_lines(spark, tables_dir), folders)
    lines = tables.usage_lines(spark, tables_dir, "line_id", "source_file", "arrived_at", "line")
    write_daily_profiles(spark, lines, weights, folders)
    return store_versions(spark, tables.profile_store(spark, tables_dir), folders)


def weights_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the weight file and publish the current weights table; returns it."""
    folders = RunFolders(new_run_folder(spark, "weights_refresh"))
    return refresh_weights(spark, tables.app_weight_lines(spark, tables_dir), folders).select(
        "app_id", "app_name", "line_no", *SCORES
    )


def usage_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored usage summary after merging every arrival day in order."""
    folders = RunFolders(new_run_folder(spark, "usage_summary_merge"))
    lines = tables.usage_lines(spark, tables_dir, "line_id", "source_file", "arrived_at", "line")
    return merge_daily_summaries(spark, lines, folders)


def usage_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the usage log by event day, one arrival day's batch after another; returns the archive."""
    folders = RunFolders(new_run_folder(spark, "usage_log_archive"))
    return archive_usage_log(spark, tables.usage_lines(spark, tables_dir, "line_id", "source_file", "arrived_at", "line"), folders)
