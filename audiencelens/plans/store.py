"""Jobs over the keyed profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelens.operators.store import (
    loadable_profiles,
    profile_drift as store_drift,
    profile_store_rows,
    store_cells,
    store_changes,
    unreadable_cells,
    upsert_store,
)
from audiencelens.plans import common
from audiencelens.schemas import SCORES, STORE_SCHEMA
from audiencelens.sources import tables
from audiencelens.sources.profile_text import scan_profiles as _scan_profiles
from audiencelens.sources.snapshots import VersionedTable
from audiencelens.sources.workspace import new_run_folder


def scan_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile lines as ``line_id, day, mdn`` and seven verbatim score texts."""
    return _scan_profiles(tables.profile_lines(spark, tables_dir))


def filter_empty_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that can be stored: non-empty ``mdn``."""
    return loadable_profiles(common.profiles(spark, tables_dir))


def profile_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight store cells per loadable profile: ``row_key, family, qualifier, value``."""
    return store_cells(profile_store_rows(common.profiles(spark, tables_dir)))


def upsert_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert freshly computed profiles by ``mdn``, write the store's new snapshot and return it."""
    store = tables.profile_store(spark, tables_dir).select("mdn", *SCORES)
    snapshots = VersionedTable(spark, new_run_folder(spark, "profile_upsert"))
    snapshots.write(upsert_store(store, profile_store_rows(common.profiles(spark, tables_dir))))
    return snapshots.read(STORE_SCHEMA)


def profile_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profiles in long cell form, eight cells per row."""
    return store_cells(tables.profile_store(spark, tables_dir).select("mdn", *SCORES))


def profile_store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the profile upsert does to each subscriber: inserted, updated, unchanged or kept."""
    store = tables.profile_store(spark, tables_dir).select("mdn", *SCORES)
    return store_changes(store, profile_store_rows(common.profiles(spark, tables_dir)))


def profile_store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with score cells that are not readable numbers."""
    return unreadable_cells(tables.profile_store(spark, tables_dir))


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored subscriber with a fresh profile: changed cells and the largest score change."""
    store = tables.profile_store(spark, tables_dir).select("mdn", *SCORES)
    return store_drift(store, profile_store_rows(common.profiles(spark, tables_dir)))
