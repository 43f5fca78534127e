"""Version history and data quality reports for harvested documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.jobs import maintenance, recovery
from bestiary.jobs.patched_history import PatchedHistory
from bestiary.operators import backfill, history, identity, quality
from bestiary.plans.common import move_entries
from bestiary.session import run_concurrently
from bestiary.sources.dataset import read_input
from bestiary.sources.table import Table
from bestiary.sources.workspace import new_workspace_path

_REPORT_COLUMNS = ("name", "base_experience", "weight")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each creature's versions with their validity intervals (SCD Type 2)."""
    table = Table(spark, new_workspace_path(spark, "versions"))
    table.replace(history.versions(_read_records(spark, data_dir)))
    return table.read().select(
        "id",
        "version",
        "record_id",
        *_REPORT_COLUMNS,
        "valid_from",
        "valid_to",
        "observations",
    )


def backfill_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from on-time records, backfill late arrivals and report the restated versions."""
    workspace = new_workspace_path(spark, "backfill")
    records = _read_records(spark, data_dir)
    versions_table = Table(spark, f"{workspace}/versions")
    history_table = Table(spark, f"{workspace}/history")
    is_late = backfill.is_late(records)
    on_time_records = records.where(~is_late)
    run_concurrently(
        spark,
        lambda: versions_table.replace(history.versions(on_time_records)),
        lambda: history_table.append(on_time_records),
    )
    return recovery.backfill_versions(
        versions_table.folder.path, history_table.folder.path, records.where(is_late)
    )


def history_to_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history as base documents plus patches, and report every nested value that a record changed."""
    patched_history = PatchedHistory(
        spark, new_workspace_path(spark, "patched")
    ).create(_read_records(spark, data_dir))
    return patched_history.patches().select("id", "record_id", F.inline("patches"))


def compact_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to one document per harvest and creature, and return the result."""
    table = maintenance.compact_history(
        _read_records(spark, data_dir), new_workspace_path(spark, "compacted")
    )
    return table.read().select(
        "snapshot_epoch",
        "id",
        "record_id",
        "fetched_at",
        *_REPORT_COLUMNS,
        move_entries(),
        "replaced",
    )


def snapshot_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, missing, changed and unchanged creatures in each harvest."""
    return history.diff_harvests(_read_records(spark, data_dir))


def stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harvested documents that would revert a creature to an earlier state if loaded."""
    return history.find_reversions(
        read_input(spark, data_dir, "creatures"), _read_records(spark, data_dir)
    )


def harvest_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id ranges that each harvest skipped, with the stored creatures in those ranges."""
    return history.find_id_gaps(
        _read_records(spark, data_dir), read_input(spark, data_dir, "creatures")
    )


def creature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each creature was harvested, to identify ids that the service has removed."""
    return history.compute_freshness(
        read_input(spark, data_dir, "creatures"), _read_records(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving documents per harvest that a loader reading only the latest harvest would miss."""
    return history.count_late_arrivals(_read_records(spark, data_dir))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid from invalid records and report each rule violation."""
    return maintenance.validate_records(
        _read_records(spark, data_dir), new_workspace_path(spark, "validation")
    ).read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, empty values, distinct values and lengths of every field in each harvest."""
    return quality.profile_columns(_read_records(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are transitively linked by shared names (connected components)."""
    stored_names = read_input(spark, data_dir, "creatures").select("id", "name")
    return identity.resolve_identity_groups(
        stored_names.union(_read_records(spark, data_dir).select("id", "name"))
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "harvest_docs")
