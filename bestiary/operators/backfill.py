"""Backfill a version history table (see `history.versions`) with late-arriving records.

A late record can split the version it falls into, start the next version earlier, or close the last one. It cannot
affect a version that ended before it, so each id is recomputed only from the version containing its earliest late
record. Cost scales with how late the records are rather than with the length of the history, and the records of a
hot id are processed in chunks like any others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.instants import from_epoch
from bestiary.model import FETCH_ORDER
from bestiary.operators import history
from bestiary.operators.sieve import KeyPrefilter
from bestiary.sources.workspace import materialize

# Primary key of the versions table. Late records never reduce an id's version count, so keys are never deleted.
VERSION_KEY = ("id", "version")
# The only columns of a stored version that a backfill needs.
VERSION_SUMMARY_COLUMNS = (
    *VERSION_KEY,
    *FETCH_ORDER,
    "name",
    "valid_from",
    "valid_to",
    "observations",
)


def is_late(records_df: DataFrame) -> Column:
    """Return whether a record landed at or after the start of the next harvest in `records_df`."""
    epochs = F.lit(history.collect_harvest_epochs(records_df)).cast("array<long>")
    next_epoch = F.get(
        epochs, F.array_position(epochs, F.col("snapshot_epoch")).cast("int")
    )
    return F.coalesce(F.col("landed_at") >= from_epoch(next_epoch), F.lit(False))


def resumptions(versions_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Return the resume point for each id with late records.

    `_resume` is the version in effect at the id's earliest late record, or null if that record precedes all versions.
    """
    earliest_df = (
        late_df.where(history.has_id())
        .groupBy("id")
        .agg(F.min(_place()).alias("_earliest"))
    )
    # Materialize both results so the planner knows their size and can split a skewed id in a join.
    earliest_df = materialize(earliest_df, "late-ids")
    started_df = versions_df.join(earliest_df, "id").where(
        _place() <= F.col("_earliest")
    )
    effective_df = started_df.groupBy("id").agg(
        F.max(F.struct("version", _place().alias("place"))).alias("_resume")
    )
    return materialize(
        earliest_df.select("id").join(effective_df, "id", "left"), "resumptions"
    )


def select_rows_to_backfill(
    df: DataFrame, resume_df: DataFrame, prefilter: KeyPrefilter | None = None
) -> DataFrame:
    """Select the records or versions at or after the resume point of each id in `resume_df`.

    Pass `prefilter` to reuse an existing key prefilter for those ids.
    """
    prefilter = prefilter or KeyPrefilter(resume_df, ["id"])
    needs_backfill = F.col("_resume").isNull() | (_place() >= F.col("_resume.place"))
    return (
        prefilter.passed(df).join(resume_df, "id").where(needs_backfill).drop("_resume")
    )


def restated(
    records_df: DataFrame,
    resume_df: DataFrame,
    num_chunks: int | None = None,
    prefilter: KeyPrefilter | None = None,
) -> DataFrame:
    """Recompute versions from each resume point on, with the same values and numbering as a full rebuild."""
    recomputed_df = history.versions(
        materialize(
            select_rows_to_backfill(records_df, resume_df, prefilter),
            "reopened-records",
        ),
        num_chunks,
    )
    version_number = F.col("version") + F.coalesce("_resume.version", F.lit(1)) - 1
    return (
        recomputed_df.join(resume_df, "id")
        .withColumn("version", version_number)
        .drop("_resume")
    )


def get_changed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows of `after_df` that are new or changed relative to `before_df`."""
    join_conditions = [
        F.col(f"after.{name}") == F.col(f"before.{name}")
        for name in (*VERSION_KEY, "record_id", "observations")
    ]
    join_conditions.append(F.col("after.valid_to").eqNullSafe(F.col("before.valid_to")))
    return after_df.alias("after").join(
        before_df.alias("before"), join_conditions, "left_anti"
    )


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Find versions that were `added`, `removed` or `retimed` (`valid_to` changed), matched on their first record."""

    def select_as_struct(versions_df: DataFrame, alias: str) -> DataFrame:
        return versions_df.select(
            "record_id", F.struct("id", "name", "valid_from", "valid_to").alias(alias)
        )

    old = F.col("old")
    new = F.col("new")
    new_or_old = F.coalesce("new", "old")
    valid_to_changed = ~old["valid_to"].eqNullSafe(new["valid_to"])
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(valid_to_changed, "retimed")
    )
    joined_df = select_as_struct(before_df, "old").join(
        select_as_struct(after_df, "new"), "record_id", "full"
    )
    return joined_df.where(action.isNotNull()).select(
        "record_id",
        new_or_old["id"].alias("id"),
        action.alias("action"),
        new_or_old["name"].alias("name"),
        new_or_old["valid_from"].alias("valid_from"),
        old["valid_to"].alias("old_valid_to"),
        new["valid_to"].alias("new_valid_to"),
    )


def _place() -> Column:
    return F.struct(*FETCH_ORDER)
