"""Rebuild a change feed from an export with missing, duplicate and out-of-order rows.

Each id is a state machine: absent, or present with some values. The export is trusted only for the state
after each commit, and the changes are re-derived by comparing consecutive states.
Rows are deduplicated before windowing by id, which leaves one row per id and commit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.fingerprint import content_digest
from bestiary.functions.quoting import quoted
from bestiary.model import DELETE, INSERT, LINEAGE_COLUMNS, POSTIMAGE, PREIMAGE
from bestiary.operators.feed import pivot_images_by_commit

KEPT = "kept"
ADDED = "added"
CORRECTED = "corrected"
DROPPED = "dropped"
_CHANGE_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE)


def reconcile(base: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per exported or expected id, version and change type, with its `repair` action.

    `published` is the expected row and `exported` is the actual row; each is null if there is no such row.
    If a commit has conflicting states, the greatest change type takes precedence. A commit with only a preimage
    takes its resulting state from the preimage of the id's next commit, or is skipped if there is none.
    """
    initial_rows = base.join(export.select("id").distinct(), "id", "left_semi").drop(
        *LINEAGE_COLUMNS
    )
    # Base table rows have a null commit version, so they sort first.
    changes = export.unionByName(
        initial_rows.withColumn("_change_type", F.lit(INSERT)), allowMissingColumns=True
    )
    values = F.struct(
        *(
            quoted(name)
            for name in changes.columns
            if name != "id" and name not in LINEAGE_COLUMNS
        )
    )
    image = F.struct(
        values.alias("values"),
        content_digest(changes).alias("digest"),
        "_commit_timestamp",
    )
    commits = pivot_images_by_commit(
        changes, image, dict(zip(_CHANGE_TYPES, _CHANGE_TYPES))
    )

    def wrap_state(row_image: Column) -> Column:
        """Wrap an image in a struct to distinguish an absent id (null image) from an unknown state (null struct)."""
        return F.struct(row_image.alias("image"))

    commit_window = Window.partitionBy("id").orderBy("_commit_version")
    written_image = F.coalesce(POSTIMAGE, INSERT)
    next_preimage = F.lead(PREIMAGE).over(commit_window)
    has_explicit_state = F.coalesce(written_image, DELETE).isNotNull()
    end_state = F.when(has_explicit_state, wrap_state(written_image)).when(
        next_preimage.isNotNull(), wrap_state(next_preimage)
    )
    previous_state = F.last("outcome", ignorenulls=True).over(
        commit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = commits.withColumn("outcome", end_state).withColumn(
        "prior", previous_state["image"]
    )

    old_image = F.when(F.col("outcome").isNotNull(), F.col("prior"))
    new_image = F.col("outcome.image")
    expected = {
        INSERT: F.when(old_image.isNull(), new_image),
        PREIMAGE: F.when(new_image.isNotNull(), old_image),
        POSTIMAGE: F.when(old_image.isNotNull(), new_image),
        DELETE: F.when(new_image.isNull(), old_image),
    }
    comparisons = (
        F.struct(
            F.lit(change_type).alias("_change_type"),
            expected[change_type].alias("due"),
            F.col(change_type).alias("found"),
        )
        for change_type in expected
    )
    committed_at = F.greatest(
        *(f"{change_type}._commit_timestamp" for change_type in _CHANGE_TYPES)
    ).alias("committed_at")
    repair_action = (
        F.when(F.col("found").isNull(), F.when(F.col("due").isNotNull(), ADDED))
        .when(F.col("due").isNull(), DROPPED)
        .when(F.col("due.digest") != F.col("found.digest"), CORRECTED)
        .otherwise(KEPT)
    )
    return (
        transitions.where(F.col("_commit_version").isNotNull())
        .select("id", "_commit_version", committed_at, F.inline(F.array(*comparisons)))
        .where(repair_action.isNotNull())
        .select(
            "id",
            "_change_type",
            "_commit_version",
            F.coalesce("found._commit_timestamp", "committed_at").alias(
                "_commit_timestamp"
            ),
            repair_action.alias("repair"),
            F.col("due.values").alias("published"),
            F.col("found.values").alias("exported"),
        )
    )


def repaired(reconciled: DataFrame) -> DataFrame:
    """Return the repaired change feed, with each row's repair action in `_repair`."""
    return _unpack_side(reconciled.where(F.col("repair") != DROPPED), "published")


def get_rejected_rows(reconciled: DataFrame) -> DataFrame:
    """Return the original exported rows that were dropped or corrected, with the repair action in `_repair`."""
    return _unpack_side(
        reconciled.where(F.col("repair").isin(DROPPED, CORRECTED)), "exported"
    )


def _unpack_side(reconciled: DataFrame, struct_column: str) -> DataFrame:
    return reconciled.select(
        "id", f"{struct_column}.*", *LINEAGE_COLUMNS, F.col("repair").alias("_repair")
    )
