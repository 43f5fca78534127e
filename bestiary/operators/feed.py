"""Change data feed queries: time travel, net changes and audits.

`base_df` is the table at version 0 and `changes_df` is the feed after it. Rows may be duplicated or missing.
After deduplication, an id has at most four rows per commit, so windows partitioned by id stay small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions.fingerprint import content_digest
from bestiary.functions.quoting import quoted
from bestiary.model import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    LINEAGE_COLUMNS,
    POSTIMAGE,
    PREIMAGE,
    content_fields,
)
from bestiary.operators.clean import has_types_and_games
from bestiary.operators.keyed import latest_per_key

_CHANGE_TYPES_BY_ALIAS = {
    "inserted": INSERT,
    "before": PREIMAGE,
    "after": POSTIMAGE,
    "deleted": DELETE,
}


def has_change_type(*change_types: str) -> Column:
    """Return whether a feed row has one of the given change types."""
    return F.col("_change_type").isin(*change_types)


def has_new_values() -> Column:
    """Return whether a feed row holds values written by its commit (an insert or postimage)."""
    return has_change_type(INSERT, POSTIMAGE)


def is_state_change() -> Column:
    """Return whether a feed row gives an id's state after its commit (an insert, postimage or delete)."""
    return ~has_change_type(PREIMAGE)


def collect_commit_micros(changes_df: DataFrame) -> list[int]:
    """Collect the sorted commit timestamps in epoch microseconds: one value per commit, regardless of its size."""
    return changes_df.agg(
        F.sort_array(F.collect_set(F.unix_micros("_commit_timestamp")))
    ).first()[0]


def as_initial_inserts(base_df: DataFrame) -> DataFrame:
    """Convert table rows to version 0 inserts, using `commit_dt` as the commit timestamp."""
    return base_df.withColumns(
        dict(
            zip(
                LINEAGE_COLUMNS,
                (F.lit(INSERT), F.lit(0).cast("long"), F.col("commit_dt")),
            )
        )
    )


def build_full_feed(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union the base table and its changes into a feed starting at version 0."""
    return as_initial_inserts(base_df).unionByName(changes_df, allowMissingColumns=True)


def as_of_version(base_df: DataFrame, changes_df: DataFrame, version: int) -> DataFrame:
    """Reconstruct the table as of `version`, with the lineage columns of the change that wrote each row.

    Only the feed is aggregated; the base table is just anti-joined against the changed ids.
    """
    applied_df = changes_df.where(
        is_state_change() & (F.col("_commit_version") <= version)
    )
    unchanged_df = base_df.join(applied_df.select("id").distinct(), "id", "left_anti")
    return build_full_feed(
        unchanged_df,
        latest_per_key(applied_df, ["id"], CHANGE_ORDER).where(
            ~has_change_type(DELETE)
        ),
    )


def compute_net_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    from_version: int,
    to_version: int,
    value_columns: Sequence[str] = ("name", "weight"),
) -> DataFrame:
    """Return one insert, update or delete per id that differs between two versions, with old and new values."""
    version = F.col("_commit_version")
    min_version, max_version = sorted((from_version, to_version))
    changed_ids_df = (
        changes_df.where(
            is_state_change() & (version > min_version) & (version <= max_version)
        )
        .select("id")
        .distinct()
    )
    feed_df = build_full_feed(
        base_df.join(changed_ids_df, "id", "left_semi"), changes_df
    ).where(is_state_change() & (version <= max_version))
    state = F.when(
        ~has_change_type(DELETE),
        F.struct(content_digest(feed_df).alias("digest"), *value_columns),
    )
    states_df = feed_df.select("id", *CHANGE_ORDER, state.alias("state"))

    def get_state_as_of(target_version: int) -> Column:
        return F.max_by(
            "state", F.when(version <= target_version, F.struct(*CHANGE_ORDER))
        )

    old_and_new_df = states_df.groupBy("id").agg(
        get_state_as_of(from_version).alias("old"),
        get_state_as_of(to_version).alias("new"),
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    values = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    ]
    has_changed = ~F.col("old.digest").eqNullSafe(F.col("new.digest"))
    return old_and_new_df.where(has_changed).select(
        "id", change_type.alias("net_change"), *values
    )


def pivot_images_by_commit(
    changes_df: DataFrame, image: Column, change_types: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per id and commit, with a column per named change type holding its `image`, or null if missing.

    `image` itself must not be null.
    """
    images_df = changes_df.where(has_change_type(*change_types.values())).select(
        "id", *CHANGE_ORDER, image.alias("image")
    )
    images = {
        name: F.first(
            F.when(has_change_type(change_type), F.col("image")), ignorenulls=True
        )
        for name, change_type in change_types.items()
    }
    return images_df.groupBy("id", "_commit_version").agg(
        *(image.alias(name) for name, image in images.items())
    )


def updates(changes_df: DataFrame, image: Column) -> DataFrame:
    """Return the updates that have both a preimage and a postimage, as `before` and `after`."""
    pairs_df = pivot_images_by_commit(
        changes_df, image, {"before": PREIMAGE, "after": POSTIMAGE}
    )
    return pairs_df.where(F.col("before").isNotNull() & F.col("after").isNotNull())


def renames(changes_df: DataFrame) -> DataFrame:
    """Return the updates that change a name. `case_only` flags case changes, which the dashboard does not show."""
    old_name = F.col("before.name")
    new_name = F.col("after.name")
    return (
        updates(changes_df, F.struct("name", "_commit_timestamp"))
        .where(~old_name.eqNullSafe(new_name))
        .select(
            "id",
            "_commit_version",
            old_name.alias("old_name"),
            new_name.alias("new_name"),
            "after._commit_timestamp",
            F.lower(old_name).eqNullSafe(F.lower(new_name)).alias("case_only"),
        )
    )


def find_field_changes(changes_df: DataFrame) -> DataFrame:
    """List the changed fields of each update and flag whether any input to the cleaner changed."""
    fields = content_fields(changes_df)
    cleaner_inputs = F.struct(
        "name",
        "base_experience",
        "height",
        "weight",
        doc.sprite(),
        doc.game_names(),
        F.sort_array(F.array_distinct(doc.type_entries())),
    )
    image = F.struct(
        F.struct(*map(quoted, fields)).alias("document"),
        cleaner_inputs.alias("cleaner"),
    )
    changed_fields = [
        F.when(
            ~F.expr(
                f"before.document.{quoted(name)} <=> after.document.{quoted(name)}"
            ),
            name,
        )
        for name in fields
    ]
    return updates(changes_df, image).select(
        "id",
        "_commit_version",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        (F.col("before.cleaner") != F.col("after.cleaner")).alias("affects_clean"),
    )


def summarize_commits(feed_df: DataFrame) -> DataFrame:
    """Return the change counts and resulting `table_rows` for each commit of a feed starting at version 0.

    `idle_updates` counts no-op updates, whose preimage and postimage are equal. Row counts come from each
    id's state rather than inserts minus deletes, so a missing change does not distort every later count.
    """
    image = F.struct(
        "_commit_timestamp",
        F.when(has_change_type(PREIMAGE, POSTIMAGE), content_digest(feed_df)).alias(
            "digest"
        ),
    )
    inserted, before, after, deleted = map(F.col, _CHANGE_TYPES_BY_ALIAS)
    is_present = F.when(F.coalesce(after, inserted).isNotNull(), 1).when(
        deleted.isNotNull(), 0
    )
    was_present = F.coalesce(
        F.last(is_present, ignorenulls=True).over(_prior_commits_window()), F.lit(0)
    )
    commits_df = (
        pivot_images_by_commit(feed_df, image, _CHANGE_TYPES_BY_ALIAS)
        .withColumn("growth", F.coalesce(is_present - was_present, F.lit(0)))
        .groupBy("_commit_version")
        .agg(
            F.max(
                F.greatest(
                    *(f"{alias}._commit_timestamp" for alias in _CHANGE_TYPES_BY_ALIAS)
                )
            ).alias("_commit_timestamp"),
            F.count(inserted).alias("inserts"),
            F.count(F.coalesce(before, after)).alias("updates"),
            F.count_if(before["digest"] == after["digest"]).alias("idle_updates"),
            F.count(deleted).alias("deletes"),
            F.sum("growth").alias("growth"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per commit.
    return commits_df.withColumn(
        "table_rows", F.sum("growth").over(Window.orderBy("_commit_version"))
    ).drop("growth")


def find_integrity_violations(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find changes that are missing an image or contradict the prior state. A valid feed returns no rows."""
    feed_df = build_full_feed(
        base_df.join(changes_df.select("id").distinct(), "id", "left_semi"), changes_df
    )
    inserted, before, after, deleted = map(F.col, _CHANGE_TYPES_BY_ALIAS)
    # Within a commit, the change type that sorts last sets the final state; a delete leaves a struct with a null digest.
    new_digest = F.coalesce(after, inserted)
    final_state = F.when(
        new_digest.isNotNull() | deleted.isNotNull(),
        F.struct(new_digest.alias("digest")),
    )
    commits_df = pivot_images_by_commit(
        feed_df, content_digest(feed_df), _CHANGE_TYPES_BY_ALIAS
    ).withColumn(
        "prior",
        F.last(final_state, ignorenulls=True).over(_prior_commits_window())["digest"],
    )
    prior = F.col("prior")
    checks = {
        "missing_postimage": before.isNotNull() & after.isNull(),
        "missing_preimage": after.isNotNull() & before.isNull(),
        "insert_of_present": inserted.isNotNull() & prior.isNotNull(),
        "change_of_absent": F.coalesce(before, after, deleted).isNotNull()
        & prior.isNull(),
        "stale_image": (before != prior) | (deleted != prior),
    }
    return commits_df.select(
        "id",
        "_commit_version",
        F.explode(doc.matching_condition_names(checks)).alias("problem"),
    )


def find_game_membership_changes(changes_df: DataFrame) -> DataFrame:
    """Find the games added to or removed from each id per commit. Updates with a missing image are skipped."""
    commits_df = pivot_images_by_commit(
        changes_df, doc.game_names(), _CHANGE_TYPES_BY_ALIAS
    )

    def union_games(*columns: str) -> Column:
        return F.array_union(*(F.coalesce(column, F.array()) for column in columns))

    old_games = union_games("before", "deleted")
    new_games = union_games("after", "inserted")
    games_by_change = F.create_map(
        F.lit("added"),
        F.array_except(new_games, old_games),
        F.lit("removed"),
        F.array_except(old_games, new_games),
    )
    return (
        commits_df.where(F.col("before").isNull() == F.col("after").isNull())
        .select(
            "id", "_commit_version", F.explode(games_by_change).alias("change", "games")
        )
        .select(
            "id", "_commit_version", F.explode("games").alias("game_name"), "change"
        )
    )


def find_incremental_drift(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find ids where the incremental cleaner, which skips deletes and empty arrays, differs from a full rebuild."""
    feed_df = build_full_feed(base_df, changes_df).where(is_state_change())
    latest_change = F.max(F.struct(*CHANGE_ORDER))
    versions_df = feed_df.groupBy("id").agg(
        F.when(
            latest_change["_change_type"] != DELETE, latest_change["_commit_version"]
        ).alias("rebuilt_version"),
        F.max(
            F.when(has_new_values() & has_types_and_games(), F.col("_commit_version"))
        ).alias("incremental_version"),
    )
    rebuilt = F.col("rebuilt_version")
    incremental = F.col("incremental_version")
    reason = (
        F.when(incremental.isNull(), "never_streamed")
        .when(rebuilt.isNull(), "not_deleted")
        .otherwise("stale")
    )
    return versions_df.where(~rebuilt.eqNullSafe(incremental)).select(
        "id", reason.alias("reason"), rebuilt, incremental
    )


def build_state_history(
    base_df: DataFrame, changes_df: DataFrame, value_columns: Sequence[Column]
) -> DataFrame:
    """Build an SCD Type 2 history: each state of each id with the interval in which it was visible to readers.

    `valid_from` is inclusive and `valid_to` is exclusive; null means unbounded. A state ends when any later
    change becomes visible, so commit timestamps need not increase with versions.
    """
    valid_from = F.when(F.col("_commit_version") > 0, F.col("_commit_timestamp")).alias(
        "valid_from"
    )
    states_df = (
        build_full_feed(base_df, changes_df)
        .where(is_state_change())
        .select("id", *CHANGE_ORDER, valid_from, *value_columns)
        .distinct()
    )
    later_changes_window = (
        Window.partitionBy("id")
        .orderBy(*map(F.desc, CHANGE_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return states_df.withColumn(
        "valid_to", F.min("valid_from").over(later_changes_window)
    ).where(~has_change_type(DELETE))


def _prior_commits_window() -> WindowSpec:
    return (
        Window.partitionBy("id")
        .orderBy("_commit_version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
