"""Tables maintained incrementally from the change feed. Changes may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.model import CHANGE_ORDER, DELETE, LINEAGE_COLUMNS, POSTIMAGE, PREIMAGE
from bestiary.operators import feed
from bestiary.operators.clean import CLEANER_INPUT_COLUMNS, clean, has_types_and_games
from bestiary.operators.keyed import latest_per_key, filter_newer_rows
from bestiary.sources.stored import StoredTable
from bestiary.sources.table import Table
from bestiary.streaming.runner import (
    RunReport,
    merge_aggregates,
    get_checkpoint_path,
    run_foreach_batch,
    filter_by_batch_keys,
    upsert_latest,
)
from bestiary.streaming.seen import DeduplicationStore

# Preimages and postimages from this many consecutive commits share one period in the deduplication store.
COMMITS_PER_PERIOD = 16
# Name of the observed metrics that the cleaning jobs report for each micro-batch of the change feed.
FEED_READ = "feed_read"


def refresh_clean(
    spark: SparkSession, source: str, destination: str, *, mirror: bool = False
) -> RunReport:
    """Refresh a clean table from a stored table's change feed; see `follow_feed` and `mirror_feed`."""
    changes = StoredTable(spark, source).stream()
    return (mirror_feed if mirror else follow_feed)(changes, destination)


def follow_feed(changes: DataFrame, destination: str) -> RunReport:
    """Upsert each id's latest values and their lineage columns into the incremental clean table.

    Units are not converted. Deletes and documents without types or games are skipped,
    so the existing rows for those ids are retained.
    """
    should_upsert = feed.has_new_values() & has_types_and_games()
    table = Table(changes.sparkSession, destination, by_id_range=True)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        upsert_latest(
            table,
            clean(
                batch_df.where(should_upsert), scale_units=False, carry=LINEAGE_COLUMNS
            ),
            ["id"],
            CHANGE_ORDER,
            label,
        )

    return run_foreach_batch(
        _select_cleaner_columns(changes),
        process_batch,
        "refresh_clean",
        get_checkpoint_path(destination),
    )


def mirror_feed(changes: DataFrame, destination: str) -> RunReport:
    """Maintain a clean table that always matches a full rebuild.

    Deletes are stored as tombstones, so that a late-arriving older change cannot restore a deleted id.
    """
    table = Table(changes.sparkSession, destination, by_id_range=True)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        upsert_latest(
            table,
            clean(batch_df.where(feed.is_state_change()), carry=LINEAGE_COLUMNS),
            ["id"],
            CHANGE_ORDER,
            label,
        )

    return run_foreach_batch(
        _select_cleaner_columns(changes),
        process_batch,
        "mirror_clean",
        get_checkpoint_path(destination),
    )


def count_games(changes: DataFrame, destination: str) -> RunReport:
    """Maintain each game's `creature_count` in `<destination>/counts`. A count can drop to 0.

    `<destination>/members` stores each id's games, so deltas are computed against the previously
    counted state rather than the change's preimage, which may be missing or late.
    """
    spark = changes.sparkSession
    members_table = Table(spark, f"{destination}/members", by_id_range=True)
    counts_table = Table(spark, f"{destination}/counts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        commit = members_table.find(label)
        if commit is None:
            latest_df = latest_per_key(batch_df, ["id"], CHANGE_ORDER)
            existing_df = filter_by_batch_keys(
                members_table.read_or(latest_df, tombstones=True, near=batch_df),
                batch_df,
                ["id"],
            )
            prior_games_df = existing_df.select(
                "id", F.col("games").alias("games_before")
            )
            updates_df = filter_newer_rows(
                latest_df, existing_df, ["id"], CHANGE_ORDER
            ).join(prior_games_df, "id", "left")
            commit = members_table.upsert(updates_df, ["id"], label)
        member_deltas_df = members_table.rows_of([commit]).selectExpr(
            "stack(2, games, 1, games_before, -1) AS (games, step)"
        )
        count_deltas_df = (
            member_deltas_df.withColumn("game_name", F.explode("games"))
            .groupBy("game_name")
            .agg(F.sum("step").alias("creature_count"))
        )
        merge_aggregates(
            counts_table,
            count_deltas_df,
            ["game_name"],
            {"creature_count": F.sum},
            label,
        )

    games = F.when(~feed.has_change_type(DELETE), doc.game_names()).alias("games")
    state_changes_df = changes.where(feed.is_state_change()).select(
        "id", *CHANGE_ORDER, games
    )
    return run_foreach_batch(
        state_changes_df, process_batch, "count_games", get_checkpoint_path(destination)
    )


def publish_renames(changes: DataFrame, destination: str) -> RunReport:
    """Append each rename to `<destination>/renames` in the batch that completes its preimage/postimage pair.

    `<destination>/images` stores the names from all preimages and postimages seen so far, matched or not.
    """
    spark = changes.sparkSession
    period = F.floor(F.col("_commit_version") / COMMITS_PER_PERIOD)
    image_store = DeduplicationStore(
        spark, f"{destination}/images", ["id", *CHANGE_ORDER], period
    )
    renames_table = Table(spark, f"{destination}/renames")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_images_df = image_store.add(batch_df, label)
        candidate_images_df = image_store.read(
            image_store.periods_of(batch_df), batch_df
        )
        renames_table.append(
            feed.renames(
                filter_by_batch_keys(
                    candidate_images_df, new_images_df, ["id", "_commit_version"]
                )
            ),
            label,
        )

    names_df = changes.where(feed.has_change_type(PREIMAGE, POSTIMAGE)).select(
        "id", "name", *LINEAGE_COLUMNS
    )
    return run_foreach_batch(
        names_df, process_batch, "publish_renames", get_checkpoint_path(destination)
    )


def _select_cleaner_columns(changes: DataFrame) -> DataFrame:
    """Select the cleaner's columns and observe feed metrics. Spark does not prune columns across `foreachBatch`."""
    return changes.select(*CLEANER_INPUT_COLUMNS, *LINEAGE_COLUMNS).observe(
        FEED_READ,
        F.count(F.when(feed.has_new_values(), True)).alias("new_value_rows"),
        F.min("_commit_version").alias("first_version"),
        F.max("_commit_version").alias("last_version"),
    )
