"""Build the clean table: one flat row per creature, with a map of types and a set of games."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions import documents as doc

_SCALAR_COLUMNS = ("name", "id", "base_experience", "weight", "height")
CLEANER_INPUT_COLUMNS = (*_SCALAR_COLUMNS, "sprites", "types", "game_indices")


def clean(
    documents: DataFrame, *, scale_units: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten each document into one clean row. This is a projection, with no explode or shuffle.

    If `scale_units` is false, weight, height and BMI stay in the source service's units.
    Columns listed in `carry` are passed through.
    """
    flattened_df = documents.select(
        *_SCALAR_COLUMNS,
        doc.sprite().alias("sprite"),
        *carry,
        doc.type_slots().alias("type_slots"),
        doc.game_names().alias("game_names"),
    )
    return _finalize_clean_rows(flattened_df, scale_units)


def clean_and_merge_history(history_df: DataFrame) -> DataFrame:
    """Return one clean row per distinct set of scalar values, merging the types and games of its documents.

    Most documents repeat between harvests, so they are deduplicated before any array is exploded.
    The two arrays are then zipped to avoid a cross product. Each group collects only distinct names,
    so its size does not depend on its document count.
    """
    games = F.col("game_indices.version.name").alias("games")
    deduplicated_df = history_df.select(
        *_SCALAR_COLUMNS, doc.sprite().alias("sprite"), "types", games
    ).distinct()
    zipped_entries = F.arrays_zip(
        doc.type_entries().alias("type"), F.coalesce("games", F.array()).alias("game")
    )
    exploded_df = deduplicated_df.select(
        *_SCALAR_COLUMNS, "sprite", F.inline_outer(zipped_entries).alias("type", "game")
    )
    merged_df = exploded_df.groupBy(*_SCALAR_COLUMNS, "sprite").agg(
        doc.build_slot_map(F.collect_set("type")).alias("type_slots"),
        F.sort_array(F.collect_set("game")).alias("game_names"),
    )
    return _finalize_clean_rows(merged_df, scale_units=True)


def has_types_and_games() -> Column:
    """Return whether `types` and `game_indices` are both non-empty, as the incremental cleaner requires."""
    return doc.is_non_empty("types") & doc.is_non_empty("game_indices")


def to_serving_rows(clean_df: DataFrame) -> DataFrame:
    """Replace the slot map with `type_slots_ordered`, an array of the primary and secondary type."""
    return clean_df.withColumn("type_slots_ordered", doc.ordered_types()).drop(
        "type_slots"
    )


def with_type_columns(serving_df: DataFrame) -> DataFrame:
    """Add `primary_type` and `secondary_type` columns to serving rows."""
    ordered_types = F.col("type_slots_ordered")
    return serving_df.withColumns(
        {"primary_type": ordered_types[0], "secondary_type": ordered_types[1]}
    )


def stringify_collections(clean_df: DataFrame) -> DataFrame:
    """Format the slot map and game set as strings for reports and CSV exports."""
    return clean_df.withColumns(
        {
            "type_slots": doc.format_slots(),
            "game_names": doc.join_with_commas("game_names"),
        }
    )


def _finalize_clean_rows(flattened_df: DataFrame, scale_units: bool) -> DataFrame:
    weight, height = (
        doc.to_metric_units(name) if scale_units else F.col(name)
        for name in ("weight", "height")
    )
    return flattened_df.withColumns(
        {
            "name": doc.format_display_name(),
            "weight": weight,
            "height": height,
            "bmi": doc.bmi(weight, height),
        }
    )
