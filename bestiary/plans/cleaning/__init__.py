"""Plans that clean nested documents and flatten them into tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.jobs.clean import rebuild_clean, rebuild_serving
from bestiary.jobs.maintenance import explode_child_tables
from bestiary.model import CHANGE_ORDER, LINEAGE_COLUMNS
from bestiary.operators import nested
from bestiary.operators.clean import stringify_collections, with_type_columns
from bestiary.operators.feed import has_new_values
from bestiary.sources.dataset import input_path, read_input
from bestiary.sources.workspace import new_workspace_path

_LIST_COLUMNS = ("types", "game_indices")
_TYPE_FIELDS = {"slot": "types.slot", "type_name": "types.type.name"}
_GAME_FIELDS = {"game_name": "game_indices.version.name"}

# Maps each child table to its (name column, amount column).
_ENTRY_COLUMNS = {
    "abilities": ("ability_name", "slot"),
    "forms": ("name", None),
    "held_items": ("item_name", "rarity"),
    "moves": ("move_name", "learn_level"),
    "stats": ("stat_name", "base_stat"),
}


def rebuild_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from the stored documents and return its rows."""
    return stringify_collections(
        rebuild_clean(
            spark, input_path(data_dir, "creatures"), new_workspace_path(spark, "clean")
        ).read()
    )


def clean_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history table, merging the types and games of documents with identical scalar values."""
    table = rebuild_clean(
        spark,
        input_path(data_dir, "harvest_docs"),
        new_workspace_path(spark, "clean"),
        pool=True,
    )
    return stringify_collections(table.read())


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's serving table and return each creature's two types and game count."""
    table = rebuild_serving(
        spark, input_path(data_dir, "creatures"), new_workspace_path(spark, "serving")
    )
    game_count = F.array_size("game_names").alias("game_count")
    return with_type_columns(table.read()).select(
        "id", "name", "primary_type", "secondary_type", "sprite", game_count
    )


def unnest_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per creature, type and game, keeping creatures that have no types or no games."""
    exploded = nested.unnest(
        read_input(spark, data_dir, "creatures"), _LIST_COLUMNS, keep_empty=True
    )
    fields = {
        "sprite": "sprites.front_default",
        **_TYPE_FIELDS,
        "game_index": "game_indices.game_index",
        **_GAME_FIELDS,
    }
    return nested.extract_fields(exploded, ["id", "name"], fields)


def unnest_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per upsert, type and game, with the change's lineage columns."""
    upserts = read_input(spark, data_dir, "creature_changes").where(has_new_values())
    deduplicated = upserts.select(
        "id", *LINEAGE_COLUMNS, *_LIST_COLUMNS
    ).dropDuplicates(["id", *CHANGE_ORDER])
    exploded = nested.unnest(deduplicated, _LIST_COLUMNS, keep_empty=False)
    return nested.extract_fields(
        exploded, ["id", *LINEAGE_COLUMNS], {**_TYPE_FIELDS, **_GAME_FIELDS}
    )


def unpack_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one child table per nested array and return the name and amount of every entry."""
    documents = read_input(spark, data_dir, "creatures")
    tables = explode_child_tables(
        documents, new_workspace_path(spark, "children"), list(_ENTRY_COLUMNS)
    )
    child_dfs = [
        tables[list_name]
        .read()
        .select(
            "id",
            F.lit(list_name).alias("list_name"),
            "position",
            F.col(name_column).alias("entry_name"),
            (F.col(amount_column) if amount_column else F.lit(None).cast("long")).alias(
                "amount"
            ),
        )
        for list_name, (name_column, amount_column) in _ENTRY_COLUMNS.items()
    ]
    return reduce(DataFrame.union, child_dfs)


def stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each creature's six stats into columns, adding their total and the highest stat."""
    return nested.pivot_stats(read_input(spark, data_dir, "creatures"))
