"""Loading parsed harvests into the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions.fingerprint import delimited_hash
from bestiary.jobs.chains import Lake, load_and_refresh
from bestiary.jobs.star_schema import StarSchema
from bestiary.operators import history
from bestiary.operators.feed import has_new_values
from bestiary.plans.common import (
    REPORT_COLUMNS,
    init_creatures_table,
    get_epochs_to_run,
    game_entries,
)
from bestiary.sources.dataset import read_input
from bestiary.sources.workspace import new_workspace_path

# Minimum number of refreshes in the incremental pipeline, provided it has at least that many loads.
NUM_REFRESHES = 2


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's '|'-delimited content hash, which excludes its key and timestamps."""
    records = read_input(spark, data_dir, "harvest_docs")
    return records.select(
        "record_id", "id", delimited_hash(records).alias("hash")
    ).distinct()


def fingerprint_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's content hash, as used by the stored table, and the first record with the same content."""
    return history.find_first_occurrences(read_input(spark, data_dir, "harvest_docs"))


def load_and_refresh_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental pipeline from harvests through the change feed, and return the clean table's rows."""
    lake = Lake.under(new_workspace_path(spark, "incremental-chain"))
    records = read_input(spark, data_dir, "harvest_docs")
    epochs = get_epochs_to_run(records)
    clean_table = load_and_refresh(
        records, lake, epochs, loads_per_refresh=max(len(epochs) // NUM_REFRESHES, 1)
    )
    game_names = doc.join_with_commas("game_names").alias("game_names")
    return clean_table.read().select(
        "id", "_change_type", "_commit_version", "name", "weight", "height", game_names
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each harvest into dimension and link tables with stable keys, and return the links."""
    star_schema = StarSchema(spark, new_workspace_path(spark, "star"))
    records = read_input(spark, data_dir, "harvest_docs")
    for epoch in get_epochs_to_run(records):
        star_schema.load_harvest(records, epoch)
    return star_schema.named_links()
