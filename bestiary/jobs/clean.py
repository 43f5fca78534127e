"""Full rebuilds of the clean and serving tables."""

from pyspark.sql import SparkSession

from bestiary.operators.clean import clean, clean_and_merge_history, to_serving_rows
from bestiary.sources.table import Table, read_table


def rebuild_clean(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    pool: bool = False,
    label: str = ""
) -> Table:
    """Clean the source table and overwrite the destination's data and schema with the result.

    Set `pool` for a history table to merge documents with equal scalar values into one row.
    Readers see the previous version until the write completes.
    """
    documents_df = read_table(spark, source)
    table = Table(spark, destination)
    table.replace(
        clean_and_merge_history(documents_df) if pool else clean(documents_df), label
    )
    return table


def rebuild_serving(spark: SparkSession, source: str, destination: str) -> Table:
    """Overwrite the serving table with clean rows and their ordered types, sorted by name within each file.

    Sorting lets lookups by name skip most Parquet pages in each file.
    """
    table = Table(spark, destination)
    table.replace(
        to_serving_rows(clean(read_table(spark, source))).sortWithinPartitions(
            "name", "id"
        )
    )
    return table
