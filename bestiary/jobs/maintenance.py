"""Maintenance jobs that rewrite, validate or summarise tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators import history, sketches
from bestiary.operators.nested import build_child_table
from bestiary.operators.quality import with_rule_violations
from bestiary.session import run_concurrently, disable_write_sort
from bestiary.sources.table import Table

CHILD_LISTS = ("abilities", "forms", "held_items", "moves", "stats")


def explode_child_tables(
    documents_df: DataFrame, destination: str, array_cols: Sequence[str] = CHILD_LISTS
) -> dict[str, Table]:
    """Explode each array column into a flat table at `<destination>/<column>`. Each write scans only its own array."""
    tables = {
        name: Table(documents_df.sparkSession, f"{destination}/{name}")
        for name in array_cols
    }
    run_concurrently(
        documents_df.sparkSession,
        *(
            partial(tables[name].replace, build_child_table(documents_df, name))
            for name in array_cols
        ),
    )
    return tables


def compact_history(records_df: DataFrame, destination: str) -> Table:
    """Write the latest record per id in each harvest, partitioned by `snapshot_epoch`.

    Records without an id are added to `<destination>/without_id`. `records_df` may be read from the
    destination itself; readers see the previous version until the write completes.
    """
    spark = records_df.sparkSession
    table = Table(spark, destination)
    missing_id_table = Table(spark, f"{destination}/without_id")
    records_df = records_df.drop("replaced")
    missing_id_df = records_df.where(~history.has_id())
    missing_id_table.replace(
        missing_id_df.unionByName(
            missing_id_table.read_or(missing_id_df), allowMissingColumns=True
        ).dropDuplicates(["record_id"])
    )
    table.replace(history.compacted(records_df), partition_by=["snapshot_epoch"])
    return table


def validate_records(records_df: DataFrame, destination: str) -> Table:
    """Write one row per record and violated rule to `<destination>/findings`, and return that table.

    The records are written to `<destination>/records`, partitioned by the `sound` flag (true if valid).
    """
    spark = records_df.sparkSession
    records_table = Table(spark, f"{destination}/records")
    findings_table = Table(spark, f"{destination}/findings")
    validated_df = with_rule_violations(records_df).withColumn(
        "sound", F.array_size("findings") == 0
    )
    with disable_write_sort(spark):
        records_table.replace(validated_df, partition_by=["sound"])
    invalid_df = records_table.read().where(~F.col("sound"))
    findings_table.replace(
        invalid_df.select("record_id", F.explode("findings").alias("rule"), "id")
    )
    return findings_table


def update_game_sketches(records_df: DataFrame, destination: str) -> Table:
    """Append sketches of these records to the table. Sketches are mergeable, so reprocessing records is safe."""
    table = Table(records_df.sparkSession, destination)
    table.append(sketches.build_game_sketches(records_df))
    return table
