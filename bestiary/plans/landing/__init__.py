"""Inspection and ingestion of the harvester's landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions import json_values as js
from bestiary.functions.http import OK
from bestiary.jobs import inspection, recovery, rescue
from bestiary.operators import evolution
from bestiary.operators.history import collect_harvest_epochs
from bestiary.plans.common import (
    ANNOUNCED_SCHEMA,
    REPORT_COLUMNS,
    init_creatures_table,
    announced_values,
    move_entries,
    with_announced_fields,
)
from bestiary.session import create_small_df, run_concurrently
from bestiary.sources.dataset import read_input, repartition_if_small
from bestiary.sources.replay import land_files
from bestiary.sources.workspace import materialize, new_workspace_path


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots in the landing folder with their size and validity, flagging the latest."""
    landing_path = _landed(spark, data_dir, new_workspace_path(spark, "catalog"))
    return inspection.catalog(
        spark, landing_path, arrivals=read_input(spark, data_dir, "landing_files")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level fields that each snapshot keeps, adds or drops."""
    return inspection.schema_drift(
        spark, _landed(spark, data_dir, new_workspace_path(spark, "drift"))
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save a merged schema for all landed documents, and return each field path with its type."""
    workspace = new_workspace_path(spark, "schemas")
    schema = inspection.save_schema(
        spark, _landed(spark, data_dir, workspace), f"{workspace}/schemas"
    )
    field_types = (
        (path, data_type.typeName().replace("void", "string"))
        for path, data_type in evolution.paths(schema)
    )
    return create_small_df(spark, field_types, "path string, data_type string")


def salvage_cut_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete documents from corrupt files, flagging those otherwise missing from their snapshot."""
    workspace = new_workspace_path(spark, "salvage")
    salvaged = recovery.salvage_files(
        spark, _landed(spark, data_dir, workspace), f"{workspace}/salvaged"
    )
    corrupt_files = salvaged.quarantine.read().select("file_name").distinct()
    documents = salvaged.documents.select(
        "file_name",
        (F.col("position") + 1).cast("int").alias("position"),
        "id",
        js.get_string("document", "$.name").alias("name"),
        js.get_integer("document", "$.weight").alias("weight"),
        F.array_size(js.elements("document", "$.moves")).alias("move_entries"),
        "needed",
    )
    documents = materialize(documents, "salvaged-documents")
    unrecoverable_files = corrupt_files.join(
        documents.select("file_name").distinct(), "file_name", "left_anti"
    )
    unrecoverable_files = unrecoverable_files.withColumns(
        {"position": F.lit(0), "needed": F.lit(False)}
    )
    return documents.unionByName(unrecoverable_files, allowMissingColumns=True)


def _landed(spark: SparkSession, data_dir: str, workspace: str) -> str:
    return land_files(
        read_input(spark, data_dir, "landing_files"), f"{workspace}/landing"
    )
