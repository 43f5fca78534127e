"""Inspect a landing folder before loading it. Files can be of any size and are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.operators import evolution, landing
from bestiary.sources.landing import LandingFolder, SchemaLog


def catalog(
    spark: SparkSession, landing_folder: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """List each snapshot with its size and validity, using file modification times as arrival times.

    Copying a folder resets modification times. Pass an `arrivals` log (`file_name`, `landed_at`) to
    override them for every snapshot that has a logged time.
    """
    snapshots_df = landing.catalog(LandingFolder(spark, landing_folder).read())
    if arrivals is None:
        return snapshots_df
    # Join per snapshot rather than per file to avoid shuffling file contents.
    arrival_times_df = (
        landing.snapshot_files(arrivals)
        .groupBy("snapshot_epoch")
        .agg(F.max("landed_at"))
        .toDF("epoch", "logged")
    )
    joined_df = snapshots_df.join(
        arrival_times_df, F.col("snapshot_epoch").eqNullSafe(F.col("epoch")), "left"
    )
    return joined_df.withColumn(
        "last_landed_at", F.coalesce("logged", "last_landed_at")
    ).select(snapshots_df.columns)


def schema_drift(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Report the top-level fields that each snapshot keeps, adds or drops."""
    return landing.schema_drift(LandingFolder(spark, landing_folder).read())


def save_schema(
    spark: SparkSession, landing_folder: str, destination: str
) -> StructType:
    """Infer a merged schema from the documents in all valid files and append it to the `SchemaLog` at `destination`."""
    entries_df = landing.entries(LandingFolder(spark, landing_folder).read())
    schema = evolution.infer_schema(entries_df.where(landing.is_document()))
    SchemaLog(spark, destination).save(schema)
    return schema
