"""Shared helpers for plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from bestiary.model import DOCUMENT_SCHEMA, struct_of
from bestiary.operators.clean import clean, to_serving_rows
from bestiary.operators.evolution import conform_to_schema, extended
from bestiary.operators.history import collect_harvest_epochs
from bestiary.sources.dataset import read_input, read_repartitioned
from bestiary.sources.stored import StoredTable

REPORT_COLUMNS = ("name", "base_experience", "height", "weight")

# The document schema, extended with fields that the service has announced but not all documents have.
ANNOUNCED_SCHEMA = extended(
    DOCUMENT_SCHEMA,
    struct_of(
        catch_rate=LongType(),
        calls=struct_of(seconds=DoubleType()),
        sprites=struct_of(front_alt=StringType()),
    ),
)


def read_serving_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored documents in the dashboard's serving format. Unused columns are pruned from the scan."""
    return to_serving_rows(clean(read_input(spark, data_dir, "creatures")))


def init_creatures_table(
    spark: SparkSession, data_dir: str, path: str, *, by_id_range: bool = False
) -> StoredTable:
    """Initialize a stored table from the data directory's `creatures` table."""
    return StoredTable(spark, path, by_id_range=by_id_range).adopt(
        read_repartitioned(spark, data_dir, "creatures")
    )


def get_epochs_to_run(df: DataFrame) -> list[int]:
    """Return the harvest epochs, oldest first, or [0] if there are none so that a plan still creates its tables."""
    return collect_harvest_epochs(df) or [0]


def with_announced_fields(documents: DataFrame) -> DataFrame:
    """Add any announced fields missing from the documents' schema, filled with nulls."""
    return conform_to_schema(documents, extended(documents.schema, ANNOUNCED_SCHEMA))


def announced_values() -> Sequence[Column]:
    return (
        F.col("catch_rate"),
        F.col("sprites.front_alt").alias("sprite_alt"),
        F.col("calls.seconds").alias("call_seconds"),
    )


def game_entries() -> Column:
    return F.array_size("game_indices").alias("game_entries")


def move_entries() -> Column:
    return F.array_size("moves").alias("move_entries")
