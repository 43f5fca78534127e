"""Readers for a data directory holding one catalogue's input tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# Up to this size per core, an input gets too few scan tasks to keep the cluster busy.
SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and repartition it if small, for expensive per-row work such as parsing or hashing."""
    return repartition_if_small(read_input(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. A large one has enough splits and is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(cores)
        if estimated_bytes <= cores * SMALL_TABLE_BYTES_PER_CORE
        else df
    )
