"""SparkSession helpers. `open_session` is for the CLI and tests; library functions accept any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading nested documents generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Nested documents compress well and are costly to decode, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def open_session(
    app_name: str = "bestiary",
    master: str | None = None,
    extra_config: Mapping[str, str] = {},
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **extra_config}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value for the actions inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing parallelism when reading many paths. By default Spark runs a task per file just to get its size."""
    cores = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores)
    )


def disable_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """List explicit file paths on the driver where lookups are cheap, so tasks need not send each status back."""
    return setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.threshold",
        str((1 << 31) - 1),
    )


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the open cost for scanning landing files. The 4 MB default limits a task to 32 files, however small."""
    return setting(spark, "spark.sql.files.openCostInBytes", "64k")


def disable_write_sort(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip the sort when writing to a few partitions. By default Spark sorts all rows to keep only one file open."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "8")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples. Using Arrow avoids Python workers in downstream query plans."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
