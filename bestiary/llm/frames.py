"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Collection
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import SLICE_BYTES, release_freed_memory, iter_slices
from bestiary.session import setting
from bestiary.sources.dataset import repartition_if_small
from bestiary.sources.workspace import materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MATERIALIZATION_CONFS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # A kernel's output can depend on input order. If a retried task produces different shuffle output,
    # Spark must not mix results from the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def prepare_for_udfs(df: DataFrame) -> DataFrame:
    """Prepare text data for Python UDFs by repartitioning small inputs and capping the Arrow batch size.

    The JVM and each Python worker retain off-heap buffers sized for the largest batch they have seen.
    The cap is a session config, so it persists after this call. The operators also work without this step.
    """
    df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    return repartition_if_small(df)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Run `kernel` as an Arrow UDF on slices of a text column. It must return one `return_type` value per text."""
    initialized = False

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        nonlocal initialized
        if not initialized:
            # Otherwise a reused worker keeps the peak memory footprint of its earlier tasks.
            release_freed_memory()
            initialized = True
        return pa.concat_arrays(
            [
                kernel(texts[batch_slice])
                for batch_slice in iter_slices(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_to_batch, return_type).asNondeterministic()(
        text_or_empty(text)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_temp_columns(
    df: DataFrame,
    temp_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and drop the `temp_cols` it adds, preserving any input columns with the same names."""
    renames = {
        column: unique_column_name(df, f"own_{column.lower()}")
        for column in df.columns
        if column.lower() in temp_cols
    }
    result = transform(df.withColumnsRenamed(renames)).drop(*temp_cols)
    return result.withColumnsRenamed(
        {alias: column for column, alias in renames.items()}
    )


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / float(1 << 53)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, cleaning up its upstream shuffle files."""
    with ExitStack() as stack:
        for key in _MATERIALIZATION_CONFS:
            stack.enter_context(setting(df.sparkSession, key, "true"))
        return materialize(df, label)
