"""Flatten nested arrays into rows and columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.documents import stat_columns
from bestiary.model import STAT_NAMES
from bestiary.operators.evolution import paths


def unnest(
    df: DataFrame, array_columns: Sequence[str], *, keep_empty: bool
) -> DataFrame:
    """Explode each array column, producing one row per combination of elements within a document.

    With `keep_empty`, a null or empty array yields one null element; otherwise the row is dropped.
    """
    explode = F.explode_outer if keep_empty else F.explode
    return reduce(
        lambda acc, name: acc.withColumn(name, explode(name)), array_columns, df
    )


def extract_fields(
    df: DataFrame, keep: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    """Select the `keep` columns plus one column per dotted path. A null parent field yields null."""
    return df.select(*keep, *(F.col(path).alias(name) for name, path in fields.items()))


def build_child_table(documents: DataFrame, array_column: str) -> DataFrame:
    """Return one row per array element, with `id`, a zero-based `position`, and all of the element's fields.

    Structs are flattened, so `move.name` becomes `move_name`. Nested arrays are not exploded.
    """
    element_type = documents.schema[array_column].dataType.elementType
    leaf_paths = [
        path
        for path, data_type in paths(element_type)
        if data_type.typeName() != "struct" and "[]" not in path
    ]
    exploded = documents.select(
        "id", F.posexplode(array_column).alias("position", "entry")
    )
    return extract_fields(
        exploded,
        ["id", "position"],
        {path.replace(".", "_"): f"entry.{path}" for path in leaf_paths},
    )


def pivot_stats(documents: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Pivot stats into columns and add their `total` and `best_stat`, the highest stat (ties broken by name)."""
    pivoted = documents.select(*keep, *stat_columns())
    max_value = F.greatest(*STAT_NAMES)
    best_stat = F.coalesce(
        *(F.when(F.col(name) == max_value, name) for name in sorted(STAT_NAMES))
    )
    return pivoted.withColumns(
        {"total": reduce(add, map(F.col, STAT_NAMES)), "best_stat": best_stat}
    )
