"""Data quality checks and column profiling for harvested documents, run before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StringType

from bestiary.functions import documents as doc
from bestiary.functions.fingerprint import hash_columns
from bestiary.functions.quoting import quoted
from bestiary.model import FETCH_ORDER, content_fields
from bestiary.operators.history import HARVEST_KEY, has_id, get_latest_fetches
from bestiary.operators.sieve import KeyPrefilter


def document_rules() -> dict[str, Column]:
    """Return the row-level validation rules by name. Each condition is true when its rule is violated."""

    def is_blank(text: Column) -> Column:
        return F.coalesce(text, F.lit("")) == ""

    distinct_types = F.array_distinct(doc.type_entries())
    return {
        "missing_id": F.col("id").isNull(),
        "missing_name": is_blank(F.col("name")),
        "bad_size": ~F.coalesce(
            (F.col("height") > 0) & (F.col("weight") > 0), F.lit(False)
        ),
        "no_types": ~doc.is_non_empty("types"),
        "incomplete_type": F.array_size(doc.type_entries()) < F.array_size("types"),
        "slot_conflict": F.array_size(F.array_distinct(distinct_types["slot"]))
        < F.array_size(distinct_types),
        "no_games": ~doc.is_non_empty("game_indices"),
        "no_sprite": is_blank(doc.sprite()),
    }


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Deduplicate records and add `findings`, the names of the rules that each one violates.

    In addition to `document_rules`, a record is flagged as superseded if its id was fetched again in the same harvest.
    That check uses `record_id` as the join key, which avoids skew when one id has many records.
    Records that are neither duplicated nor superseded are validated without a shuffle.
    """
    latest = get_latest_fetches(records.select(*HARVEST_KEY, *FETCH_ORDER)).select(
        "record_id", F.lit(True).alias("_final")
    )
    rules = {
        **document_rules(),
        "superseded": F.col("id").isNotNull() & F.col("_final").isNull(),
    }
    record_counts = records.groupBy("record_id").agg(
        F.count("*").alias("copies"), F.bool_or(has_id()).alias("keyed")
    )
    is_duplicate_or_superseded = (F.col("copies") > 1) | (
        F.col("keyed") & F.col("_final").isNull()
    )
    prefilter = KeyPrefilter(
        record_counts.join(latest, "record_id", "left").where(
            is_duplicate_or_superseded
        ),
        ["record_id"],
    )
    flagged = (
        prefilter.passed(records)
        .dropDuplicates(["record_id"])
        .join(latest, "record_id", "left")
    )
    flagged = flagged.unionByName(
        prefilter.stopped(records).withColumn("_final", F.lit(True))
    )
    return flagged.withColumn("findings", doc.matching_condition_names(rules)).drop(
        "_final"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and the maximum length per harvest and content field.

    Records are reduced to field lengths before deduplication, and nested values are compared by hash,
    so full documents are never shuffled.
    """
    field_types = {
        name: records.schema[name].dataType for name in content_fields(records)
    }
    lengths = F.array(
        *(_value_length(name, data_type) for name, data_type in field_types.items())
    )
    equality_keys = F.array(
        *(_equality_key(name, data_type) for name, data_type in field_types.items())
    )
    length = F.col("length")
    length_stats = (
        records.select("record_id", "snapshot_epoch", lengths.alias("lengths"))
        .distinct()
        .select("snapshot_epoch", F.posexplode("lengths").alias("place", "length"))
        .groupBy("snapshot_epoch", "place")
        .agg(
            F.count("*").alias("records"),
            F.count_if(length.isNull()).alias("null_values"),
            F.count_if(length == 0).alias("empty_values"),
            F.max(F.when(length >= 0, length)).alias("max_length"),
        )
    )
    distinct_counts = (
        records.select(
            "snapshot_epoch", F.posexplode(equality_keys).alias("place", "value")
        )
        .groupBy("snapshot_epoch", "place")
        .agg(F.count_distinct("value").alias("distinct_values"))
    )
    field_name = F.get(F.lit(list(field_types)), "place").alias("field")
    return length_stats.join(distinct_counts, ["snapshot_epoch", "place"]).select(
        "snapshot_epoch",
        field_name,
        "records",
        "null_values",
        "empty_values",
        "distinct_values",
        "max_length",
    )


def _value_length(name: str, data_type: DataType) -> Column:
    """Return the array size or string length in code points, -1 for other types, and null for null values."""
    if isinstance(data_type, ArrayType):
        return F.array_size(quoted(name))
    if isinstance(data_type, StringType):
        return F.length(quoted(name))
    return F.when(F.col(quoted(name)).isNotNull(), -1)


def _equality_key(name: str, data_type: DataType) -> Column:
    """Return a binary key that is equal if and only if the values are equal, and null for null values."""
    if isinstance(data_type, AtomicType):
        return F.col(quoted(name)).cast("string").cast("binary")
    return F.when(F.col(quoted(name)).isNotNull(), F.unhex(hash_columns([name])))
