"""Lossless loading of JSON into a table with a fixed schema."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bestiary.functions import json_values as js
from bestiary.functions.fingerprint import JSON_OPTIONS
from bestiary.functions.pointers import patched
from bestiary.functions.quoting import quoted, type_sql
from bestiary.functions.unfit import (
    unfit_values,
    with_numbers_restored,
    with_numbers_spelt,
)
from bestiary.model import escape_json_key, json_key
from bestiary.operators import landing
from bestiary.session import run_concurrently
from bestiary.sources.table import Table
from bestiary.sources.workspace import cached

SOURCE, POSITION, RESCUED = _OWN_COLUMNS = "_source", "_position", "_rescued"


def load_losslessly(
    raw_df: DataFrame, schema: StructType, destination: str, label: str = ""
) -> Table:
    """Parse the JSON `content` of each `source` and append its documents to a table with the given `schema`.

    The content is a single document, an array of documents, or a file split from `read_files`. Types are never
    coerced: a value with a mismatched JSON type or no matching column is kept verbatim in the row's `_rescued`
    list, and its column, if any, is null. `_source` and the 1-based `_position` record each row's lineage. Content
    that is not a valid array or object goes to `<destination>/quarantine`. The load is skipped if its `label` has
    already been committed.
    """
    spark = raw_df.sparkSession
    table = Table(spark, destination)
    quarantine = Table(spark, f"{destination}/quarantine")
    names = (
        escape_json_key(name) if name.lower() in _OWN_COLUMNS else name
        for name in schema.names
    )
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )
    escaped_df = raw_df.withColumns(
        {
            "original_length": F.length("content"),
            "content": with_numbers_spelt("content"),
        }
    )
    escaped_df = escaped_df.withColumn(
        "spelt", F.length("content") != F.col("original_length")
    )
    with cached(landing.entries(escaped_df), on_disk=True) as parsed:
        unescaped = F.when(
            F.col("spelt"), F.parse_json(with_numbers_restored(F.to_json("document")))
        )
        documents = parsed.where(landing.is_document()).withColumn(
            "plain", F.coalesce(unescaped, "document")
        )
        rows = documents.select(
            F.col("source").alias(SOURCE),
            (F.col("position").cast("long") + 1).alias(POSITION),
            F.inline(F.array(js.typed("plain", schema))),
            unfit_values("document", schema, spelt=True).alias(RESCUED),
        )
        invalid = parsed.where(~F.col("valid")).select(
            "source", with_numbers_restored("rejected").alias("content")
        )
        run_concurrently(
            spark,
            lambda: table.append(rows, label),
            lambda: quarantine.append(invalid, label),
        )
    return table


def reconstruct_documents(df: DataFrame) -> DataFrame:
    """Return each row's `_source`, `_position` and original JSON `document`, up to null fields and field order."""

    def merge_rescued_values(typed_json: pa.Array, rescued: pa.Array) -> pa.Array:
        pairs = zip(typed_json.to_pylist(), rescued.to_pylist())
        documents = [
            patched(text, ((entry["path"], entry["value"]) for entry in entries))
            for text, entries in pairs
        ]
        return pa.array(documents, pa.string())

    data_schema = df.drop(*_OWN_COLUMNS).schema
    typed_json = F.to_json(
        F.struct(*map(quoted, data_schema.names)).cast(type_sql(data_schema, json_key)),
        JSON_OPTIONS,
    )
    return df.select(
        SOURCE,
        POSITION,
        F.arrow_udf(merge_rescued_values, "string")(typed_json, RESCUED).alias(
            "document"
        ),
    )
