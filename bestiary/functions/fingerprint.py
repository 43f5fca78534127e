"""Content hashes for comparing documents without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from bestiary.functions.quoting import quoted
from bestiary.model import content_fields

# Pinned so that hashes are independent of session config and timestamps keep microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SEPARATOR = "|"
HASH_BITS = 256


def hash_columns(col_names: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the given columns serialised as one JSON object.

    Values are keyed by column name, so nulls and embedded separators cannot cause collisions.
    Null fields are omitted, so adding columns to a table does not change existing hashes.
    """
    return F.sha2(F.to_json(F.struct(*map(quoted, col_names)), JSON_OPTIONS), HASH_BITS)


def content_hash(rows: DataFrame) -> Column:
    """Hash the content fields. Two rows have the same hash exactly when their documents match, ignoring ids."""
    return hash_columns(content_fields(rows))


def content_digest(rows: DataFrame) -> Column:
    """Return `content_hash` as a 32-byte binary value, to reduce shuffle size."""
    return F.unhex(content_hash(rows))


def delimited_hash(rows: DataFrame) -> Column:
    """Return the SHA-256 of the content fields joined with '|', with nested fields serialised as JSON.

    Provided for compatibility with hashes stored by other loaders. It skips nulls and does not
    escape the separator, so different documents can collide; prefer `content_hash`.
    """
    nested_cols = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    values = [
        (
            F.to_json(quoted(name), JSON_OPTIONS)
            if name in nested_cols
            else F.col(quoted(name)).cast("string")
        )
        for name in content_fields(rows)
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *values), HASH_BITS)
