"""Creature document schema and the column names and constants shared by all tables."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_INTEGER = LongType()
_FLAG = BooleanType()
_NAME_STRUCT = struct_of(name=_TEXT)
_TYPES_ARRAY = ArrayType(struct_of(slot=_INTEGER, type=_NAME_STRUCT))

DOCUMENT_SCHEMA = struct_of(
    id=_INTEGER,
    name=_TEXT,
    base_experience=_INTEGER,
    height=_INTEGER,
    weight=_INTEGER,
    is_default=_FLAG,
    abilities=ArrayType(
        struct_of(ability=_NAME_STRUCT, is_hidden=_FLAG, slot=_INTEGER)
    ),
    forms=ArrayType(_NAME_STRUCT),
    game_indices=ArrayType(struct_of(game_index=_INTEGER, version=_NAME_STRUCT)),
    held_items=ArrayType(struct_of(item=_NAME_STRUCT, rarity=_INTEGER)),
    moves=ArrayType(
        struct_of(learn_level=_INTEGER, learn_method=_TEXT, move=_NAME_STRUCT)
    ),
    past_types=ArrayType(struct_of(era=_NAME_STRUCT, types=_TYPES_ARRAY)),
    species=_NAME_STRUCT,
    sprites=struct_of(back_default=_TEXT, front_default=_TEXT),
    stats=ArrayType(struct_of(base_stat=_INTEGER, effort=_INTEGER, stat=_NAME_STRUCT)),
    types=_TYPES_ARRAY,
)

STAT_NAMES = ("vigor", "might", "guard", "focus", "ward", "pace")

# Values of the _change_type column in a change feed.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

LINEAGE_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")

# Sort keys that order the rows of one id from earliest to latest.
FETCH_ORDER = ("fetched_at", "record_id")
CHANGE_ORDER = ("_commit_version", "_change_type")

# Identity and lineage columns, as opposed to document content.
METADATA_COLUMNS = frozenset(
    {
        "id",
        "hash",
        "commit_dt",
        "record_id",
        "snapshot_epoch",
        "fetched_at",
        "landed_at",
        "file_name",
        *LINEAGE_COLUMNS,
    }
)


# Column name prefix for document fields that collide with a metadata column or, ignoring case, with another field.
ESCAPE_PREFIX = "~"


def escape_json_key(key: str) -> str:
    """Escape a JSON key as a case-insensitively unique column name, e.g. `~hash`, or `~%4eame` for `Name`."""
    return ESCAPE_PREFIX + re.sub(
        "[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), key
    )


def json_key(column: str) -> str:
    """Return the original JSON key for a possibly escaped column name."""
    return unquote(column[1:]) if column.startswith(ESCAPE_PREFIX) else column


def drop_metadata_fields(schema: StructType) -> StructType:
    """Return the schema with only `id` and the document's content fields."""
    return StructType(
        [
            field
            for field in schema
            if field.name == "id" or field.name.lower() not in METADATA_COLUMNS
        ]
    )


def content_fields(df: DataFrame) -> list[str]:
    """Return the sorted names of the content columns, including any added by schema evolution."""
    return sorted(name for name in df.columns if name not in METADATA_COLUMNS)
