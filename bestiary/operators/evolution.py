"""Schema evolution: infer schemas from JSON, merge them, and conform rows to a new schema."""

import re
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from bestiary.functions import json_values as js
from bestiary.functions.quoting import quoted, struct_sql, type_sql
from bestiary.model import (
    METADATA_COLUMNS,
    DOCUMENT_SCHEMA,
    ESCAPE_PREFIX,
    escape_json_key,
    json_key,
    drop_metadata_fields,
)
from bestiary.session import setting

_QUOTED_NAME_OR_OBJECT = re.compile(r"(`(?:[^`]|``)*`)|OBJECT<")
_NESTED_TYPES = (ArrayType, MapType, StructType)


class SchemaMismatch(ValueError):
    """Raised when incoming fields do not match the table's and schema evolution is disabled."""


def infer_schema(documents_df: DataFrame) -> StructType:
    """Infer a common schema for all JSON objects in the variant column `document`, in one aggregation.

    Numbers become long or double, and mixed types become string. An always-null field stays void so that
    a later snapshot can still set its type. Apply `escape_field_names` and `to_parquet_type` before writing.
    """
    return infer_schemas(documents_df, F.lit(True)).get(True, StructType())


def infer_schemas(
    documents_df: DataFrame, group_key: Column
) -> dict[object, StructType]:
    """Infer one schema per value of a low-cardinality `group_key`, such as the snapshot. See `infer_schema`."""
    with setting(documents_df.sparkSession, "spark.sql.caseSensitive", "true"):
        schema_rows = (
            documents_df.groupBy(group_key)
            .agg(F.schema_of_variant_agg("document"))
            .collect()
        )
    return {
        key: _replace_variant_with_string(
            DataType.fromDDL(
                _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", ddl)
            )
        )
        for key, ddl in schema_rows
        if ddl.startswith("OBJECT")
    }


def covering(first: DataType, second: DataType) -> DataType:
    """Widen two types to the common type that schema inference over both inputs would produce."""
    if isinstance(first, NullType) or isinstance(second, NullType):
        return second if isinstance(first, NullType) else first
    if {first.typeName(), second.typeName()} == {"long", "double"}:
        return DoubleType()
    return _merge_nested_types(first, second, covering) or (
        first if type_sql(first) == type_sql(second) else StringType()
    )


def extended(known: DataType, incoming: DataType) -> DataType:
    """Add the new fields of `incoming` to `known`, at any depth, without changing existing types."""
    return _merge_nested_types(known, incoming, extended) or known


def apply_declared_types(inferred: DataType, declared: DataType) -> DataType:
    """Override types in `inferred` with those in `declared`, for fields present in both."""
    if isinstance(inferred, StructType) and isinstance(declared, StructType):
        declared_types = _get_field_types(declared)
        return _build_struct(
            {
                f.name: apply_declared_types(
                    f.dataType, declared_types.get(f.name, f.dataType)
                )
                for f in inferred
            }
        )
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(
            apply_declared_types(inferred.elementType, declared.elementType)
        )
    return declared


def escape_field_names(inferred: StructType, known: StructType) -> StructType:
    """Convert a schema's JSON keys to safe column names. No field is dropped, and those in `known` keep their names.

    Spark resolves names case-insensitively, and tables reserve columns such as `hash` and those starting
    with an underscore. Keys that could collide in either way are escaped with `escape_json_key`.
    """

    def escape_fields(
        data_type: DataType, known_type: DataType | None, reserved: Collection[str] = ()
    ) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(
                escape_fields(
                    data_type.elementType,
                    (
                        known_type.elementType
                        if isinstance(known_type, ArrayType)
                        else None
                    ),
                )
            )
        if not isinstance(data_type, StructType):
            return data_type
        known_types = (
            _get_field_types(known_type) if isinstance(known_type, StructType) else {}
        )
        column_by_key = {json_key(name): name for name in known_types}
        used_names = {*reserved, *(name.lower() for name in known_types)}
        for key in (key for key in data_type.names if key not in column_by_key):
            has_collision = key.lower() in used_names or key.startswith(
                (ESCAPE_PREFIX, "_") if reserved else ESCAPE_PREFIX
            )
            column_by_key[key] = (
                escape_json_key(key) if has_collision or not key else key
            )
            used_names.add(key.lower())
        return _build_struct(
            {
                column_by_key[f.name]: escape_fields(
                    f.dataType, known_types.get(column_by_key[f.name])
                )
                for f in data_type
            }
        )

    return escape_fields(
        inferred,
        extended(drop_metadata_fields(known), DOCUMENT_SCHEMA),
        METADATA_COLUMNS,
    )


def to_parquet_type(data_type: DataType) -> DataType:
    """Return a Parquet-compatible type by replacing void types and empty structs with string."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_parquet_type(data_type.elementType))
    if isinstance(data_type, StructType) and data_type.fields:
        return _build_struct(
            {field.name: to_parquet_type(field.dataType) for field in data_type}
        )
    return StringType() if isinstance(data_type, (NullType, StructType)) else data_type


def paths(schema: StructType) -> Iterator[tuple[str, DataType]]:
    """Yield every field path in a schema with its type, e.g. `types`, `types[]` and `types[].slot`."""

    def walk(path: str, data_type: DataType) -> Iterator[tuple[str, DataType]]:
        yield path, data_type
        if isinstance(data_type, ArrayType):
            yield from walk(f"{path}[]", data_type.elementType)
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(f"{path}.{field.name}", field.dataType)

    for field in schema:
        yield from walk(field.name, field.dataType)


def require_same_fields(known: StructType, incoming: StructType) -> None:
    """Raise `SchemaMismatch` if `incoming` lacks a known column or has a new field at any depth."""
    missing = sorted(set(known.names) - set(incoming.names))
    added = sorted(
        dict(paths(extended(known, incoming))).keys() - dict(paths(known)).keys()
    )
    if missing or added:
        raise SchemaMismatch(
            f"new fields {added}, missing fields {missing}; allow schema evolution to load this"
        )


def variant_to_columns(
    documents_df: DataFrame,
    schema: StructType,
    declared: StructType | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns, then expand the variant column `document` per `schema`. See `json_values.typed`."""
    # Using a generator stops the optimiser from duplicating the conversion in every column and filter.
    return documents_df.select(
        *keep, F.inline(F.array(js.typed("document", schema, declared)))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to `schema`, matching fields by name at any depth and filling missing fields with null."""
    if type_sql(df.schema) == type_sql(schema):
        return df
    source_types = _get_field_types(df.schema)
    return df.selectExpr(
        *(
            f"{_build_cast_sql(quoted(f.name), source_types.get(f.name), f.dataType, 0)} AS {quoted(f.name)}"
            for f in schema
        )
    )


def _build_cast_sql(
    expr: str, source: DataType | None, target: DataType, depth: int
) -> str:
    if source is not None and type_sql(source) == type_sql(target):
        return expr
    if isinstance(source, StructType) and isinstance(target, StructType):
        source_types = _get_field_types(source)
        return struct_sql(
            expr,
            {
                f.name: _build_cast_sql(
                    f"{expr}.{quoted(f.name)}",
                    source_types.get(f.name),
                    f.dataType,
                    depth,
                )
                for f in target
            },
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        item = f"item{depth}"
        return f"transform({expr}, {item} -> {_build_cast_sql(item, source.elementType, target.elementType, depth + 1)})"
    if isinstance(source, _NESTED_TYPES) and isinstance(target, StringType):
        return f"to_json({expr})"
    if (
        source is None
        or isinstance(source, _NESTED_TYPES)
        or isinstance(target, _NESTED_TYPES)
    ):
        return f"CAST(NULL AS {type_sql(target)})"
    return f"try_cast({expr} AS {type_sql(target)})"


def _merge_nested_types(
    first: DataType,
    second: DataType,
    merge_fn: Callable[[DataType, DataType], DataType],
) -> DataType | None:
    """Merge two array types or two struct types with `merge_fn`, appending new fields. Return None for other types."""
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(merge_fn(first.elementType, second.elementType))
    if isinstance(first, StructType) and isinstance(second, StructType):
        fields = _get_field_types(first)
        for name, data_type in _get_field_types(second).items():
            fields[name] = (
                merge_fn(fields[name], data_type) if name in fields else data_type
            )
        return _build_struct(fields)
    return None


def _replace_variant_with_string(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return _build_struct(
            {
                field.name: _replace_variant_with_string(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_variant_with_string(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType) else data_type


def _get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _build_struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )
