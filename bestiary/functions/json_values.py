"""Strict JSON parsing built on Spark's variant type.

`from_json` and variant casts are lenient: they accept trailing content and coerce "12" to 12.
These helpers require the entire string to be valid JSON and each value to have the expected JSON type.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from bestiary.functions.quoting import string_literal_sql, quoted, struct_sql, type_sql
from bestiary.model import json_key

# Variants are limited to 128 MB. JSON up to this size always fits, however it is encoded.
MAX_SAFE_VARIANT_BYTES = 16 << 20

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Predicates on the schema_of_variant result for each target type. All other types require a JSON string.
_VARIANT_TYPE_PREDICATES = {
    IntegralType: "= 'BIGINT'",
    FractionalType: "RLIKE '^(BIGINT|DOUBLE|DECIMAL)'",
    BooleanType: "= 'BOOLEAN'",
    VariantType: "<> 'VOID'",
}


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse a string column into a variant column, which is null unless the string is exactly one JSON value.

    Valid JSON that exceeds the variant size limit fails the job.
    """
    parse_sql = f"coalesce({_strict_parse_sql(json_col)}, CASE WHEN {_is_large_sql(json_col)} THEN {_null_or_size_error_sql(json_col, 'variant')} END)"
    return _with_column_evaluated_once(df, output_col, parse_sql)


def with_parsed_json_array(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse a JSON array or single object into an array-of-variants column, which is null for any other input.

    Large arrays are parsed element by element, so the variant size limit applies per element.
    An oversized element fails the job.
    """
    whole_value_sql = f"""transform(array({_strict_parse_sql(json_col)}), value -> CASE
        WHEN try_variant_get(value, '$', 'struct<id:variant>') IS NOT NULL THEN array(value)
        ELSE try_variant_get(value, '$', 'array<variant>') END)[0]"""
    per_element_sql = f"""transform(array({_parse_with_checksum_sql(json_col, 'value array<variant>, checksum bigint')}),
        framed -> CASE WHEN framed.checksum = xxhash64({quoted(json_col)}) THEN framed.value END)[0]"""
    first_char_sql = f"CASE WHEN {_is_large_sql(json_col)} THEN regexp_extract({quoted(json_col)}, '^[ \\t\\r\\n]*+(.)') END"
    parse_sql = f"""coalesce(
        CASE WHEN {first_char_sql} = '[' THEN {per_element_sql} ELSE {whole_value_sql} END,
        CASE WHEN {first_char_sql} IN ('[', '{{') THEN {_null_or_size_error_sql(json_col, 'array<variant>')} END)"""
    return _with_column_evaluated_once(df, output_col, parse_sql)


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, parse_sql: str
) -> DataFrame:
    # Duplicate object keys are valid JSON. Spark reads this setting at query planning time,
    # so it must stay enabled in the DataFrame's session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A single-row generator stops the optimiser from inlining the parse into every filter and projection.
    return df.withColumn(output_col, F.explode_outer(F.array(F.expr(parse_sql))))


def _strict_parse_sql(json_col: str) -> str:
    """Build SQL that parses JSON and rejects trailing content. The parser stops after the first value, so the
    input is wrapped in an array with its checksum, which is the second element only if nothing trails the value.
    """
    return f"""transform(
        array(try_parse_json(concat('[', {quoted(json_col)}, ',', xxhash64({quoted(json_col)}), ']'))),
        pair -> CASE WHEN try_variant_get(pair, '$[1]', 'bigint') = xxhash64({quoted(json_col)})
                     THEN try_variant_get(pair, '$[0]', 'variant') END)[0]"""


def _is_large_sql(json_col: str) -> str:
    return f"octet_length({quoted(json_col)}) > {MAX_SAFE_VARIANT_BYTES}"


def _parse_with_checksum_sql(json_col: str, schema_ddl: str) -> str:
    """Build SQL that wraps the input and its checksum in a JSON object and reads it with the streaming parser."""
    envelope_sql = f"""concat('{{"value":', {quoted(json_col)}, ',"checksum":', xxhash64({quoted(json_col)}), '}}')"""
    return f"from_json({envelope_sql}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})"


def _null_or_size_error_sql(json_col: str, null_type: str) -> str:
    """Build fallback SQL for a failed parse: null for malformed JSON, an error for valid but oversized JSON."""
    return f"""CASE WHEN {_parse_with_checksum_sql(json_col, 'checksum bigint')}.checksum = xxhash64({quoted(json_col)})
        THEN raise_error('a valid JSON document is too large to be parsed') ELSE CAST(NULL AS {null_type}) END"""


def is_object(variant_col: Column | str) -> Column:
    """Check whether a variant is a JSON object. Returns false for null."""
    return F.try_variant_get(variant_col, "$", "struct<id:variant>").isNotNull()


def members(variant_col: Column | str) -> Column:
    """Return a JSON object as a map from field name to variant, or null for any other value."""
    return F.try_variant_get(variant_col, "$", "map<string,variant>")


def elements(variant_col: Column | str, path: str = "$") -> Column:
    """Return the JSON array at `path` as an array of variants, or null for any other value."""
    return F.try_variant_get(variant_col, path, "array<variant>")


def has_non_null_value(variant_col: Column | str, path: str) -> Column:
    """Check whether `path` exists and is not JSON null."""
    value = F.try_variant_get(variant_col, path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def get_integer(variant_col: str, path: str) -> Column:
    """Return the number at `path` if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return F.expr(
        _scalar_cast_sql(
            f"try_variant_get({quoted(variant_col)}, '{path}', 'variant')", LongType()
        )
    )


def get_string(variant_col: str, path: str) -> Column:
    """Return the JSON string at `path`, or null for any other value."""
    return F.expr(
        _scalar_cast_sql(
            f"try_variant_get({quoted(variant_col)}, '{path}', 'variant')", StringType()
        )
    )


def typed(
    variant_col: str, schema: StructType, declared_schema: StructType | None = None
) -> Column:
    """Cast a variant column to a struct of `schema`. Missing, mistyped and out-of-range values become null.

    A string field absent from `declared_schema` was inferred, possibly from mixed types, so it accepts
    any JSON value and casts it to a string. By default all of `schema` is treated as declared.
    """
    json_key_ddl = _variant_leaf_type_sql(schema, json_key)
    column_ddl = _variant_leaf_type_sql(schema, str)
    extract_sql = f"try_variant_get({quoted(variant_col)}, '$', {string_literal_sql(json_key_ddl)})"
    if json_key_ddl != column_ddl:
        extract_sql = f"CAST({extract_sql} AS {column_ddl})"
    cast_sql = _checked_cast_sql(
        "root", schema, schema if declared_schema is None else declared_schema, 0
    )
    return F.expr(f"transform(array({extract_sql}), root -> {cast_sql})[0]")


def _variant_leaf_type_sql(data_type: DataType, rename: Callable[[str], str]) -> str:
    """Render a type as DDL with every leaf replaced by variant. Casting to it validates only the nesting."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"{quoted(rename(f.name))}:{_variant_leaf_type_sql(f.dataType, rename)}"
                for f in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_leaf_type_sql(data_type.elementType, rename)}>"
    if isinstance(data_type, MapType):
        return f"map<string,{_variant_leaf_type_sql(data_type.valueType, rename)}>"
    return "variant"


def get_declared_child_type(
    declared_type: DataType | None, field: str | None = None
) -> DataType | None:
    """Return the declared type of a struct's `field`, an array's elements or a map's values; None if undeclared."""
    if isinstance(declared_type, StructType):
        return declared_type[field].dataType if field in declared_type.names else None
    if field is None and isinstance(declared_type, (ArrayType, MapType)):
        return (
            declared_type.elementType
            if isinstance(declared_type, ArrayType)
            else declared_type.valueType
        )
    return None


def scalar_sql(
    value_sql: str, data_type: DataType, declared_type: DataType | None
) -> str:
    """Build SQL that casts a variant to a scalar type, yielding null if the value is incompatible."""
    return (
        f"try_cast({value_sql} AS string)"
        if data_type == StringType() and not declared_type
        else _scalar_cast_sql(value_sql, data_type)
    )


def _checked_cast_sql(
    value_sql: str, data_type: DataType, declared_type: DataType | None, depth: int
) -> str:
    if isinstance(data_type, StructType):
        fields = (
            (
                f.name,
                f"{value_sql}.{quoted(f.name)}",
                f.dataType,
                get_declared_child_type(declared_type, f.name),
            )
            for f in data_type
        )
        return struct_sql(
            value_sql,
            {name: _checked_cast_sql(*cast_args, depth) for name, *cast_args in fields},
        )
    item_var = f"item{depth}"
    declared_child = get_declared_child_type(declared_type)
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, {item_var} -> {_checked_cast_sql(item_var, data_type.elementType, declared_child, depth + 1)})"
    if isinstance(data_type, MapType):
        item_sql = _checked_cast_sql(
            item_var, data_type.valueType, declared_child, depth + 1
        )
        return f"transform_values({value_sql}, (key{depth}, {item_var}) -> {item_sql})"
    return scalar_sql(value_sql, data_type, declared_type)


def _scalar_cast_sql(value_sql: str, data_type: DataType) -> str:
    predicate = next(
        (
            sql
            for cls, sql in _VARIANT_TYPE_PREDICATES.items()
            if isinstance(data_type, cls)
        ),
        "= 'STRING'",
    )
    is_valid_sql = f"schema_of_variant({value_sql}) {predicate}"
    cast_sql = f"try_cast({value_sql} AS {type_sql(data_type)})"
    if data_type == DoubleType():
        is_valid_sql += f" AND abs({cast_sql}) < double('Infinity')"
    elif isinstance(data_type, FractionalType):
        is_valid_sql += (
            f" AND double(string({cast_sql})) = try_cast({value_sql} AS double)"
        )
    return f"CASE WHEN {is_valid_sql} THEN {cast_sql} END"
