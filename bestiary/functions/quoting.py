"""SQL quoting and escaping for field names and types derived from input data."""

from collections.abc import Callable

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quoted(name: str) -> str:
    """Quote a field name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_sql(data_type: DataType, rename: Callable[[str], str] = str) -> str:
    """Render a type as DDL without nullability, applying `rename` to field names. Equal DDL means equivalent types."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"{quoted(rename(f.name))}:{type_sql(f.dataType, rename)}"
                for f in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType, rename)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)},{type_sql(data_type.valueType, rename)}>"
    return data_type.simpleString()


def struct_sql(source_sql: str, field_exprs: dict[str, str]) -> str:
    """Build SQL for a struct of the given field expressions, which is null when `source_sql` is null."""
    struct_args = ", ".join(
        f"{string_literal_sql(name)}, {expr}" for name, expr in field_exprs.items()
    )
    return f"CASE WHEN {source_sql} IS NOT NULL THEN named_struct({struct_args}) END"
