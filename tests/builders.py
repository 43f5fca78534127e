"""Builders for small test documents and tables. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bestiary.model import DOCUMENT_SCHEMA

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def _extend_document_schema(prefix_ddl: str, suffix_ddl: str = "") -> StructType:
    def parse_fields(ddl: str) -> list:
        return list(StructType.fromDDL(ddl)) if ddl else []

    return StructType(
        [*parse_fields(prefix_ddl), *DOCUMENT_SCHEMA, *parse_fields(suffix_ddl)]
    )


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def types(*entries: tuple) -> list[dict]:
    return [{"slot": slot, "type": {"name": name}} for slot, name in entries]


def games(*names: str | None) -> list[dict]:
    return [
        {"game_index": index, "version": {"name": name}}
        for index, name in enumerate(names)
    ]


def moves(*names: str) -> list[dict]:
    return [{"move": {"name": name}} for name in names]


def stats(**values: int | None) -> list[dict]:
    return [
        {"base_stat": value, "stat": {"name": name}} for name, value in values.items()
    ]


def document(id: int | None, name: str | None = "mossling", **fields) -> dict:
    defaults = {
        "base_experience": 64,
        "height": 7,
        "weight": 69,
        "sprites": {"front_default": f"img/{id}.png"},
        "types": types((1, "fern"), (2, "venom")),
        "game_indices": games("ashvane", "tidelorn"),
    }
    return {"id": id, "name": name, **defaults, **fields}


def make_record(
    record_id: int,
    epoch: int,
    id: int | None,
    name: str | None = "mossling",
    second: float = 0,
    **fields,
) -> dict:
    metadata = {
        "record_id": record_id,
        "snapshot_epoch": epoch,
        "fetched_at": at(second),
        "landed_at": at(second + 1),
    }
    return {**document(id, name), **metadata, **fields}


def change(
    version: int, kind: str, id: int, name: str | None = "mossling", **fields
) -> dict:
    cdc_metadata = {
        "_change_type": kind,
        "_commit_version": version,
        "_commit_timestamp": at(version),
    }
    return {**document(id, name), "commit_dt": at(version), **cdc_metadata, **fields}


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, list(rows), DOCUMENT_SCHEMA)


def stored(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(
        spark,
        [{"commit_dt": START_TIME, **row} for row in rows],
        _extend_document_schema("", "commit_dt timestamp"),
    )


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    metadata_ddl = (
        "record_id long, snapshot_epoch long, fetched_at timestamp, landed_at timestamp"
    )
    return make_dataframe(spark, list(rows), _extend_document_schema(metadata_ddl))


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    cdc_ddl = "commit_dt timestamp, _change_type string, _commit_version long, _commit_timestamp timestamp"
    return make_dataframe(spark, list(rows), _extend_document_schema("", cdc_ddl))


def write_landing_file(folder: Path, name: str, content: object) -> str:
    """Write a file to `folder` and return its path. Non-string content is serialized as single-line JSON."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        content if isinstance(content, str) else json.dumps(content)
    )
    return str(folder / name)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


class StreamInputFolder:
    """A source folder for a file stream, populated one batch at a time."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def deliver(self, batch: DataFrame) -> DataFrame:
        """Append the batch and return a streaming DataFrame over the whole folder."""
        batch.coalesce(1).write.mode("append").parquet(self.path)
        return batch.sparkSession.readStream.schema(batch.schema).parquet(self.path)
