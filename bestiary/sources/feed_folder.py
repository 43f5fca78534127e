"""A standalone change feed, stored as Parquet partitioned by `_commit_version`."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.sources.filesystem import Folder
from bestiary.sources.table import get_file_stream_options

_SCHEMA_FILE = "_schema.json"


class FeedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def create(self, changes: DataFrame) -> None:
        """Write the feed atomically. Fails if the folder already exists."""
        staging = self.folder.parent().pending()
        changes.hint("rebalance", "_commit_version").write.partitionBy(
            "_commit_version"
        ).parquet(staging.path)
        staging.write_text(_SCHEMA_FILE, changes.schema.json())
        staging.publish_as(self.folder)

    def read(
        self, first_version: int | None = None, last_version: int | None = None
    ) -> DataFrame:
        """Read the changes, optionally within an inclusive version range. Partitions outside it are pruned."""
        changes = self.spark.read.schema(self._schema()).parquet(self.folder.path)
        version = F.col("_commit_version")
        changes = (
            changes
            if first_version is None
            else changes.where(version >= first_version)
        )
        return (
            changes if last_version is None else changes.where(version <= last_version)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read all changes as a stream, for the jobs in `streaming.clean`."""
        reader = self.spark.readStream.schema(self._schema()).options(
            **get_file_stream_options(files_per_batch)
        )
        return reader.parquet(self.folder.path)

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))
