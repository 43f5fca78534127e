"""Replay a recorded table as files arriving in a directory, to backfill or test a job.

Each row is delivered unchanged and exactly once.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.fingerprint import JSON_OPTIONS
from bestiary.session import disable_write_sort
from bestiary.sources.filesystem import Folder
from bestiary.sources.table import get_file_stream_options

# The delivery ids produced by `assign_delivery_by_hash`.
DELIVERY_IDS = (0, 1)

_DELIVERY_COLUMN = "delivery"
# Compress JSON because it repeats every key in every row. Gzip is not splittable, so cap the records per file.
_JSON_WRITE_OPTIONS = {
    **JSON_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "20000",
}


def assign_delivery_by_hash(*keys: str) -> Column:
    """Assign each row to one of two deliveries by key hash, so that rows arrive out of order."""
    return (F.xxhash64(*keys) < 0).cast("int")


def alternate_duplicate_deliveries(*keys: str) -> Column:
    """Like `assign_delivery_by_hash`, but alternate duplicates between deliveries so that they span multiple runs."""
    return (
        assign_delivery_by_hash(*keys)
        + F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    ) % 2


class StreamReplayer:
    """Stages rows as numbered deliveries in a single write, then publishes them to `inbox` one at a time."""

    def __init__(
        self,
        rows: DataFrame,
        delivery_col: Column,
        base_dir: str,
        file_format: str = "parquet",
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.file_format = file_format
        self._held = Folder(self.spark, f"{base_dir}/held")
        self._inbox = Folder(self.spark, f"{base_dir}/inbox").make()
        self._nothing = rows.limit(0)
        self.inbox = f"{self._inbox.path}/*"
        writer = rows.withColumn(_DELIVERY_COLUMN, delivery_col).write.partitionBy(
            _DELIVERY_COLUMN
        )
        with disable_write_sort(self.spark):
            writer.options(
                **(_JSON_WRITE_OPTIONS if file_format == "json" else {})
            ).save(self._held.path, file_format)

    def deliveries(self, required_ids: Sequence[int] = ()) -> Iterator[int]:
        """Publish the deliveries in ascending order, yielding each id once its files are available.

        A delivery in `required_ids` that has no rows is still published, as a file with zero rows.
        """
        staged_ids = [
            int(name.partition("=")[2])
            for name in self._held.names()
            if name.startswith(f"{_DELIVERY_COLUMN}=")
        ]
        for delivery_id in sorted({*staged_ids, *required_ids}):
            delivery_dir = self._held / f"{_DELIVERY_COLUMN}={delivery_id}"
            if delivery_id not in staged_ids:
                self._nothing.write.save(delivery_dir.path, self.file_format)
            delivery_dir.publish_as(self._inbox / delivery_id)
            yield delivery_id

    def stream(self) -> DataFrame:
        """Read the published rows as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).options(
            **get_file_stream_options()
        )
        return reader.load(self.inbox, self.file_format)


def land_files(files_df: DataFrame, output_dir: str) -> str:
    """Write each row's `content` to `output_dir` as `file_name` on the executors, and return the directory path."""
    target = Folder(files_df.sparkSession, output_dir).make()
    target_uri = target.uri()
    staging_uri = (target / "..").pending().make().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, landing_dir = fs.FileSystem.from_uri(target_uri)
        staging_dir = fs.FileSystem.from_uri(staging_uri)[1]
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"not a file name: {name!r}")
                # Write to a temporary path and rename, so readers and retried tasks never see a partial file.
                temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{landing_dir}/{name}")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    files_df.select("file_name", "content").mapInArrow(
        write_partition, "files long"
    ).write.mode("append").format("noop").save()
    return target.path
