"""Completed harvest snapshots, stored as JSON Lines:

    <root>/<epoch>/<run>/part=documents/     one complete document per line
    <root>/<epoch>/<run>/part=quarantine/    rejected responses

Each run is written to a staging directory and renamed into place, so readers never see a partial run.
Harvesting an epoch again adds a new run, which supersedes the earlier ones on read.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import json_values as js
from bestiary.session import create_small_df
from bestiary.sources.filesystem import Folder
from bestiary.sources.landing import NoSnapshot

_QUARANTINE_SCHEMA = "id long, status int, verdict string, body string"


class SnapshotFolder:
    """The snapshots under a root directory, each named by its harvest start time in epoch seconds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def epochs(self) -> list[int]:
        """Return the epochs of all completed snapshots in ascending order."""
        return sorted(
            int(name)
            for name in self.folder.names()
            if name.isdecimal() and self.runs(int(name))
        )

    def newest(self) -> int:
        epochs = self.epochs()
        if not epochs:
            raise NoSnapshot(f"no finished snapshot in {self.folder.path}")
        return epochs[-1]

    def runs(self, epoch: int) -> int:
        """Return the number of published runs for this snapshot."""
        return sum(name.isdecimal() for name in (self.folder / epoch).names())

    def publish(
        self, responses_df: DataFrame, epochs: Iterable[int], is_valid: Column
    ) -> None:
        """Write a new run of each epoch in one job, keeping bodies that satisfy `is_valid` and quarantining the rest."""
        # Safe to replace: in valid JSON, a line break can only be whitespace between tokens.
        document = F.regexp_replace("body", r"[\r\n]+", " ")
        quarantine_record = F.to_json(F.struct("id", "status", "verdict", "body"))
        lines_df = responses_df.select(
            "snapshot_epoch",
            F.when(is_valid, "documents").otherwise("quarantine").alias("part"),
            F.when(is_valid, document).otherwise(quarantine_record).alias("line"),
        )
        staging_dir = self.folder.pending()
        lines_df.write.partitionBy("snapshot_epoch", "part").text(staging_dir.path)
        for epoch in epochs:
            run_dir = (staging_dir / f"snapshot_epoch={epoch}").make()
            run_dir.publish_as(self.folder / epoch / f"{self.runs(epoch):06d}")

    def documents(self, epochs: Iterable[int] | None = None) -> DataFrame:
        """Return one row per line with the raw `text`, parsed `document` variant, integer `id` and `snapshot_epoch`."""
        parsed_df = js.with_parsed_json(
            self._lines(epochs, "documents"), "document", "text"
        )
        return parsed_df.withColumn("id", js.get_integer("document", "$.id"))

    def quarantined(self, epochs: Iterable[int] | None = None) -> DataFrame:
        """Return the quarantined responses: `snapshot_epoch`, the requested `id`, `status`, `verdict` and `body`."""
        parsed_df = self._lines(epochs, "quarantine").withColumn(
            "row", F.from_json("text", _QUARANTINE_SCHEMA)
        )
        return parsed_df.select("snapshot_epoch", "row.*")

    def _lines(self, epochs: Iterable[int] | None, part: str) -> DataFrame:
        """Read the lines of `part` from the latest run of each epoch (all by default), skipping runs that lack it."""
        dfs = [create_small_df(self.spark, [], "text string, snapshot_epoch long")]
        for epoch in self.epochs() if epochs is None else epochs:
            run_count = self.runs(epoch)
            if not run_count:
                raise NoSnapshot(f"no finished snapshot {epoch} in {self.folder.path}")
            partition_dir = (
                self.folder / epoch / f"{run_count - 1:06d}" / f"part={part}"
            )
            if partition_dir.exists():
                dfs.append(
                    self.spark.read.text(partition_dir.path).withColumn(
                        "snapshot_epoch", F.lit(epoch)
                    )
                )
        return reduce(DataFrame.union, dfs)
