"""Streaming deduplication state, partitioned by period so that a batch reads only the partitions it needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from bestiary.functions.instants import time_bucket_index
from bestiary.sources.filesystem import Folder

WEEK_SECONDS = 7 * 24 * 3600


def week_index(timestamp_col: str) -> Column:
    """Return a timestamp's week bucket, for use as the period when duplicates share a timestamp."""
    return time_bucket_index(timestamp_col, WEEK_SECONDS)


class DeduplicationStore:
    """Stores the first row seen for each key as Parquet in `<path>/<period>/<batch>/`.

    `period` is a non-null integer partition key shared by all duplicates of a row: a week, a harvest or a commit.
    State never expires, so duplicates are detected however late they arrive. Each batch reads only its own periods.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], period: Column
    ):
        self.folder = Folder(spark, path)
        self._keys = list(keys)
        self._period = period

    def add(self, batch: DataFrame, label: str) -> DataFrame:
        """Deduplicate the batch, then store and return the rows not seen in any other batch.

        Idempotent: a replay with the same label writes any missing partitions and returns the same rows.
        """
        periods = self.periods_of(batch)
        if missing_periods := [
            period for period in periods if not (self.folder / period / label).exists()
        ]:
            new_rows = batch.where(self._period.isin(missing_periods)).dropDuplicates(
                self._keys
            )
            new_rows = new_rows.join(
                self.read(missing_periods, batch).select(*self._keys),
                self._keys,
                "left_anti",
            )
            staging_dir = self.folder.pending()
            new_rows.withColumn("_period", self._period).write.partitionBy(
                "_period"
            ).parquet(staging_dir.path)
            for period in missing_periods:
                (staging_dir / f"_period={period}").make().publish_as(
                    self.folder / period / label
                )
        return self._scan([self.folder / period / label for period in periods], batch)

    def read(self, periods: Sequence[int], template_df: DataFrame) -> DataFrame:
        """Read all rows in the given periods, using the schema of `template_df`."""
        return self._scan(
            [folder for period in periods if (folder := self.folder / period).exists()],
            template_df,
        )

    def periods_of(self, df: DataFrame) -> list[int]:
        return sorted(
            period for (period,) in df.select(self._period).distinct().collect()
        )

    @staticmethod
    def _scan(folders: Sequence[Folder], template_df: DataFrame) -> DataFrame:
        reader = template_df.sparkSession.read.schema(template_df.schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*(folder.path for folder in folders))
            if folders
            else template_df.limit(0)
        )
