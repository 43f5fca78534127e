"""Delta-encoded document history, which stores patches instead of a full document per fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators import patches
from bestiary.operators.history import has_id
from bestiary.session import run_concurrently
from bestiary.sources.filesystem import Folder
from bestiary.sources.workspace import materialize

_FIRSTS = "firsts"
_PATCHES = "patches"
_WITHOUT_ID = "without_id"


class PatchedHistory:
    """Three Parquet tables under one path: each id's first record, later records as patches, and records with no id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def create(self, records: DataFrame, chunks: int | None = None) -> "PatchedHistory":
        """Write the deduplicated records and publish the tables atomically. Fails if the path already exists."""
        if self.folder.exists():
            raise FileExistsError(f"{self.folder.path} exists already")
        staging, (base_df, patch_df) = (
            self.folder.parent().pending(),
            patches.encode_as_patches(records, chunks),
        )
        without_id_df = records.where(~has_id()).dropDuplicates(["record_id"])
        run_concurrently(
            self.spark,
            lambda: base_df.write.parquet((staging / _FIRSTS).path),
            lambda: patch_df.write.parquet((staging / _PATCHES).path),
            lambda: without_id_df.write.parquet((staging / _WITHOUT_ID).path),
        )
        staging.publish_as(self.folder)
        return self

    def patches(self) -> DataFrame:
        """Return `record_id`, timestamps and `patches` against the previous record for all but each id's first."""
        return self._read(_PATCHES)

    def restore(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Reconstruct the original records, optionally only those whose `record_id` is in `record_ids`.

        Patches are replayed only for the ids that the requested records belong to.
        """
        base_df, patch_df = self._read(_FIRSTS), self.patches()
        if record_ids is not None:
            id_lookup = base_df.select("record_id", "id").union(
                patch_df.select("record_id", "id")
            )
            ids = materialize(
                id_lookup.join(record_ids, "record_id", "left_semi")
                .select("id")
                .distinct(),
                "wanted-ids",
            )
            base_df, patch_df = (
                df.join(ids, "id", "left_semi").select(df["*"])
                for df in (base_df, patch_df)
            )
        records = patches.restored(base_df, patch_df).unionByName(
            self._read(_WITHOUT_ID)
        )
        return (
            records
            if record_ids is None
            else records.where(F.col("record_id").isin(record_ids.select("record_id")))
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.folder / name).path)
