"""Two restartable end-to-end pipelines from the service to the dashboard: full rebuild and incremental."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.jobs.clean import rebuild_clean
from bestiary.jobs.harvest import harvest_requests
from bestiary.jobs.load import load_harvests, load_snapshots
from bestiary.operators.history import collect_harvest_epochs
from bestiary.sources.service import Service
from bestiary.sources.snapshots import SnapshotFolder
from bestiary.sources.stored import StoredTable
from bestiary.sources.table import Table
from bestiary.streaming.clean import refresh_clean


class Lake(NamedTuple):
    """Output paths for the pipeline stages."""

    snapshots: str
    stored: str
    clean: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(f"{root}/snapshots", f"{root}/stored", f"{root}/clean")


def harvest_load_clean(
    spark: SparkSession, requests_df: DataFrame, service: Service, lake: Lake
) -> Table:
    """Harvest the requested ids, load the snapshots oldest first, and rebuild the clean table.

    `requests_df` must have distinct (`snapshot_epoch`, `id`) rows. Each stage skips completed
    work, so a restart resumes from the first incomplete stage.
    """
    snapshots = SnapshotFolder(spark, lake.snapshots)
    stored_table = StoredTable(spark, lake.stored)
    epochs = collect_harvest_epochs(requests_df)
    if pending_epochs := [epoch for epoch in epochs if not snapshots.runs(epoch)]:
        pending_df = requests_df.where(F.col("snapshot_epoch").isin(pending_epochs))
        harvest_requests(
            pending_df, pending_epochs, service, lake.snapshots, check_ids=True
        )
    load_snapshots(snapshots, stored_table, epochs)
    return rebuild_clean(
        spark, lake.stored, lake.clean, label=f"from-{stored_table.next_version() - 1}"
    )


def load_and_refresh(
    records_df: DataFrame,
    lake: Lake,
    epochs: Sequence[int] | None = None,
    loads_per_refresh: int = 1,
) -> Table:
    """Load harvests (all by default) oldest first, and stream their changes into the incremental clean table.

    The streaming checkpoint tracks processed changes, so no data is lost if the job stops after a load.
    """
    spark = records_df.sparkSession
    stored_table = StoredTable(spark, lake.stored)
    epochs = collect_harvest_epochs(records_df) if epochs is None else sorted(epochs)
    for start in range(0, len(epochs), loads_per_refresh):
        load_harvests(
            records_df, stored_table, epochs[start : start + loads_per_refresh]
        )
        refresh_clean(spark, lake.stored, lake.clean)
    return Table(spark, lake.clean)
