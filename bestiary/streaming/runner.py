"""Runners for `availableNow` streaming queries, and shared micro-batch operations."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from queue import SimpleQueue

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from bestiary.operators.evolution import conform_to_schema
from bestiary.operators.keyed import latest_per_key, filter_newer_rows
from bestiary.session import limit_listing_tasks, disable_write_sort
from bestiary.sources.filesystem import Folder
from bestiary.sources.table import Table
from bestiary.sources.workspace import cached

# Maximum wait for the next listener event after a query has terminated.
_EVENT_TIMEOUT_SECONDS = 300


@dataclass(frozen=True)
class RunReport:
    """Summary of one run of a named streaming query: totals, and Spark's `progress` for every batch.

    The offsets are the source offsets before and after the run, as JSON, or None before the first row is read.
    A run starts at the previous run's end offset, and also ends there if there is no new data.
    """

    name: str
    batches: int
    input_rows: int
    duration_ms: int
    rows_per_second: float
    start_offset: str | None
    end_offset: str | None
    progress: list[dict]

    def observed(self, observation: str, metric: str) -> list:
        """Return the non-null per-batch values of a `DataFrame.observe` metric."""
        values = (
            update.get("observedMetrics", {}).get(observation, {}).get(metric)
            for update in self.progress
        )
        return [value for value in values if value is not None]


class _ProgressListener(StreamingQueryListener):
    """Collects progress for every batch, since a query retains only its most recent updates."""

    def __init__(self) -> None:
        self._events: SimpleQueue[tuple[str, dict | None]] = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._events.put((str(event.progress.runId), json.loads(event.progress.json)))

    def onQueryTerminated(self, event) -> None:
        self._events.put((str(event.runId), None))

    def progress_of(self, query: StreamingQuery) -> list[dict]:
        """Return all progress updates of a terminated run. Events arrive in order, so termination comes last."""
        updates = []
        while (event := self._events.get(timeout=_EVENT_TIMEOUT_SECONDS)) != (
            query.runId,
            None,
        ):
            if event[0] == query.runId:
                updates.append(event[1])
        return updates


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, name: str, checkpoint: str
) -> RunReport:
    """Process all available input, then stop the query."""
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        with limit_listing_tasks(spark):
            query = writer.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
        updates = [
            update
            for update in listener.progress_of(query)
            if "addBatch" in update["durationMs"]
        ]
    finally:
        spark.streams.removeListener(listener)
    if any(
        current["batchId"] != previous["batchId"] + 1
        for previous, current in pairwise(updates)
    ):
        raise RuntimeError(
            f"{name} has processed its input, but Spark dropped the report of a batch"
        )

    # Listeners receive no offsets for a run with no new data, so fall back to `lastProgress`.
    last_update = (
        updates[-1]
        if updates
        else query.lastProgress and json.loads(query.lastProgress.json)
    )
    end_offset = _position(last_update, "endOffset") if last_update else None
    start_offset = _position(updates[0], "startOffset") if updates else end_offset
    rows, duration_ms = (
        sum(update[metric] for update in updates)
        for metric in ("numInputRows", "batchDuration")
    )
    return RunReport(
        name,
        len(updates),
        rows,
        duration_ms,
        1000 * rows / max(duration_ms, 1),
        start_offset,
        end_offset,
        updates,
    )


def _position(update: dict, offset_key: str) -> str | None:
    offsets = [source[offset_key] for source in update["sources"]]
    return (
        json.dumps(offsets) if any(offset is not None for offset in offsets) else None
    )


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    name: str,
    checkpoint: str,
    *,
    raw: bool = False,
    apart: Column | None = None,
) -> RunReport:
    """Call `run_available_now`, passing each micro-batch to `process_batch` with a label for idempotent writes.

    The label includes the checkpoint's query id, so batches from a new checkpoint are not mistaken for
    replays. Set `raw` for a stream of whole files. Otherwise, batches are staged as Parquet, with rows that
    match the `apart` predicate in separate files so that a scan for either group can skip the other.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Materialize the batch so metrics are correct whether the callback reads it repeatedly or, on replay, never.
        with (
            _cache_batch(batch)
            if raw
            else _stage_batch_as_parquet(batch, checkpoint, apart)
        ) as materialized:
            process_batch(materialized, f"{query_id}-{batch_id}")

    return run_available_now(
        stream.sparkSession,
        stream.writeStream.foreachBatch(handle_batch),
        name,
        checkpoint,
    )


@contextmanager
def _stage_batch_as_parquet(
    batch: DataFrame, folder: str, apart: Column | None
) -> Iterator[DataFrame]:
    """Stage a batch as temporary Parquet files, which allow column pruning.

    A cache would instead store each split of documents as one block many times its original size.
    """
    with Folder(batch.sparkSession, folder).scratch() as staging_dir:
        path = (staging_dir / "batch").path
        if apart is None:
            batch.write.parquet(path)
        else:
            with disable_write_sort(batch.sparkSession):
                batch.withColumn("_apart", apart).write.partitionBy("_apart").parquet(
                    path
                )
        yield batch.sparkSession.read.schema(batch.schema).parquet(
            path, recursiveFileLookup=True
        )


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch of whole files.

    Whole files do not expand when cached, and a Parquet reader would load thousands of them at once.
    """
    with cached(batch):
        batch.write.mode("append").format("noop").save()
        yield batch


def get_checkpoint_path(destination: str) -> str:
    """Return the checkpoint location for a stream that owns its destination."""
    return f"{destination}/_checkpoint"


def upsert_latest(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    label: str,
) -> None:
    """Upsert the latest row per key, unless the table already has a newer row or tombstone."""
    if table.find(label):
        return
    latest = latest_per_key(batch, keys, order_by)
    if table.exists():
        existing = conform_to_schema(
            table.read(tombstones=True, near=batch),
            batch.select(*keys, *order_by).schema,
        )
        latest = filter_newer_rows(
            latest, filter_by_batch_keys(existing, batch, keys), keys, order_by
        )
    table.upsert(latest, keys, label)


def merge_aggregates(
    table: Table,
    partial_aggregates: DataFrame,
    keys: Sequence[str],
    merge_functions: dict[str, Callable],
    label: str,
    *,
    dated: bool = False,
) -> None:
    """Merge partial aggregates into a table of totals, upserting only the affected keys.

    `merge_functions` maps each value column to the aggregate function that combines two partial values.
    Set `dated` if the first key is a date, so that the scan skips dates absent from `partial_aggregates`.
    """
    if table.find(label):
        return
    if not table.exists():
        table.upsert(partial_aggregates, keys, label)
        return
    with cached(partial_aggregates):
        existing = table.read()
        if dated:
            existing = existing.where(
                F.col(keys[0]).isin(
                    [
                        day
                        for (day,) in partial_aggregates.select(keys[0])
                        .distinct()
                        .collect()
                    ]
                )
            )
        combined = filter_by_batch_keys(existing, partial_aggregates, keys).unionByName(
            partial_aggregates
        )
        totals = combined.groupBy(*keys).agg(
            *(
                agg_fn(F.col(name)).alias(name)
                for name, agg_fn in merge_functions.items()
            )
        )
        table.upsert(totals, keys, label)


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to the keys in the batch. Intended for tables with few rows per key.

    If the batch is small, Spark filters a large table without shuffling it.
    """
    return df.join(batch.select(*keys).distinct(), list(keys), "left_semi")
