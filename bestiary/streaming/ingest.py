"""Streaming ingestion of documents into the history table and the stored table."""

from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.jobs.load import document_columns, quarantined
from bestiary.model import DOCUMENT_SCHEMA, FETCH_ORDER
from bestiary.operators import landing
from bestiary.operators.evolution import (
    variant_to_columns,
    conform_to_schema,
    covering,
    extended,
    infer_schema,
)
from bestiary.operators.history import collect_harvest_epochs, has_id
from bestiary.operators.keyed import latest_per_key, prefilter_latest, filter_newer_rows
from bestiary.operators.merge import Policy
from bestiary.operators.sieve import KeyPrefilter
from bestiary.session import (
    tune_for_small_files,
    disable_listing_tasks,
    run_concurrently,
)
from bestiary.sources.landing import LandingFolder, SchemaLog
from bestiary.sources.ranges import JsonFiles
from bestiary.sources.stored import StoredTable
from bestiary.sources.table import Table, get_file_stream_options
from bestiary.sources.workspace import cached
from bestiary.streaming.runner import (
    RunReport,
    get_checkpoint_path,
    run_available_now,
    run_foreach_batch,
    filter_by_batch_keys,
)
from bestiary.streaming.seen import DeduplicationStore


def ingest_json(
    spark: SparkSession,
    source: str,
    schema: StructType,
    destination: str,
    checkpoint: str,
    *,
    name: str = "ingest_json",
    files_per_batch: int | None = None,
    multi_line: bool = False,
) -> RunReport:
    """Append new JSON files from a folder or glob to a Parquet history table, exactly once per file.

    Documents are not deduplicated. A corrupt record fails the run instead of producing
    a row of nulls; use `LandingIngest` for folders where corrupt records are expected.
    """
    reader = spark.readStream.options(**get_file_stream_options(files_per_batch))
    documents = reader.json(source, schema, multiLine=multi_line, mode="FAILFAST")
    writer = (
        documents.writeStream.format("parquet")
        .outputMode("append")
        .option("path", destination)
    )
    return run_available_now(spark, writer, name, checkpoint)


def ingest_once(records: DataFrame, destination: str) -> RunReport:
    """Append streamed records to a history table, deduplicating on `record_id` across batches.

    Duplicates share a harvest epoch, so each batch is checked only against the ids seen in its own epochs.
    """
    history = Table(records.sparkSession, destination)
    dedup_store = DeduplicationStore(
        records.sparkSession,
        f"{destination}/_seen",
        ["record_id"],
        F.col("snapshot_epoch"),
    )

    def find_duplicate_ids(keys: DataFrame, new_keys: DataFrame) -> DataFrame:
        """Return the ids that are duplicated within the batch or were already seen (absent from `new_keys`)."""
        id_counts = keys.groupBy("record_id").count()
        flagged = id_counts.join(
            new_keys.select("record_id", F.lit(True).alias("fresh")),
            "record_id",
            "left",
        )
        return flagged.where((F.col("count") > 1) | F.col("fresh").isNull()).drop(
            "count"
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        keys = batch.select("record_id", "snapshot_epoch")
        with cached(keys), cached(
            find_duplicate_ids(keys, dedup_store.add(keys, label))
        ) as duplicate_ids:
            # New records that are unique within the batch bypass deduplication.
            prefilter = KeyPrefilter(duplicate_ids, ["record_id"])
            deduplicated = (
                prefilter.passed(batch)
                .where(F.col("record_id").isNotNull())
                .dropDuplicates(["record_id"])
            )
            new_records = deduplicated.join(
                duplicate_ids.where(F.col("fresh").isNull()), "record_id", "left_anti"
            )
            history.append(new_records.unionByName(prefilter.stopped(batch)), label)

    return run_foreach_batch(
        records, process_batch, "ingest_once", get_checkpoint_path(destination)
    )


def upsert_documents(records: DataFrame, destination: str) -> RunReport:
    """Upsert the latest fetched record per id into the stored table; late data never overwrites a newer record.

    Each batch is a regular load, so it is hashed and appears in the change feed. Rows with a null
    fetch time are treated as the oldest. Records without an id go to the table's quarantine.
    """
    table = StoredTable(records.sparkSession, destination, by_id_range=True)

    def filter_newer_than_stored(fetches: DataFrame) -> DataFrame:
        existing = conform_to_schema(
            table.read_or(fetches, near=fetches), fetches.schema
        )
        return filter_newer_rows(
            fetches,
            filter_by_batch_keys(existing, fetches, ["id"]),
            ["id"],
            FETCH_ORDER,
        )

    def merge_batch(batch: DataFrame, label: str) -> None:
        if table.find(label):
            return
        # Select the records to upsert from their keys alone, so only those documents and their stored rows are shuffled.
        fetches = latest_per_key(batch.select("id", *FETCH_ORDER), ["id"], FETCH_ORDER)
        with cached(fetches), cached(filter_newer_than_stored(fetches)) as upsert_keys:
            latest = latest_per_key(
                prefilter_latest(batch, ["id"], FETCH_ORDER, upsert_keys),
                ["id"],
                FETCH_ORDER,
            )
            # Force a sort-merge join: Spark would underestimate the documents from their file size and broadcast them.
            latest = upsert_keys.select("id").join(latest.hint("merge"), "id", "left")
            updates = conform_to_schema(
                latest, extended(table.document_schema(), batch.schema)
            )
            prefilter = KeyPrefilter(updates, ["id"])
            now = F.lit(datetime.now(UTC))
            table.load(
                updates,
                now,
                label=label,
                policy=Policy.ALWAYS,
                evolve=True,
                partial=True,
                among=prefilter,
            )

    def process_batch(batch: DataFrame, label: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: table.quarantine.append(
                quarantined(batch.where(~has_id()), F.struct("*")), label
            ),
            lambda: merge_batch(batch.where(has_id()), label),
        )

    return run_foreach_batch(
        records,
        process_batch,
        "upsert_documents",
        get_checkpoint_path(destination),
        apart=has_id(),
    )


class LandingIngest:
    """Streams a landing folder into three tables under `destination`.

    `history` holds every document with its `file_name`, `quarantine` holds the invalid files, and `log`
    holds one row per file with its ingestion status.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        destination: str,
        files_per_batch: int | None = None,
    ):
        self.source = LandingFolder(spark, source)
        self.history, self.quarantine, self.log = (
            Table(spark, f"{destination}/{name}")
            for name in ("history", "quarantine", "log")
        )
        self.schemas = SchemaLog(spark, f"{destination}/schemas")
        self._checkpoint = get_checkpoint_path(destination)
        self._files_per_batch = files_per_batch

    def run(
        self,
        schema: StructType = DOCUMENT_SCHEMA,
        declared_schema: StructType | None = None,
    ) -> RunReport:
        """Ingest new files using `schema`, logging any top-level fields that are not in it."""
        listing = self.source.listing()

        def process_batch(files: DataFrame, label: str) -> None:
            with cached(
                landing.entries(JsonFiles(files).as_lists()), on_disk=True
            ) as parsed:
                documents = variant_to_columns(
                    parsed.where(landing.is_document()),
                    schema,
                    declared_schema,
                    keep=["file_name"],
                )
                run_concurrently(
                    files.sparkSession,
                    lambda: self.history.append(documents, label, retype=True),
                    lambda: self.quarantine.append(
                        landing.invalid_files(parsed), label
                    ),
                    lambda: self.log.append(
                        _build_log_entries(landing.file_report(parsed, schema.names)),
                        label,
                    ),
                )

        spark = self.source.spark
        stream = self.source.stream(self._files_per_batch)
        # After listing the folder, Spark looks up each file in a batch again, and once more on restart.
        with tune_for_small_files(spark), (
            disable_listing_tasks(spark)
            if self.source.folder.is_mounted()
            else nullcontext()
        ):
            report = run_foreach_batch(
                stream, process_batch, "ingest_landing", self._checkpoint, raw=True
            )
        self._log_passed_over(listing)
        if not self.history.exists():
            self.history.append(
                conform_to_schema(
                    listing.limit(0), StructType([*listing.schema, *schema])
                )
            )
        return report

    def run_widening(self, schema_hints: StructType = DOCUMENT_SCHEMA) -> RunReport:
        """Evolve the saved schema to cover the new files, then `run` with it.

        Schema inference reads only snapshots that contain a new file. Existing rows are not rewritten:
        their new fields read as null. `schema_hints` pins the types of the fields it lists.
        """
        schema = self.schemas.load()
        if pending_epochs := collect_harvest_epochs(
            landing.snapshot_files(self._unlogged(self.source.listing()))
        ):
            documents = landing.entries(self.source.read(pending_epochs)).where(
                landing.is_document()
            )
            with tune_for_small_files(self.source.spark):
                schema = covering(schema, infer_schema(documents))
            self.schemas.save(schema)
        return self.run(document_columns(schema, schema_hints), schema_hints)

    def _unlogged(self, listing: DataFrame) -> DataFrame:
        return (
            listing.join(self.log.read(), "file_name", "left_anti")
            if self.log.exists()
            else listing
        )

    def _log_passed_over(self, listing: DataFrame) -> None:
        """Log skipped files. Any file listed before the run and still unlogged is empty or not a snapshot file."""
        with cached(self._unlogged(listing)) as skipped_files:
            is_snapshot = landing.is_snapshot_file()
            skipped_count, empty_count = skipped_files.agg(
                F.count("*"), F.count_if(is_snapshot)
            ).first()
            if empty_count or not self.quarantine.exists():
                empty_files = skipped_files.where(is_snapshot).withColumn(
                    "content", F.lit("")
                )
                self.quarantine.append(
                    empty_files.join(
                        self.quarantine.read_or(empty_files), "file_name", "left_anti"
                    )
                )
            if skipped_count or not self.log.exists():
                zero = F.lit(0).cast("long")
                report_columns = {
                    "valid": F.when(is_snapshot, False),
                    "documents": zero,
                    "without_id": zero,
                }
                self.log.append(
                    _build_log_entries(
                        skipped_files.withColumns(
                            {**report_columns, "unknown_fields": F.lit("")}
                        )
                    )
                )


def _build_log_entries(report: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("valid"), "loaded")
        .when(~F.col("valid"), "quarantined")
        .otherwise("ignored")
    )
    return report.select(
        "file_name", status.alias("status"), "documents", "without_id", "unknown_fields"
    )
