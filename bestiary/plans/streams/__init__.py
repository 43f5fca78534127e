"""Replay recorded tables through the streaming jobs in several deliveries, restarting the job for each."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.model import LINEAGE_COLUMNS
from bestiary.operators import games
from bestiary.operators.clean import CLEANER_INPUT_COLUMNS, stringify_collections
from bestiary.operators.feed import build_full_feed
from bestiary.plans.common import (
    ANNOUNCED_SCHEMA,
    REPORT_COLUMNS,
    init_creatures_table,
    announced_values,
    get_epochs_to_run,
    game_entries,
    move_entries,
    read_serving_creatures,
    with_announced_fields,
)
from bestiary.session import create_small_df
from bestiary.sources.dataset import read_input
from bestiary.sources.replay import (
    DELIVERY_IDS,
    StreamReplayer,
    alternate_duplicate_deliveries,
    land_files,
    assign_delivery_by_hash,
)
from bestiary.sources.table import Table
from bestiary.sources.workspace import materialize, new_workspace_path
from bestiary.streaming import clean, ingest, monitors

# Number of change feed commits applied to the clean table per refresh.
COMMITS_PER_REFRESH = 10

_FETCH_COLUMNS = ("record_id", "snapshot_epoch", "fetched_at", "id")


def stream_ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records from JSON files into an append-only history table and return its rows."""
    workspace = new_workspace_path(spark, "ingest")
    replayer = StreamReplayer(
        read_input(spark, data_dir, "harvest_docs"),
        assign_delivery_by_hash("record_id"),
        workspace,
        "json",
    )
    for _ in replayer.deliveries(DELIVERY_IDS):
        ingest.ingest_json(
            spark,
            replayer.inbox,
            replayer.schema,
            f"{workspace}/history",
            f"{workspace}/checkpoint",
        )
    history = spark.read.schema(replayer.schema).parquet(f"{workspace}/history")
    return history.select(
        *_FETCH_COLUMNS,
        *REPORT_COLUMNS,
        doc.sprite().alias("sprite"),
        game_entries(),
        move_entries(),
    )


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream after each harvest and once more with no new data; report row counts per run."""
    workspace = new_workspace_path(spark, "ingest-runs")
    replayer = StreamReplayer(
        read_input(spark, data_dir, "harvest_docs"),
        F.col("snapshot_epoch"),
        workspace,
        "json",
    )
    history_path = f"{workspace}/history"

    def run_ingest(epoch: int | None) -> tuple[int | None, int, int]:
        report = ingest.ingest_json(
            spark,
            replayer.inbox,
            replayer.schema,
            history_path,
            f"{workspace}/checkpoint",
        )
        return (
            epoch,
            report.input_rows,
            spark.read.schema(replayer.schema).parquet(history_path).count(),
        )

    runs = [*map(run_ingest, replayer.deliveries()), run_ingest(None)]
    numbered_runs = [
        (run_number, *metrics) for run_number, metrics in enumerate(runs, 1)
    ]
    return create_small_df(
        spark,
        numbered_runs,
        "run int, snapshot_epoch bigint, input_rows bigint, table_rows bigint",
    )


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed records to the history table, deduplicating redelivered records."""
    output_path = _replay_through_job(
        read_input(spark, data_dir, "harvest_docs"),
        alternate_duplicate_deliveries("record_id"),
        ingest.ingest_once,
    )
    return (
        Table(spark, output_path)
        .read()
        .select(*_FETCH_COLUMNS, "name", "weight", move_entries())
    )


def stream_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of fetched records into the stored table and return its rows."""
    table = init_creatures_table(
        spark, data_dir, new_workspace_path(spark, "stored"), by_id_range=True
    )
    records = read_input(spark, data_dir, "harvest_docs")
    _replay_through_job(
        records,
        alternate_duplicate_deliveries("record_id"),
        ingest.upsert_documents,
        table.folder.path,
    )
    return table.read().select(
        "id", "record_id", "fetched_at", *REPORT_COLUMNS, game_entries()
    )


def stream_ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw landing folder using the document schema, and report each file's ingestion outcome."""
    workspace = new_workspace_path(spark, "ingest-landing")
    files = read_input(spark, data_dir, "landing_files")
    job = ingest.LandingIngest(spark, f"{workspace}/landing", f"{workspace}/tables")
    for delivery_id in DELIVERY_IDS:
        land_files(
            files.where(assign_delivery_by_hash("file_name") == delivery_id),
            f"{workspace}/landing",
        )
        job.run()
    return job.log.read()


def refresh_clean_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean table incrementally from the change feed, and return its rows with their lineage."""
    return stringify_collections(
        Table(
            spark, _replay_feed_through_job(spark, data_dir, clean.follow_feed)
        ).read()
    )


def refresh_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean table every ten commits and once more; report row counts, offsets and throughput per run."""
    workspace = new_workspace_path(spark, "refresh-runs")
    changes = read_input(spark, data_dir, "creature_changes").select(
        *CLEANER_INPUT_COLUMNS, *LINEAGE_COLUMNS
    )
    # The unpartitioned window processes only one row per commit.
    delivery_id = F.floor(
        (F.row_number().over(Window.orderBy("_commit_version")) - 1)
        / COMMITS_PER_REFRESH
    )
    commit_deliveries = (
        changes.select("_commit_version").distinct().withColumn("turn", delivery_id)
    )
    replayer = StreamReplayer(
        changes.join(materialize(commit_deliveries, "turns"), "_commit_version"),
        F.col("turn"),
        workspace,
    )

    def run_refresh() -> tuple:
        report = clean.follow_feed(replayer.stream(), f"{workspace}/clean")
        return (
            report.input_rows,
            sum(report.observed(clean.FEED_READ, "new_value_rows")),
            min(report.observed(clean.FEED_READ, "first_version"), default=None),
            max(report.observed(clean.FEED_READ, "last_version"), default=None),
            report.start_offset,
            report.end_offset,
            report.rows_per_second,
        )

    runs = [*(run_refresh() for _ in replayer.deliveries()), run_refresh()]
    return create_small_df(
        spark,
        [(run_number, *metrics) for run_number, metrics in enumerate(runs, 1)],
        "run int, input_rows long, new_value_rows long, first_version long, last_version long, "
        "start_offset string, end_offset string, rows_per_second double",
    )


def stream_clean_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, including deletes, so that the clean table matches a full rebuild."""
    clean_df = stringify_collections(
        Table(
            spark, _replay_feed_through_job(spark, data_dir, clean.mirror_feed)
        ).read()
    )
    return clean_df.select(
        "id",
        "_commit_version",
        "name",
        "weight",
        "height",
        "bmi",
        "type_slots",
        "game_names",
    )


def stream_game_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain creature counts per game from the change feed; report each count and its change since the start."""
    counts = Table(
        spark, f"{_replay_feed_through_job(spark, data_dir, clean.count_games)}/counts"
    ).read()
    initial_counts = games.compute_game_facets(
        read_serving_creatures(spark, data_dir)
    ).withColumnRenamed("creature_count", "start")
    count_delta = (F.col("creature_count") - F.coalesce("start", F.lit(0))).alias(
        "change_since_start"
    )
    current_counts = counts.where(F.col("creature_count") > 0)
    return current_counts.join(initial_counts, "game_name", "left").select(
        "game_name", "creature_count", count_delta
    )


def stream_rename_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each update's preimage and postimage, even across runs, and publish rename events."""
    changes = read_input(spark, data_dir, "creature_changes").select(
        "id", "name", *LINEAGE_COLUMNS
    )
    return Table(
        spark,
        f"{_replay_through_job(changes, alternate_duplicate_deliveries('id', *LINEAGE_COLUMNS), clean.publish_renames)}/renames",
    ).read()


def stream_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the harvester's failure rate over a one-hour window that slides every 15 minutes."""
    responses = read_input(spark, data_dir, "api_responses").drop("body")
    periods_table = Table(
        spark,
        f"{_replay_through_job(responses, alternate_duplicate_deliveries('response_id'), monitors.watch_failures)}/periods",
    )
    failure_rate = (F.col("failures") / F.col("responses")).alias("failure_rate")
    return periods_table.read().select(
        "period_start", "responses", "failures", failure_rate, "max_elapsed_ms"
    )


def stream_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve streamed lookup requests and count daily lookups per creature."""
    serving_df = read_serving_creatures(spark, data_dir)
    output_path = _replay_through_job(
        read_input(spark, data_dir, "lookup_requests"),
        alternate_duplicate_deliveries("request_id"),
        lambda requests, path: monitors.count_lookups(requests, serving_df, path),
    )
    return Table(spark, f"{output_path}/demand").read()


def stream_lookup_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's requests into visits at inactivity gaps longer than 30 minutes."""
    requests = read_input(spark, data_dir, "lookup_requests")
    return Table(
        spark,
        f"{_replay_through_job(requests, alternate_duplicate_deliveries('request_id'), monitors.track_visits)}/visits",
    ).read()


def _replay_through_job(
    df: DataFrame,
    delivery_col: Column,
    job: Callable[[DataFrame, str], object],
    output_path: str | None = None,
) -> str:
    """Replay `df` in two deliveries, run the job after each and return its output path."""
    workspace = new_workspace_path(df.sparkSession, "replay")
    output_path = output_path or f"{workspace}/output"
    replayer = StreamReplayer(df, delivery_col, workspace)
    for _ in replayer.deliveries(DELIVERY_IDS):
        job(replayer.stream(), output_path)
    return output_path


def _replay_feed_through_job(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], object]
) -> str:
    """Replay the change feed from version 0, with the base table's rows in the first delivery."""
    feed = build_full_feed(
        read_input(spark, data_dir, "creatures"),
        read_input(spark, data_dir, "creature_changes"),
    )
    delivery_id = F.when(F.col("_commit_version") == 0, 0).otherwise(
        assign_delivery_by_hash("id", *LINEAGE_COLUMNS)
    )
    return _replay_through_job(
        feed.select(*CLEANER_INPUT_COLUMNS, *LINEAGE_COLUMNS), delivery_id, job
    )
