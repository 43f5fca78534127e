"""Streaming metrics for the harvester and for dashboard traffic.

Each job first adds a batch's new rows to `<destination>/seen`, which deduplicates across runs and is
read only for the weeks in the batch. It then updates only the affected aggregates, selecting them with
a filter on the leading key so that Parquet can skip the row groups of other days or sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions import http
from bestiary.functions.instants import utc_date
from bestiary.operators import lookup
from bestiary.operators.skew import salted_join
from bestiary.operators.visits import INACTIVITY_GAP_SECONDS, visits
from bestiary.sources.table import Table
from bestiary.sources.workspace import cached
from bestiary.streaming.runner import (
    RunReport,
    merge_aggregates,
    get_checkpoint_path,
    run_foreach_batch,
    filter_by_batch_keys,
)
from bestiary.streaming.seen import DeduplicationStore, week_index


def watch_failures(
    responses: DataFrame,
    destination: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> RunReport:
    """Maintain `<destination>/periods`: response count, failure count and maximum latency per sliding window."""
    spark = responses.sparkSession
    dedup_store = DeduplicationStore(
        spark, f"{destination}/seen", ["response_id"], week_index("fetched_at")
    )
    periods_table = Table(spark, f"{destination}/periods")

    def process_batch(batch: DataFrame, label: str) -> None:
        partial_aggregates = (
            dedup_store.add(batch, label)
            .groupBy(
                F.window("fetched_at", length, slide)["start"].alias("period_start")
            )
            .agg(
                F.count("*").alias("responses"),
                F.count_if(http.is_retryable_failure()).alias("failures"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn("period_date", utc_date("period_start"))
        )
        merge_functions = {
            "responses": F.sum,
            "failures": F.sum,
            "max_elapsed_ms": F.max,
        }
        merge_aggregates(
            periods_table,
            partial_aggregates,
            ["period_date", "period_start"],
            merge_functions,
            label,
            dated=True,
        )

    attempts = responses.select("response_id", "fetched_at", "status", "elapsed_ms")
    return run_foreach_batch(
        attempts, process_batch, "watch_failures", get_checkpoint_path(destination)
    )


def count_lookups(
    requests: DataFrame, serving_df: DataFrame, destination: str
) -> RunReport:
    """Maintain `<destination>/demand`: the number of lookups resolved to each creature in `serving_df` per UTC day."""
    spark = requests.sparkSession
    dedup_store = DeduplicationStore(
        spark, f"{destination}/seen", ["request_id"], week_index("requested_at")
    )
    demand_table = Table(spark, f"{destination}/demand")

    def process_batch(batch: DataFrame, label: str) -> None:
        partial_aggregates = (
            lookup.resolve_from_index(dedup_store.add(batch, label), name_index)
            .where(F.col("id").isNotNull())
            .groupBy(utc_date("requested_at").alias("request_date"), "id")
            .agg(
                F.count("*").alias("lookups"),
                F.max("requested_at").alias("last_requested_at"),
            )
        )
        merge_functions = {"lookups": F.sum, "last_requested_at": F.max}
        merge_aggregates(
            demand_table,
            partial_aggregates,
            ["request_date", "id"],
            merge_functions,
            label,
            dated=True,
        )

    named_requests = requests.where(F.col("name").isNotNull())
    lookups = named_requests.select(
        "request_id",
        "requested_at",
        "name",
        doc.sorted_distinct_strings("games").alias("selection"),
    )
    with cached(lookup.build_name_index(serving_df, show=["id"])) as name_index:
        return run_foreach_batch(
            lookups, process_batch, "count_lookups", get_checkpoint_path(destination)
        )


def track_visits(
    requests: DataFrame, destination: str, pause_seconds: int = INACTIVITY_GAP_SECONDS
) -> RunReport:
    """Sessionize requests into `<destination>/visits`, including visits that are still open.

    A late request can merge two visits, so all visits of a session with a new request are recomputed.
    Existing visits are scanned within the batch's session id range, which is narrow if ids increase over time.
    """
    spark = requests.sparkSession
    dedup_store = DeduplicationStore(
        spark, f"{destination}/seen", ["request_id"], week_index("requested_at")
    )
    visits_table = Table(spark, f"{destination}/visits")

    def process_batch(batch: DataFrame, label: str) -> None:
        sessions = dedup_store.add(batch, label).select("session_id").distinct()
        weeks = set(dedup_store.periods_of(batch))
        if visits_table.exists():
            # Use existing visits to find the other weeks in which these sessions have requests.
            visit_weeks = F.explode(
                F.sequence(week_index("started_at"), week_index("ended_at"))
            )
            in_range = F.col("session_id").between(
                *batch.agg(F.min("session_id"), F.max("session_id")).first()
            )
            existing_visits = filter_by_batch_keys(
                visits_table.read().where(in_range), batch, ["session_id"]
            )
            weeks.update(
                week
                for (week,) in existing_visits.select(visit_weeks).distinct().collect()
            )
        with cached(
            salted_join(
                dedup_store.read(sorted(weeks), batch),
                sessions,
                ["session_id"],
                ["request_id"],
            )
        ) as affected:
            visits_table.upsert(visits(affected, pause_seconds), ["session_id"], label)

    game_count = F.array_size(doc.sorted_distinct_strings("games")).alias("game_count")
    session_requests = requests.where(F.col("session_id").isNotNull())
    events = session_requests.select(
        "request_id", "session_id", "requested_at", "name", game_count
    )
    return run_foreach_batch(
        events, process_batch, "track_visits", get_checkpoint_path(destination)
    )
