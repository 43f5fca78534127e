"""Split dashboard sessions into visits at inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.instants import MICROS_PER_SECOND, time_bucket_index
from bestiary.operators.skew import salted_join

INACTIVITY_GAP_SECONDS = 30 * 60


def visits(requests: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS) -> DataFrame:
    """Return one row per visit, starting a new visit when a session is inactive for more than `gap_seconds`.

    `requests` must be deduplicated and have `session_id`, `requested_at`, `name` and `game_count`.
    Requests in the same time bucket of `gap_seconds` always share a visit, so they are pre-aggregated
    per bucket. The session window then processes one row per bucket, regardless of request volume.
    """
    bucket_keys = ["session_id", "slot"]
    bucketed = requests.withColumn(
        "slot", time_bucket_index("requested_at", gap_seconds)
    )
    bucket_stats = bucketed.groupBy(*bucket_keys).agg(
        F.min("requested_at").alias("first"),
        F.max("requested_at").alias("last"),
        F.count("*").alias("requests"),
        F.max("game_count").alias("max_games"),
    )
    session_window = Window.partitionBy("session_id").orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(session_window)
    )
    is_new_visit = F.coalesce(gap_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True))
    with_visit_start = bucket_stats.withColumn(
        "opened_at", F.when(is_new_visit, F.col("first"))
    ).withColumn("started_at", F.max("opened_at").over(session_window))
    visit_keys = ["session_id", "started_at"]
    totals = with_visit_start.groupBy(*visit_keys).agg(
        F.max("last").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.max("max_games").alias("max_games"),
    )
    visit_names = salted_join(
        bucketed.select(*bucket_keys, "name").distinct(),
        with_visit_start.select(*bucket_keys, "started_at"),
        bucket_keys,
        ["name"],
    )
    name_counts = visit_names.groupBy(*visit_keys).agg(
        F.count_distinct("name").alias("names")
    )
    return totals.join(name_counts, visit_keys).select(
        *visit_keys, "ended_at", "requests", "names", "max_games"
    )
