"""Build the ids to request from the service, and validate and summarize its responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions import http
from bestiary.functions import json_values as js
from bestiary.operators.ordered import CHUNK_COLUMN, prefix_scan
from bestiary.operators.skew import repartition_by_key

# Ranges are split into blocks of 2 ** BLOCK_BITS ids.
BLOCK_BITS = 12
# Response times are sorted in chunks of 2 ** TIME_CHUNK_BITS milliseconds.
TIME_CHUNK_BITS = 14

INTEGER_FIELDS = ("base_experience", "height", "weight")
BLANK_JSON_PATTERN = r"\A[ \t\r\n]*\z"

_RETRYABLE_OUTCOMES = ("unanswered", "gave_up", "unusable")


def expand_id_ranges(ranges: DataFrame) -> DataFrame:
    """Expand inclusive id ranges into distinct (`snapshot_epoch`, `id`) rows.

    Ranges are split into blocks and their overlaps are trimmed before exploding, so a large range
    is distributed across tasks and no duplicate ids are generated. Reversed ranges produce no rows.
    """
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    blocks = F.sequence(
        F.shiftright(first_id, BLOCK_BITS), F.shiftright(last_id, BLOCK_BITS)
    )
    block_start = F.shiftleft("block", BLOCK_BITS)
    block_ranges = (
        ranges.where(first_id <= last_id)
        .withColumn("block", F.explode(blocks))
        .groupBy(
            "snapshot_epoch",
            "block",
            F.greatest(first_id, block_start).alias("first_id"),
        )
        .agg(
            F.max(F.least(last_id, block_start + (2**BLOCK_BITS - 1))).alias("last_id")
        )
    )
    preceding_window = (
        Window.partitionBy("snapshot_epoch", "block")
        .orderBy(first_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_id = F.col("reach")
    return (
        repartition_by_key(block_ranges, "snapshot_epoch", "block")
        .withColumn("reach", F.max(last_id).over(preceding_window))
        .where(prev_max_id.isNull() | (prev_max_id < last_id))
        .select(
            "snapshot_epoch",
            F.explode(F.sequence(F.greatest(first_id, prev_max_id + 1), last_id)).alias(
                "id"
            ),
        )
    )


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add `document` (the `body` as a variant, if it is a JSON object) and `verdict` (its validation result).

    The verdict is the first match among empty, malformed, not_object, no_id, wrong_id (differs from
    the requested `id`), mistyped (a non-integer value in an integer field) and ok.
    """
    parsed = js.with_parsed_json(responses, "document", "body")
    body_id = js.get_integer("document", "$.id")
    paths = [f"$.{name}" for name in INTEGER_FIELDS]
    type_mismatches = [
        js.has_non_null_value("document", path)
        & js.get_integer("document", path).isNull()
        for path in paths
    ]
    verdict = (
        F.when(F.coalesce("body", F.lit("")).rlike(BLANK_JSON_PATTERN), "empty")
        .when(F.col("document").isNull(), "malformed")
        .when(~js.is_object("document"), "not_object")
        .when(body_id.isNull(), "no_id")
        .when(body_id != F.col("id"), "wrong_id")
        .when(F.greatest(*type_mismatches), "mistyped")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {
            "verdict": verdict,
            "document": F.when(js.is_object("document"), F.col("document")),
        }
    )


def is_json_object() -> Column:
    """Return whether `verdict` indicates that the body is a JSON object."""
    return F.col("verdict").isin("no_id", "wrong_id", "mistyped", "ok")


def is_requested_document() -> Column:
    """Return whether `verdict` indicates that the body is a JSON object with the requested id."""
    return F.col("verdict").isin("mistyped", "ok")


def find_refetch_ranges(fetch_results: DataFrame) -> DataFrame:
    """Return the contiguous id ranges to refetch for each harvest, with counts by failure reason.

    `fetch_results` has one row per request with its `tries`, `status` and `verdict`. An id is refetched
    if it is `unanswered`, the harvester `gave_up`, or the body is `unusable` as that id's document. Errors
    such as 404 are not retried. Ranges are found within id blocks, then merged across block boundaries.
    """
    outcome = http.fetch_outcome()
    reason = F.when(outcome != "ok", outcome).when(~is_requested_document(), "unusable")
    classified = fetch_results.select("snapshot_epoch", "id", reason.alias("reason"))
    retryable = classified.where(F.col("reason").isin(*_RETRYABLE_OUTCOMES)).withColumn(
        "block", F.shiftright("id", BLOCK_BITS)
    )
    # Gaps and islands: consecutive ids have the same offset from their row numbers.
    block_window = Window.partitionBy("snapshot_epoch", "block").orderBy("id")
    islands = retryable.withColumn(
        "run", F.pmod("id", F.lit(2**BLOCK_BITS)) - F.row_number().over(block_window)
    )
    counts = [
        F.count_if(F.col("reason") == name).alias(name) for name in _RETRYABLE_OUTCOMES
    ]
    bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    block_ranges = islands.groupBy("snapshot_epoch", "block", "run").agg(
        *bounds, *counts
    )

    # At most two ranges per block touch its boundaries; only those are sorted across blocks.
    max_offset = 2**BLOCK_BITS - 1
    is_interior = (F.col("first_id").bitwiseAND(max_offset) > 0) & (
        F.col("last_id").bitwiseAND(max_offset) < max_offset
    )
    merge_window = Window.partitionBy("snapshot_epoch", "inner_block").orderBy(
        "first_id"
    )
    is_adjacent = F.try_subtract(
        "first_id", F.lag("last_id").over(merge_window)
    ).eqNullSafe(1)
    with_range_starts = block_ranges.withColumn(
        "inner_block", F.when(is_interior, F.col("block"))
    ).withColumn("opened_at", F.when(~is_adjacent, F.col("first_id")))
    forward_filled = with_range_starts.withColumn(
        "opened_at", F.max("opened_at").over(merge_window)
    )
    totals = [
        F.max("last_id").alias("last_id"),
        *(F.sum(name).alias(name) for name in _RETRYABLE_OUTCOMES),
    ]
    merged_ranges = forward_filled.groupBy(
        "snapshot_epoch", "inner_block", F.col("opened_at").alias("first_id")
    ).agg(*totals)
    return merged_ranges.drop("inner_block")


def summarize_response_health(
    responses: DataFrame, percents: Sequence[int] = (50, 95)
) -> DataFrame:
    """Return response and id counts, share of the harvest and exact latency percentiles per harvest and outcome.

    Percentiles come from a cumulative count over the distinct latencies, so no group is held in memory.
    """
    keys = ["snapshot_epoch", "outcome"]
    attempts = responses.select(
        "response_id",
        "snapshot_epoch",
        "id",
        "elapsed_ms",
        http.response_outcome().alias("outcome"),
    ).distinct()
    counts = attempts.groupBy(*keys).agg(
        F.count("*").alias("responses"), F.count_distinct("id").alias("ids")
    )
    share = F.col("responses") / F.sum("responses").over(
        Window.partitionBy("snapshot_epoch")
    )
    histogram = (
        attempts.where(F.col("elapsed_ms").isNotNull())
        .groupBy(*keys, "elapsed_ms")
        .count()
    )
    chunked = histogram.withColumn(
        CHUNK_COLUMN, F.shiftright("elapsed_ms", TIME_CHUNK_BITS)
    )
    percentiles = [
        F.min(
            F.when(
                F.col("running") * 100 >= F.col("total") * percent, F.col("elapsed_ms")
            )
        ).alias(f"p{percent}_ms")
        for percent in percents
    ]
    latencies = (
        prefix_scan(chunked, keys, ["elapsed_ms"], weight=F.col("count"))
        .groupBy(*keys)
        .agg(*percentiles)
    )
    return counts.withColumn("share", share).join(latencies, keys, "left")
