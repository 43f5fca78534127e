"""Approximate aggregations using sketches and samples of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.operators.containment import containment_join
from bestiary.operators.games import game_sets

# HyperLogLog with 2 ** 14 registers has a standard error below 1%.
REGISTER_BITS = 14
# Percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# With this many counters, the error in a name's count is below 0.1% of all rows.
NAME_COUNTERS = 4_096
# At this sample size, an estimated proportion has a standard error of at most 0.32%.
SAMPLE_SIZE = 25_000

ALL_HARVESTS = "all"


def build_game_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the ids per harvest and game."""
    creature_games = records.where(F.col("id").isNotNull()).select(
        "snapshot_epoch", "id", F.explode(doc.game_names()).alias("game_name")
    )
    return creature_games.groupBy("snapshot_epoch", "game_name").agg(
        F.hll_sketch_agg("id", REGISTER_BITS).alias("sketch")
    )


def estimate_creatures_per_game(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per game, by harvest and overall, using only the output of `build_game_sketches`."""
    scopes = F.array(F.col("snapshot_epoch").cast("string"), F.lit(ALL_HARVESTS))
    return (
        sketches.withColumn("scope", F.explode(scopes))
        .groupBy("game_name", "scope")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def estimate_bmi_quantiles(documents: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate BMI percentiles per primary type."""
    bmi_values = documents.select(
        F.coalesce(doc.primary_type(), F.lit(doc.MISSING_TYPE_LABEL)).alias(
            "primary_type"
        ),
        doc.exact_bmi(
            doc.to_metric_units("weight"), doc.to_metric_units("height")
        ).alias("bmi"),
    ).where(F.col("bmi").isNotNull())
    summaries = bmi_values.groupBy("primary_type").agg(
        F.count("*").alias("documents"),
        F.percentile_approx(
            "bmi", [percent / 100 for percent in percents], RANK_ACCURACY
        ).alias("values"),
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "values")).alias(
        "percent", "bmi"
    )
    return summaries.select("*", by_percent).select(
        "primary_type", "percent", "documents", "bmi"
    )


def estimate_frequent_names(requests: DataFrame, min_share: float) -> DataFrame:
    """Use a frequent-items sketch to find names with an estimated `min_share` or more of all named requests."""
    top_k = min(int(1 / min_share) + 1, NAME_COUNTERS)
    summary = requests.where(F.col("name").isNotNull()).agg(
        F.expr(f"approx_top_k(name, {top_k}, {NAME_COUNTERS})").alias("top"),
        F.count("*").alias("total"),
    )
    name_counts = summary.select(F.inline("top").alias("name", "estimate"), "total")
    return name_counts.where(F.col("estimate") >= F.col("total") * min_share)


def selection_summary(
    creatures: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the game sets of the `sample_size` creatures with the lowest id hashes.

    `weight` scales the counts to the full table. The summary is exact for up to `sample_size` creatures.
    """
    total = creatures.count()
    normalized_hash = F.xxhash64("id") / 2.0**64 + 0.5
    # Prefilter so that tasks emit about twice the sample size in total, rather than a full sample each.
    sample = (
        creatures.where(normalized_hash <= 2 * sample_size / max(total, 1))
        .orderBy(normalized_hash, "id")
        .limit(sample_size)
    )
    return game_sets(sample).withColumn(
        "weight", F.lit(total / min(sample_size, total) if total else 0.0)
    )


def estimate_selection_sizes(selections: DataFrame, summary: DataFrame) -> DataFrame:
    """Add an `estimate` of how many creatures match each `selection`, using only the output of `selection_summary`."""
    estimate = F.round(F.sum("creature_count") * F.first("weight")).cast("long")
    match_counts = (
        containment_join(selections, summary)
        .groupBy("selection")
        .agg(estimate.alias("estimate"))
    )
    return selections.join(match_counts, "selection", "left").fillna(0, ["estimate"])
