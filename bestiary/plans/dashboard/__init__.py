"""Plans for dashboard filters and lookups, over a single selection or the full request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions import documents as doc
from bestiary.operators import catalogue, games, lookup, spelling
from bestiary.operators.clean import with_type_columns
from bestiary.plans.common import read_serving_creatures
from bestiary.sources.dataset import read_input


def creatures_in_all_games(
    spark: SparkSession,
    data_dir: str,
    selection: Sequence[str] = ("lanternfen", "sablewend"),
) -> DataFrame:
    """Return the creatures that appear in all selected games, with their types and BMI."""
    matches = lookup.filter_by_games(read_serving_creatures(spark, data_dir), selection)
    return with_type_columns(matches).select(
        "id", "name", "primary_type", "secondary_type", "bmi"
    )


def candidate_names(
    spark: SparkSession,
    data_dir: str,
    selection: Sequence[str] = ("étoilune", "windlorn"),
) -> DataFrame:
    """Return the names available in the picker for the selected games."""
    return lookup.get_candidate_names(
        read_serving_creatures(spark, data_dir), selection
    )


def game_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games available as filters, with their creature counts."""
    return games.compute_game_facets(read_serving_creatures(spark, data_dir))


def dashboard_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the first matching creature's card for each request."""
    results = lookup.answer(
        lookup.normalize_requests(_read_requests(spark, data_dir)),
        read_serving_creatures(spark, data_dir),
    )
    return results.select("request_id", "matches", *lookup.CARD_COLUMNS)


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all creatures matching each requested name."""
    matches = lookup.get_requested_creatures(
        _read_requests(spark, data_dir), read_serving_creatures(spark, data_dir)
    )
    return matches.select(
        "name",
        "id",
        "base_experience",
        "weight",
        "height",
        "sprite",
        "requests",
        "is_first",
    )


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request with a point-in-time lookup against the table as of the request time."""
    base = read_input(spark, data_dir, "creatures")
    changes = read_input(spark, data_dir, "creature_changes")
    return lookup.resolve_requests_as_of(
        _read_requests(spark, data_dir),
        base,
        changes,
        show=["base_experience", "weight"],
    )


def lookup_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookup hits and misses, with misses broken down by reason."""
    documents = read_input(spark, data_dir, "creatures")
    return lookup.count_lookup_outcomes(
        _read_requests(spark, data_dir),
        read_serving_creatures(spark, data_dir),
        documents,
    )


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each requested name that matches no creature."""
    return spelling.suggest_corrections(
        lookup.count_requests_by_name(_read_requests(spark, data_dir)),
        read_serving_creatures(spark, data_dir),
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find display names shared by multiple creatures, of which a lookup returns only one."""
    return catalogue.find_name_collisions(read_input(spark, data_dir, "creatures"))


def selection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures and names matching each requested selection."""
    counts = games.count_selection_candidates(
        _read_requests(spark, data_dir), read_input(spark, data_dir, "creatures")
    )
    return counts.withColumn("selection", doc.join_with_commas("selection"))


def facet_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that would remain after adding one more game to each requested selection."""
    counts = games.compute_drilldown(
        games.get_distinct_selections(_read_requests(spark, data_dir)),
        read_serving_creatures(spark, data_dir),
    )
    return counts.withColumn("selection", doc.join_with_commas("selection"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lookup_requests")
