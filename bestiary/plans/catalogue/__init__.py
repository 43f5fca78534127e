"""Plans for catalogue-wide reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.operators import catalogue, games, similarity
from bestiary.plans.common import read_serving_creatures
from bestiary.sources.dataset import read_input


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and means by primary and secondary type, with subtotals and a grand total."""
    return catalogue.summarize_by_type(read_input(spark, data_dir, "creatures"))


def top_bmi_per_game(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the creatures with the highest BMI in each game."""
    ranked = catalogue.get_top_per_game(
        read_serving_creatures(spark, data_dir), F.col("bmi"), places
    )
    return ranked.select("game_name", "place", "id", "name", "bmi")


def game_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures shared by each pair of games."""
    return games.overlap(read_serving_creatures(spark, data_dir))


def frequent_game_sets(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find frequent itemsets of games across creatures, for use as filter presets."""
    return games.find_frequent_itemsets(
        read_serving_creatures(spark, data_dir), min_share
    ).withColumn("games", doc.join_with_commas("games"))


def game_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by greedy set cover, choosing the game that adds the most new creatures at each step."""
    return games.greedy_set_cover(read_serving_creatures(spark, data_dir))


def similar_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creatures with at least ten moves each and a move-set Jaccard similarity of at least 0.8."""
    return similarity.find_similar_pairs(read_input(spark, data_dir, "creatures"))
