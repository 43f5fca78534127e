"""Approximate aggregations from sketches, and machine learning predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.jobs.maintenance import update_game_sketches
from bestiary.learning import builds, experience, next_change, primary_type
from bestiary.model import POSTIMAGE
from bestiary.operators import games, sketches
from bestiary.operators.feed import has_change_type
from bestiary.plans.common import read_serving_creatures
from bestiary.sources.dataset import read_input
from bestiary.sources.table import Table
from bestiary.sources.workspace import new_workspace_path

PERCENTILES = (5, 25, 50, 75, 95, 99)
# Midpoint between the frequency that must be reported (1%) and the one that must be excluded (0.5%).
TOP_NAME_SHARE = 0.0075
NUM_CLUSTERS = 8
# Creatures whose id is divisible by this form the test set; the rest form the training set.
HOLDOUT_MODULUS = 5


def approx_creatures_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creature counts per game, by harvest and overall, from stored sketches."""
    table = update_game_sketches(
        read_input(spark, data_dir, "harvest_docs"),
        new_workspace_path(spark, "sketches"),
    )
    return sketches.estimate_creatures_per_game(table.read())


def approx_bmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate BMI quantiles per primary type across all harvested documents."""
    return sketches.estimate_bmi_quantiles(
        read_input(spark, data_dir, "harvest_docs"), PERCENTILES
    )


def approx_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that account for roughly 1% or more of lookups, using fixed memory."""
    return sketches.estimate_frequent_names(
        read_input(spark, data_dir, "lookup_requests"), TOP_NAME_SHARE
    )


def approx_selection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many creatures match each selection from a persisted summary of bounded size."""
    summary_table = Table(spark, new_workspace_path(spark, "selection-summary"))
    summary_table.replace(
        sketches.selection_summary(read_serving_creatures(spark, data_dir))
    )
    sizes = sketches.estimate_selection_sizes(
        games.get_distinct_selections(read_input(spark, data_dir, "lookup_requests")),
        summary_table.read(),
    )
    return sizes.withColumn("selection", doc.join_with_commas("selection"))


def impute_base_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing base experience with a model trained on creature stats."""
    imputed = experience.impute(
        read_input(spark, data_dir, "creatures"), ~_is_held_out()
    )
    return imputed.select(
        "id", _split_label("base_experience"), "base_experience", "predicted", "filled"
    )


def predict_primary_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's primary type from its moves."""
    predictions = primary_type.predict(
        read_input(spark, data_dir, "creatures"), ~_is_held_out()
    )
    return predictions.select(
        "id", _split_label("primary_type"), "primary_type", "predicted"
    )


def cluster_stat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into eight builds by their stats, write the mean profiles and return the assignments."""
    clusters = builds.cluster(read_input(spark, data_dir, "creatures"), NUM_CLUSTERS)
    Table(spark, new_workspace_path(spark, "builds")).replace(clusters.means)
    return clusters.members


def predict_next_change(
    spark: SparkSession, data_dir: str, cutoff_version: int = 40
) -> DataFrame:
    """Score each creature's likelihood of changing after `cutoff_version`, and include the actual outcome."""
    changes = read_input(spark, data_dir, "creature_changes")
    scores = next_change.score(
        read_input(spark, data_dir, "creatures"), changes, cutoff_version
    )
    updated_ids = (
        changes.where(
            has_change_type(POSTIMAGE) & (F.col("_commit_version") > cutoff_version)
        )
        .select("id")
        .distinct()
    )
    outcomes = scores.join(
        updated_ids.withColumn("changed_later", F.lit(True)), "id", "left"
    )
    return outcomes.fillna({"changed_later": False}).select(
        "id", "past_updates", "changed_later", "score"
    )


def _is_held_out() -> Column:
    return F.col("id") % HOLDOUT_MODULUS == 0


def _split_label(target_col: str) -> Column:
    return (
        F.when(F.col(target_col).isNull(), "missing")
        .when(_is_held_out(), "test")
        .otherwise("train")
        .alias("split")
    )
