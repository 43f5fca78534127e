"""Summaries and rankings of the stored documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.session import create_small_df

ALL_TYPES = "(all)"


def summarize_by_type(documents_df: DataFrame) -> DataFrame:
    """Roll up counts and averages by type pair, by primary type, and for the whole catalogue."""
    weight = doc.to_metric_units("weight")
    height = doc.to_metric_units("height")
    measures = {
        "experience": F.col("base_experience").cast("double"),
        "weight": weight,
        "height": height,
        "bmi": doc.exact_bmi(weight, height),
    }
    measures_df = documents_df.withColumn(
        "ordered", doc.ordered_types(doc.type_slots())
    ).select(
        F.coalesce(F.col("ordered")[0], F.lit(doc.MISSING_TYPE_LABEL)).alias("primary"),
        F.coalesce(F.col("ordered")[1], F.lit(doc.MISSING_TYPE_LABEL)).alias(
            "secondary"
        ),
        *(value.alias(name) for name, value in measures.items()),
    )
    # A rollup over empty input has no grand total, so always add a placeholder row that is not counted.
    placeholder_df = create_small_df(
        documents_df.sparkSession,
        [(doc.MISSING_TYPE_LABEL, doc.MISSING_TYPE_LABEL)],
        "primary string, secondary string",
    )
    averages = [F.avg(name).alias(f"avg_{name}") for name in measures]
    rollup_df = (
        measures_df.withColumn("counts", F.lit(True))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("primary", "secondary")
        .agg(F.count("counts").alias("creature_count"), *averages)
        .where((F.col("creature_count") > 0) | F.col("primary").isNull())
    )
    level = (
        F.when(F.col("primary").isNull(), "total")
        .when(F.col("secondary").isNull(), "primary")
        .otherwise("pair")
    )
    return rollup_df.select(
        level.alias("level"),
        F.coalesce("primary", F.lit(ALL_TYPES)).alias("primary_type"),
        F.coalesce("secondary", F.lit(ALL_TYPES)).alias("secondary_type"),
        "creature_count",
        *(f"avg_{name}" for name in measures),
    )


def get_top_per_game(clean_df: DataFrame, measure: Column, top_n: int) -> DataFrame:
    """Return the `top_n` creatures per game by non-null `measure`, breaking ties by lowest id.

    Spark applies a row number limit within each task before the shuffle, so even the largest
    game shuffles only `top_n` rows per task.
    """
    exploded_df = clean_df.where(measure.isNotNull()).withColumn(
        "game_name", F.explode("game_names")
    )
    rank_window = Window.partitionBy("game_name").orderBy(measure.desc(), "id")
    return exploded_df.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )


def find_name_collisions(documents_df: DataFrame) -> DataFrame:
    """Find display names shared by multiple creatures. A lookup returns only the creature with `first_id`."""
    names_df = documents_df.where(F.col("name").isNotNull()).select(
        "id",
        doc.format_display_name().alias("name"),
        F.col("name").alias("spelling"),
        F.col("species.name").alias("species"),
    )
    name_stats_df = names_df.groupBy("name").agg(
        F.count("*").alias("creature_count"),
        F.count_distinct("spelling").alias("spellings"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct("species").alias("species_count"),
    )
    return name_stats_df.where(F.col("creature_count") > 1)
