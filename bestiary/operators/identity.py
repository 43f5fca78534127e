"""Identity resolution: group ids that are connected through shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.skew import salted_join
from bestiary.sources.workspace import materialize

# Lowercase names that do not identify a creature and are excluded from matching.
PLACEHOLDER_NAMES = ("", "unknown")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `high` id to a `low` id, return each id's `group_id`, the minimum id in its component.

    The minimum id itself is omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so the number of iterations
    is logarithmic in the length of a chain, and no component has to fit in a single task.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
        large_star_edges = salted_join(
            edges, min_neighbours, ["low"], ["high"], "left"
        ).select("high", F.coalesce("least", "low").alias("low"))
        large_star_edges = materialize(large_star_edges, "links")
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges_with_min = salted_join(
            large_star_edges, _get_min_neighbours(large_star_edges), ["high"], ["low"]
        )
        edges = materialize(
            edges_with_min.select(
                source_node.alias("high"), F.col("least").alias("low")
            ).distinct(),
            "links",
        )
    return edges.select(F.col("high").alias("id"), F.col("low").alias("group_id"))


def resolve_identity_groups(observations: DataFrame) -> DataFrame:
    """Given `id` and `name` rows, return each id's group with the group's size and distinct name count."""
    lower_name = F.lower("name")
    valid_name = F.when(~lower_name.isin(*PLACEHOLDER_NAMES), lower_name).alias("name")
    id_names = materialize(
        observations.where(F.col("id").isNotNull()).select("id", valid_name).distinct(),
        "names",
    )
    # Link each id only to the minimum id with the same name, rather than generating all pairs.
    named_ids = id_names.where(F.col("name").isNotNull())
    name_stats = named_ids.groupBy("name").agg(
        F.min("id").alias("low"), F.count("*").alias("holders")
    )
    edges = salted_join(
        id_names, name_stats.where(F.col("holders") > 1), ["name"], ["id"]
    )
    components = connected_components(
        edges.where(F.col("id") != F.col("low")).select(
            F.col("id").alias("high"), "low"
        )
    )

    # A name belongs to exactly one group, so attributing it to its minimum id counts it exactly once.
    attributed_names = name_stats.select(
        F.col("low").alias("id"), F.lit(1).alias("names")
    )
    members = (
        id_names.select("id", F.lit(0).alias("names"))
        .union(attributed_names)
        .groupBy("id")
        .agg(F.sum("names").alias("names"))
        .join(components, "id", "left")
        .withColumn("group_id", F.coalesce("group_id", "id"))
    )
    members = materialize(members, "members")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("group_names")
    )
    return salted_join(members, group_stats, ["group_id"], ["id"]).select(
        "id", "group_id", "group_size", "group_names"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has no other edge, incoming or outgoing."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (id, downwards)")
    is_unconverged = (F.sum("downwards") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
