"""Set containment join between game selections and game sets that avoids a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.documents import contains_all
from bestiary.operators.skew import salted_join, repartition_by_key

# Up to this many game sets per join key, comparing a selection with each set is cheaper than indexing them.
HOT_KEY_THRESHOLD = 32

_SUBSETS_UP_TO_TWO = """concat(
    array(slice(game_names, 1, 0)),
    transform(game_names, game -> array(game)),
    flatten(transform(game_names, (game, place) ->
        transform(slice(game_names, place + 2, size(game_names)), other -> array(game, other)))))"""


def containment_join(
    selections_df: DataFrame,
    game_sets_df: DataFrame,
    on: Sequence[str] = (),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join each `selection` to the rows whose `game_names` contain it and whose `on` columns match.

    Both arrays must be sorted and distinct, and both sides should be grouped so each set appears once.
    A selection's first two games form its anchor (a blocking key), and each game set is indexed under
    every anchor it could match. This gives an equi-join and spreads a hot `on` value over many join keys.
    Keys with at most `hot_key_threshold` game sets skip the indexing and join on the empty anchor.
    """
    selection_anchor = F.slice("selection", 1, 2)
    game_set_anchors = F.expr(_SUBSETS_UP_TO_TWO)
    if on:
        hot_keys_df = (
            game_sets_df.groupBy(*on)
            .count()
            .where(F.col("count") > hot_key_threshold)
            .select(*on, F.lit(True).alias("_crowded"))
        )
        selections_df = salted_join(
            selections_df, hot_keys_df, on, ["selection"], "left"
        )
        game_sets_df = salted_join(
            game_sets_df, hot_keys_df, on, ["game_names"], "left"
        )
        selection_anchor = F.when(F.col("_crowded"), selection_anchor).otherwise(
            F.array()
        )
        game_set_anchors = F.when(F.col("_crowded"), game_set_anchors).otherwise(
            F.array(F.array())
        )
    query_df = selections_df.withColumn("_anchor", selection_anchor).drop("_crowded")
    index_df = game_sets_df.withColumn("_anchor", F.explode(game_set_anchors)).drop(
        "_crowded"
    )
    contains_selection = contains_all("game_names", "selection")
    if on:
        return (
            query_df.join(index_df, [*on, "_anchor"])
            .where(contains_selection)
            .drop("_anchor")
        )
    # Anchors are few and skewed: the empty anchor matches every game set. Salt each anchor by game set
    # and replicate each selection across all salt buckets.
    num_buckets = query_df.sparkSession.sparkContext.defaultParallelism
    query_df = query_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    index_df = index_df.withColumn(
        "_part", F.pmod(F.hash("game_names"), F.lit(num_buckets))
    )
    # The hint stops Spark from broadcasting the index, whose size estimate ignores the explode.
    query_df = repartition_by_key(query_df, "_anchor", "_part").hint("shuffle_hash")
    index_df = repartition_by_key(index_df, "_anchor", "_part")
    return (
        query_df.join(index_df, ["_anchor", "_part"])
        .where(contains_selection)
        .drop("_anchor", "_part")
    )
