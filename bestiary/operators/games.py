"""Analytics on games and game combinations.

Creatures with the same games are interchangeable here, so most operators work on the `game_sets` aggregate.
Its size is bounded by the number of distinct combinations, regardless of catalogue size.
"""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.operators.containment import containment_join
from bestiary.operators.skew import salted_join
from bestiary.session import create_small_df
from bestiary.sources.workspace import cached, materialize

# Number of greedy set cover steps to predict and then verify in a single pass.
COVER_LOOKAHEAD = 32


def game_sets(clean_df: DataFrame) -> DataFrame:
    """Return each distinct `game_names` set with its `creature_count`."""
    return clean_df.groupBy("game_names").agg(F.count("*").alias("creature_count"))


def compute_game_facets(clean_df: DataFrame) -> DataFrame:
    """Count the creatures in each game and those exclusive to it."""
    exploded_df = clean_df.select(
        F.explode("game_names").alias("game_name"),
        F.array_size("game_names").alias("games"),
    )
    return exploded_df.groupBy("game_name").agg(
        F.count("*").alias("creature_count"),
        F.count_if(F.col("games") == 1).alias("exclusive_count"),
    )


def get_distinct_selections(requests_df: DataFrame) -> DataFrame:
    """Return the distinct sets of games selected by visitors."""
    return requests_df.select(
        doc.sorted_distinct_strings("games").alias("selection")
    ).distinct()


def count_selection_candidates(
    requests_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Count the requests, matching creatures and distinct lowercase names for each selection.

    Names that occur in only one game set are pre-aggregated with that set. Only names that span
    multiple sets are carried through the join for a distinct count.
    """
    request_counts_df = requests_df.groupBy(
        doc.sorted_distinct_strings("games").alias("selection")
    ).agg(F.count_distinct("request_id").alias("requests"))
    name_counts_df = documents_df.groupBy(
        F.lower("name").alias("name"), doc.game_names().alias("game_names")
    ).agg(F.count("*").alias("creatures"), F.min("id").alias("first_id"))
    shared_names_df = (
        name_counts_df.groupBy("name")
        .count()
        .where(F.col("count") > 1)
        .select("name", F.col("name").alias("shared"))
    )
    game_sets_df = (
        salted_join(name_counts_df, shared_names_df, ["name"], ["game_names"], "left")
        .groupBy("game_names", "shared")
        .agg(
            F.sum("creatures").alias("creatures"),
            F.min("first_id").alias("first_id"),
            F.count_if(F.col("name").isNotNull() & F.col("shared").isNull()).alias(
                "own_names"
            ),
        )
    )
    match_counts_df = (
        containment_join(request_counts_df.select("selection"), game_sets_df)
        .groupBy("selection")
        .agg(
            F.sum("creatures").alias("creature_count"),
            (F.sum("own_names") + F.count_distinct("shared")).alias("name_count"),
            F.min("first_id").alias("first_id"),
        )
    )
    return request_counts_df.join(match_counts_df, "selection", "left").fillna(
        0, ["creature_count", "name_count"]
    )


def compute_drilldown(selections_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """For each `selection` and additional game, compute the count and `share` of creatures that would still match."""
    # A null game represents the selection itself, which yields the denominator in the same aggregation.
    additional_games = F.array_append(
        F.array_except("game_names", "selection"), F.lit(None)
    )
    counts_df = (
        containment_join(selections_df, game_sets(clean_df))
        .select(
            "selection",
            F.explode(additional_games).alias("game_name"),
            "creature_count",
        )
        .groupBy("selection", "game_name")
        .agg(F.sum("creature_count").alias("creature_count"))
    )
    selection_total = F.max("creature_count").over(Window.partitionBy("selection"))
    return counts_df.withColumn(
        "share", F.col("creature_count") / selection_total
    ).where(F.col("game_name").isNotNull())


def overlap(clean_df: DataFrame) -> DataFrame:
    """For each pair of games, count the creatures in both and in only one, and compute the Jaccard similarity."""
    game_sets_df = game_sets(clean_df)
    # Add a zero-count set of all games so that pairs that never co-occur are included.
    all_games_df = game_sets_df.select(F.explode("game_names").alias("game")).agg(
        F.sort_array(F.collect_set("game")), F.lit(0)
    )
    games_suffix = F.slice("game_names", F.col("place") + 1, F.array_size("game_names"))
    cooccurrence_df = (
        game_sets_df.union(all_games_df)
        .select("*", F.posexplode("game_names").alias("place", "game_a"))
        .select("game_a", F.explode(games_suffix).alias("game_b"), "creature_count")
        .groupBy("game_a", "game_b")
        .agg(F.sum("creature_count").alias("in_both"))
    )
    in_both = F.col("in_both")
    game_total = F.max(F.when(F.col("game_a") == F.col("game_b"), in_both))
    return (
        cooccurrence_df.withColumns(
            {
                f"only_{side}": game_total.over(Window.partitionBy(f"game_{side}"))
                - in_both
                for side in "ab"
            }
        )
        .where(F.col("game_a") != F.col("game_b"))
        .withColumn("jaccard", in_both / (in_both + F.col("only_a") + F.col("only_b")))
    )


def find_frequent_itemsets(clean_df: DataFrame, min_support: Fraction) -> DataFrame:
    """Find the sets of `games` shared by at least a `min_support` fraction of all creatures.

    `is_maximal` flags the sets that have no frequent superset.
    """
    baskets_df = clean_df.select("game_names")
    with cached(baskets_df):
        total = max(baskets_df.count(), 1)
        # Subtract 0.5 from the exact minimum count so floating-point error cannot shift the threshold.
        adjusted_support = (max(ceil(total * min_support), 1) - 0.5) / total
        itemsets_df = (
            FPGrowth(itemsCol="game_names", minSupport=adjusted_support)
            .fit(baskets_df)
            .freqItemsets
        )
        frequent_df = materialize(
            itemsets_df.select(
                F.sort_array("items").alias("games"),
                F.col("freq").alias("creature_count"),
            ),
            "game-sets",
        )
    immediate_subsets = F.transform("games", lambda game: F.array_remove("games", game))
    non_maximal_df = (
        frequent_df.select(F.explode(immediate_subsets).alias("games"))
        .distinct()
        .withColumn("contained", F.lit(True))
    )
    set_size = F.array_size("games").alias("set_size")
    is_maximal = F.col("contained").isNull().alias("is_maximal")
    return frequent_df.join(non_maximal_df, "games", "left").select(
        "games", set_size, "creature_count", is_maximal
    )


def greedy_set_cover(clean_df: DataFrame) -> DataFrame:
    """Repeatedly select the game that covers the most uncovered creatures, breaking ties by ascending name.

    Each pass predicts the next steps and computes the marginal gains under that prediction. It accepts
    every step before the first misprediction, plus the correct choice for that step, so few passes are needed.
    """
    selected: list[tuple[str, int]] = []
    predicted_games: list[str] = []
    with cached(game_sets(clean_df)) as game_sets_df:
        while True:
            gains_by_step = _compute_marginal_gains(
                game_sets_df, [game for game, _ in selected], predicted_games
            )
            for predicted_game, step_gains in zip(
                [*predicted_games, None], gains_by_step
            ):
                if not step_gains:
                    return _build_cover_report(clean_df, selected)
                selected.append(
                    min(step_gains.items(), key=lambda entry: (-entry[1], entry[0]))
                )
                if selected[-1][0] != predicted_game:
                    break
            # A game's gain at its predicted step is a better estimate than its gain at the current step.
            estimated_gains = {
                **step_gains,
                **{
                    game: gains_by_step[step][game]
                    for step, game in enumerate(predicted_games)
                    if game in step_gains
                },
            }
            predicted_games = sorted(
                estimated_gains.keys() - {selected[-1][0]},
                key=lambda game: (-estimated_gains[game], game),
            )[:COVER_LOOKAHEAD]


def _compute_marginal_gains(
    game_sets_df: DataFrame,
    selected_games: Sequence[str],
    predicted_games: Sequence[str],
) -> list[Counter]:
    """Compute each game's gain before every predicted step and after the last. Collects one row per step and game."""
    uncovered_df = (
        game_sets_df.where(~F.arrays_overlap("game_names", F.lit(list(selected_games))))
        if selected_games
        else game_sets_df
    )
    positions = F.transform(
        "game_names",
        lambda game: F.nullif(
            F.array_position(F.lit(list(predicted_games)), game), F.lit(0)
        ),
    )
    step = (
        F.coalesce(F.array_min(positions) - 1, F.lit(len(predicted_games)))
        if predicted_games
        else F.lit(0)
    )
    counts_df = (
        uncovered_df.withColumn("step", step)
        .select("step", F.explode("game_names").alias("game"), "creature_count")
        .groupBy("step", "game")
        .sum("creature_count")
    )
    gains_by_step = [Counter() for _ in range(len(predicted_games) + 1)]
    for covered_at_step, game, creature_count in counts_df.collect():
        for step_gains in gains_by_step[: covered_at_step + 1]:
            step_gains[game] += creature_count
    return gains_by_step


def _build_cover_report(
    clean_df: DataFrame, selected: Sequence[tuple[str, int]]
) -> DataFrame:
    running_totals = accumulate(gain for _, gain in selected)
    rows = [
        (step, game, gain, total)
        for step, ((game, gain), total) in enumerate(zip(selected, running_totals), 1)
    ]
    schema = "step int, game_name string, newly_covered bigint, total_covered bigint"
    return create_small_df(clean_df.sparkSession, rows, schema)
