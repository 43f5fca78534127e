"""Predict a creature's primary type from its moves with multinomial naive Bayes."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.operators.skew import salted_join
from bestiary.sources.workspace import materialize

SMOOTHING = 0.5
# Log-probabilities are summed in fixed point (multiples of 1 / SCALE), because integer sums are order-independent.
SCALE = 1_000_000


def predict(documents: DataFrame, is_training: Column) -> DataFrame:
    """Return `id`, the known `primary_type` and the `predicted` type, which is the majority class if no move is known.

    The model is a table with one row per move, so the number of moves is not limited by memory.
    """
    features_df = documents.select(
        "id", doc.primary_type().alias("primary_type"), doc.move_names().alias("moves")
    )
    training_df = features_df.where(is_training & F.col("primary_type").isNotNull())
    # Append one null move per creature as a sentinel, so that its count is the number of creatures of each type.
    pairs = training_df.select(
        "primary_type", F.explode(F.array_append("moves", F.lit(None))).alias("move")
    )
    counts = materialize(pairs.groupBy("move", "primary_type").count(), "move-counts")
    is_move = F.col("move").isNotNull()
    classes = sorted(
        counts.groupBy("primary_type")
        .agg(
            F.sum(F.when(~is_move, F.col("count"))),
            F.coalesce(F.sum(F.when(is_move, F.col("count"))), F.lit(0)),
        )
        .collect()
    )
    if not classes:
        return features_df.select(
            "id", "primary_type", F.lit(None).cast("string").alias("predicted")
        )
    vocabulary_size = max(counts.agg(F.count_distinct("move")).first()[0], 1)

    def log_likelihood(class_name: str, total_moves: int) -> Column:
        move_count = F.coalesce(
            F.max(F.when(F.col("primary_type") == class_name, F.col("count"))), F.lit(0)
        )
        return (
            F.log(
                (move_count + SMOOTHING) / (total_moves + SMOOTHING * vocabulary_size)
            )
            * SCALE
        ).cast("long")

    model = (
        counts.where(is_move)
        .groupBy("move")
        .agg(
            F.array(
                *(log_likelihood(name, total_moves) for name, _, total_moves in classes)
            ).alias("evidence")
        )
    )
    exploded = features_df.select(
        "id", "primary_type", F.explode_outer("moves").alias("move")
    )
    scores_sql = ", ".join(
        f"{round(log(class_size) * SCALE)}L + coalesce(sum(evidence[{i}]), 0)"
        for i, (_, class_size, _) in enumerate(classes)
    )
    scored = (
        salted_join(exploded, model, ["move"], ["id"], "left")
        .groupBy("id", "primary_type")
        .agg(F.expr(f"array({scores_sql})").alias("scores"))
    )
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    class_names = F.lit([name for name, _, _ in classes])
    return scored.select(
        "id",
        "primary_type",
        F.element_at(class_names, best_position).alias("predicted"),
    )
