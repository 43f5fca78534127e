"""Predict the probability that a creature changes again, by logistic regression on its change feed history."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.model import CHANGE_ORDER, DELETE, POSTIMAGE
from bestiary.operators.feed import has_change_type, is_state_change
from bestiary.sources.workspace import materialize

# Training features come from the first two thirds of the known commits, and labels from the last third.
TRAIN_FRACTION = 2 / 3
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 25


def score(base: DataFrame, changes: DataFrame, as_of_version: int) -> DataFrame:
    """Return `past_updates` and a `score` from 0 to 1 for each id in `base`, ignoring commits after `as_of_version`."""
    version = F.col("_commit_version")
    cutoff = int(as_of_version * TRAIN_FRACTION)
    events = (
        changes.where(is_state_change() & (version <= as_of_version))
        .select("id", *CHANGE_ORDER)
        .distinct()
    )

    def features_as_of(max_version: int) -> Column:
        latest_event = F.max(F.when(version <= max_version, F.struct(*CHANGE_ORDER)))
        return F.struct(
            F.count_if(has_change_type(POSTIMAGE) & (version <= max_version)).alias(
                "updates"
            ),
            latest_event["_change_type"].eqNullSafe(DELETE).cast("int").alias("gone"),
        )

    events_by_id = base.select("id").join(events, "id", "left").groupBy("id")
    features_df = materialize(
        events_by_id.agg(
            features_as_of(cutoff).alias("then"),
            features_as_of(as_of_version).alias("now"),
        ),
        "pasts",
    )
    # An id has at most one update per commit, so this aggregate has at most two rows per commit.
    outcomes = features_df.groupBy("then.updates", "then.gone").agg(
        F.count("*"), F.count_if(F.col("now.updates") > F.col("then.updates"))
    )
    bias, update_weight, deleted_weight = _fit_logistic_regression(
        np.array(sorted(outcomes.collect()), float).reshape(-1, 4)
    )
    # Rescale the update count to the length of the training window.
    scaled_updates = F.col("now.updates") * (cutoff / max(as_of_version, 1))
    logit = (
        bias
        + update_weight * F.log1p(scaled_updates)
        + deleted_weight * F.col("now.gone")
    )
    return features_df.select(
        "id",
        F.col("now.updates").alias("past_updates"),
        (1 / (1 + F.exp(-logit))).alias("score"),
    )


def _fit_logistic_regression(outcomes: np.ndarray) -> list[float]:
    """Fit by Newton's method on rows of (update count, deleted flag, number of ids, number of ids updated later)."""
    updates, is_deleted, n_ids, n_changed = outcomes.T
    features = np.column_stack([np.ones_like(n_ids), np.log1p(updates), is_deleted])
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (n_changed - n_ids * probability) - RIDGE_PENALTY * weights
        )
        neg_hessian = (
            features.T * n_ids * probability * (1 - probability)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(neg_hessian, gradient)
    return weights.tolist()
