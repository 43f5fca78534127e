"""K-means clustering of creatures by their stats."""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.model import STAT_NAMES
from bestiary.operators.nested import pivot_stats
from bestiary.session import create_small_df
from bestiary.sources.workspace import cached

# Each round samples SEED_PROFILES candidates from all profiles; the best restart on them gives the initial centres.
INIT_ROUNDS = 3
SEED_PROFILES = 96
INIT_RESTARTS = 10
INIT_MAX_ITERATIONS = 40
# Convergence threshold: stop once an iteration reassigns at most this fraction of the creatures.
SETTLED_SHARE = 0.005
MAX_PASSES = 100

log = logging.getLogger(__name__)


class BuildClusters(NamedTuple):
    """`members` has `id`, `total`, `cluster` and `distance` to the cluster mean; `means` has one row per cluster.

    `settled` is false if k-means did not converge within `MAX_PASSES` iterations.
    """

    members: DataFrame
    means: DataFrame
    settled: bool


def cluster(documents: DataFrame, num_clusters: int) -> BuildClusters:
    """Cluster the creatures that have all six stats. Identical stat profiles always share a cluster."""
    complete = pivot_stats(documents).where(F.col("total").isNotNull())
    with cached(complete.groupBy(*STAT_NAMES).count()) as profiles:
        points, weights = _sample_candidate_centres(profiles)
        centres = means = np.zeros((1, len(STAT_NAMES)))
        converged = True
        if len(points):
            centres, means, converged = _run_lloyd(
                profiles,
                _select_initial_centres(
                    points, weights, min(num_clusters, len(points))
                ),
            )
    members = complete.withColumn("cluster", _nearest_centre_index(centres)).select(
        "id",
        "total",
        "cluster",
        F.sqrt(F.get(_squared_distances(means), "cluster")).alias("distance"),
    )
    schema = "cluster int, " + ", ".join(f"{name} double" for name in STAT_NAMES)
    rows = (
        [(cluster_id, *mean) for cluster_id, mean in enumerate(means.tolist())]
        if len(points)
        else []
    )
    return BuildClusters(
        members, create_small_df(documents.sparkSession, rows, schema), converged
    )


def _sample_candidate_centres(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres, weighted by the number of creatures nearest to each (Bahmani et al., "k-means||").

    A profile's sampling probability grows with its squared distance from the existing candidates, so rare,
    distant builds are represented too. Sampling is hash-based to make it deterministic.
    """
    candidates: list[list[float]] = []

    def distances_to_candidates() -> Column:
        sum_of_squares = " + ".join(
            f"pow({name} - point[{i}], 2)" for i, name in enumerate(STAT_NAMES)
        )
        return F.expr(
            f"transform(from_json('{candidates}', 'array<array<double>>'), point -> {sum_of_squares})"
        )

    for round_index in range(INIT_ROUNDS):
        sampling_weight = F.col("count") * (
            F.array_min(distances_to_candidates()) if candidates else 1
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*STAT_NAMES, F.lit(round_index)), 11) + 0.5
        ) / 2.0**53
        with_sort_key = profiles.withColumn(
            "time", F.try_divide(-F.log(uniform), sampling_weight)
        )
        sample = (
            with_sort_key.orderBy(F.asc_nulls_last("time"), *STAT_NAMES)
            .limit(SEED_PROFILES)
            .collect()
        )
        candidates += [
            [float(row[name]) for name in STAT_NAMES]
            for row in sample
            if row["time"] is not None
        ]
    if not candidates:
        return np.zeros((0, len(STAT_NAMES))), np.zeros(0)
    with_distances = profiles.withColumn("distances", distances_to_candidates())
    by_nearest = with_distances.groupBy(
        F.array_position("distances", F.array_min("distances"))
    )
    positions, weights = np.array(sorted(by_nearest.agg(F.sum("count")).collect())).T
    return np.array(candidates)[positions - 1], weights.astype(float)


def _run_lloyd(
    profiles: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run Lloyd's algorithm on all rows. Return the assignment centres, the cluster means, and whether it converged."""
    means, _ = _run_lloyd_iteration(profiles, centres, centres)
    for _ in range(MAX_PASSES):
        next_means, reassigned_fraction = _run_lloyd_iteration(profiles, means, centres)
        if reassigned_fraction <= SETTLED_SHARE:
            return centres, means, True
        centres, means = means, next_means
    log.warning("the clusters were still moving after %d passes", MAX_PASSES)
    return centres, means, False


def _run_lloyd_iteration(
    profiles: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the mean of the rows nearest to each centre, and the fraction reassigned since `previous_centres`."""
    weight = F.col("count")
    sums = (
        profiles.withColumns(
            {
                "cluster": _nearest_centre_index(centres),
                "was": _nearest_centre_index(previous_centres),
            }
        )
        .groupBy("cluster")
        .agg(
            F.sum(weight),
            F.sum(F.when(F.col("cluster") != F.col("was"), weight).otherwise(0)),
            *(
                F.sum(F.col(name).cast("decimal(19,0)") * weight.cast("decimal(18,0)"))
                for name in STAT_NAMES
            ),
        )
        .collect()
    )
    means = centres.copy()
    for cluster_id, cluster_size, _, *totals in sums:
        means[cluster_id] = [int(total) / cluster_size for total in totals]
    return means, sum(row[2] for row in sums) / sum(row[1] for row in sums)


def _squared_distances(centres: np.ndarray) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(STAT_NAMES, centre)
        )

    return F.expr(f"array({', '.join(map(squared_distance_sql, centres.tolist()))})")


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run k-means++ several times on distinct points and return the centres with the lowest weighted inertia."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = points[[rng.integers(len(points))]]
        while len(centres) < num_clusters:
            sampling_weights = squared_distances(centres).min(axis=1) * weights
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        labels = None
        for _ in range(INIT_MAX_ITERATIONS):
            previous_labels = labels
            labels = squared_distances(centres).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            for cluster_id in np.unique(labels):
                centres[cluster_id] = np.average(
                    points[labels == cluster_id],
                    axis=0,
                    weights=weights[labels == cluster_id],
                )
        return centres

    restarts = [run_kmeans() for _ in range(INIT_RESTARTS)]
    return min(
        restarts, key=lambda centres: squared_distances(centres).min(axis=1) @ weights
    )
