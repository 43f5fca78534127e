"""Impute base experience by linear regression on the six stats."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.model import STAT_NAMES
from bestiary.operators.nested import pivot_stats

# Light L2 regularisation keeps the fit well defined when a feature is constant.
RIDGE_PENALTY = 1e-3

_MISSING_INDICATORS = [f"CAST({name} IS NULL AS int)" for name in STAT_NAMES]

# A missing stat is filled with 0 and sets an indicator, whose weight learns the stat's typical contribution.
_FEATURES = [
    "1L",
    *(f"coalesce({name}, 0)" for name in STAT_NAMES),
    *_MISSING_INDICATORS,
    " * ".join(_MISSING_INDICATORS),
]


def impute(documents: DataFrame, is_training: Column) -> DataFrame:
    """Return `id`, `base_experience`, the `predicted` value, and `filled`: the known value or else the prediction."""
    stats_df = pivot_stats(documents, keep=["id", "base_experience"])
    weights = _fit_ridge_regression(
        stats_df.where(is_training & F.col("base_experience").isNotNull())
    )
    predicted = F.expr(
        " + ".join(
            f"{weight!r}D * ({feature})" for weight, feature in zip(weights, _FEATURES)
        )
    )
    return stats_df.select(
        "id",
        "base_experience",
        predicted.alias("predicted"),
        F.coalesce("base_experience", predicted).alias("filled"),
    )


def _fit_ridge_regression(training_df: DataFrame) -> list[float]:
    """Solve the normal equations from the sums of pairwise products of the features and the target."""
    terms = [*_FEATURES, "base_experience"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    values = training_df.selectExpr(
        *(f"CAST({term} AS double) AS x{i}" for i, term in enumerate(terms))
    )
    products_sql = ", ".join(f"x{i} * x{j}" for i, j in index_pairs)
    products = values.selectExpr(
        f"posexplode(array({products_sql})) AS (place, product)"
    )
    sums = products.groupBy("place").agg(F.sum("product"))
    moments = np.zeros((len(terms), len(terms)))
    for position, total in sums.collect():
        moments[index_pairs[position]] = moments[index_pairs[position][::-1]] = total
    gram, target = moments[:-1, :-1], moments[:-1, -1]

    # Scale to a unit diagonal so that an extreme outlier does not cause precision loss in the other features.
    scale = np.sqrt(np.diag(gram) + RIDGE_PENALTY)
    weights = (
        np.linalg.lstsq(
            (gram + RIDGE_PENALTY * np.eye(len(gram))) / np.outer(scale, scale),
            target / scale,
        )[0]
        / scale
    )

    # Fall back to mean imputation for stats that are never missing in the training data.
    stats = slice(1, 1 + len(STAT_NAMES))
    indicators = slice(stats.stop, stats.stop + len(STAT_NAMES))
    mean_contributions = weights[stats] * gram[0, stats] / max(gram[0, 0], 1)
    weights[indicators] = np.where(
        gram[0, indicators] == 0, mean_contributions, weights[indicators]
    )
    return weights.tolist()
