"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Spark aggregates token counts per cell (combination of dimension values). Iterative proportional fitting
(raking) fits that table to the targets, giving each cell a sampling probability, and each document is sampled
with its cell's probability. A small table is fitted in memory and broadcast, so documents are not shuffled.
A large table is fitted with the same algorithm, implemented as aggregations and joins.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.frames import stored, uniform, unique_column_name
from bestiary.session import create_small_df

# The cell table is collected and broadcast only if its measured size is within this limit.
MAX_IN_MEMORY_BYTES = 32 << 20
MAX_ROUNDS = 1000
TOLERANCE = 1e-3
_MAX_RATE = 1e9

# Keywords for corpora without topic labels. Matching is case-sensitive to avoid a lowercase copy of every text.
TOPIC_KEYWORDS = {
    "legal": ("Copyright", "License", "license"),
    "technical": ("token =", "http", "</", "();"),
    "tabular": (" | ", "\t"),
    "contact": ("@",),
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlattenedTarget:
    """A target that raises the observed shares to `exponent`: 1 preserves them and 0 makes them uniform.

    By default every value gets a share, including null. If `values` is set, only that many of the largest
    values get their own share; the rest are grouped with null into a single catch-all bucket.
    """

    exponent: float = 0.7
    values: int | None = None


Target = Mapping[str, float] | FlattenedTarget


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `cells` has one row per cell: a column for each of `keys`, then the sampling probability.

    `miss` is the maximum relative error between a marginal and its target.
    """

    keys: list[Column]
    cells: DataFrame
    miss: float


def word_count(text: Column | str) -> Column:
    """Return the word count as a proxy for the token count, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def classify_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `general` if none matches or the text is null."""
    return F.coalesce(
        *(
            F.when(F.contains(text, F.lit(word)), topic)
            for topic, words in keywords.items()
            for word in words
        ),
        F.lit("general"),
    )


def flatten_weights_within_parent(
    documents: DataFrame,
    column: str,
    parent_col: str,
    exponent: float = FlattenedTarget.exponent,
    tokens_col: str = "n_tokens",
) -> dict[str, float]:
    """Compute target weights for a low-cardinality `column` mostly nested in `parent_col`, e.g. topics in languages.

    Flattening both independently would give conflicting targets, so these weights split each parent's flattened share.
    """
    n_tokens = F.col("n")
    child_weight = F.col("part")
    parent_window = Window.partitionBy("parent")
    cells_df = (
        documents.groupBy(parent_col, F.col(column).cast("string"))
        .agg(F.sum(tokens_col))
        .toDF("parent", "value", "n")
    )
    flattened = n_tokens * F.sum(n_tokens).over(Window.partitionBy("value")) ** (
        exponent - 1
    )
    weight = (
        F.sum(n_tokens).over(parent_window) ** exponent
        * child_weight
        / F.sum(child_weight).over(parent_window)
    )
    weighted_df = (
        cells_df.where(n_tokens > 0)
        .dropna(subset="value")
        .withColumn("part", flattened)
        .withColumn("weight", weight)
    )
    return dict(weighted_df.groupBy("value").sum("weight").collect())


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens_col: str = "n_tokens",
    local_bytes: int = MAX_IN_MEMORY_BYTES,
) -> Mixture:
    """Fit sampling probabilities that retain `token_share` of the tokens and meet each column's target.

    Explicit weights are normalised; unlisted values, including null, get zero weight. Sampling is without
    replacement, so a value with too few tokens is kept in full and its shortfall is redistributed. Conflicting
    targets are logged and reflected in `miss`. Null or negative token counts are treated as 0.
    `local_bytes` selects in-memory or distributed fitting; the results differ only by rounding.
    """
    token_count = F.greatest(tokens_col, F.lit(0)).cast("double")
    keys = [
        _dimension_key(documents, column, target, token_count)
        for column, target in targets.items()
    ]
    dimensions = {f"d{index}": target for index, target in enumerate(targets.values())}
    counts_df = documents.select(*keys, token_count).toDF(*dimensions, "n")
    totals = stored(
        counts_df.groupBy(*dimensions).agg(F.sum("n").alias("n")), "mixture-totals"
    )
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) + 8 for name in dimensions),
        F.lit(8),
    )
    n_bytes, n_tokens = (
        total or 0 for total in totals.agg(F.sum(row_bytes), F.sum("n")).first()
    )
    fit_fn = _fit_in_memory if n_bytes <= local_bytes else _fit_distributed
    cells_df, max_error = fit_fn(totals, dimensions, token_share * n_tokens)
    if max_error > 10 * TOLERANCE:
        _log.warning(
            "the mixture's targets cannot all be met; one is missed by %.1f%%",
            100 * max_error,
        )
    return Mixture(keys, cells_df, max_error)


def rake(
    cells: np.ndarray, available: np.ndarray, marginals: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Run iterative proportional fitting. Return each cell's sampling rate, capped at 1, and the max relative error."""
    rates, max_error = np.ones(len(available)), 0.0
    for _ in range(MAX_ROUNDS):
        max_error = 0.0
        for value_codes, target in zip(cells.T, marginals):
            actual = np.bincount(
                value_codes, available * np.minimum(rates, 1), len(target)
            )
            max_error = max(
                max_error,
                (np.abs(actual - target) / np.maximum(target, 1)).max(initial=0),
            )
            factors = np.divide(
                target, actual, out=np.zeros(len(actual)), where=actual > 0
            )
            rates = np.minimum(rates * factors[value_codes], _MAX_RATE)
        if max_error <= TOLERANCE:
            break
    return np.minimum(rates, 1), float(max_error)


def sample_mixture(
    documents: DataFrame, mixture: Mixture, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's sampling `probability` and a `sampled` flag.

    Sampling is deterministic in `key` and `seed`, so rows with a duplicate or null key get the same random
    value. Cells not seen during fitting get probability 0. Empty input gives empty output. Existing
    `probability` and `sampled` columns are overwritten; all others are preserved.
    """
    *key_cols, rate_col = (
        unique_column_name(documents, name) for name in mixture.cells.columns
    )
    join_condition = [
        value.eqNullSafe(F.col(name)) for value, name in zip(mixture.keys, key_cols)
    ]
    probability = F.coalesce(rate_col, F.lit(0.0))
    sample_cols = {
        "probability": probability,
        "sampled": uniform(key, seed=seed) < probability,
    }
    return (
        documents.join(mixture.cells.toDF(*key_cols, rate_col), join_condition, "left")
        .withColumns(sample_cols)
        .drop(*key_cols, rate_col)
    )


def _dimension_key(
    documents: DataFrame, column: str, target: Target, token_count: Column
) -> Column:
    """Build the grouping key for one dimension. If the target restricts the values, all others map to null."""
    value = F.col(column).cast("string")
    if not isinstance(target, FlattenedTarget):
        return F.when(value.isin(list(target)), value)
    if target.values is None:
        return value
    value_totals_df = (
        documents.where(value.isNotNull())
        .groupBy(value.alias("value"))
        .agg(F.sum(token_count).alias("n"))
    )
    top_rows = (
        value_totals_df.orderBy(F.desc("n"), "value").limit(target.values).collect()
    )
    return F.when(value.isin([row["value"] for row in top_rows]), value)


def _fit_in_memory(
    totals: DataFrame, dimensions: Mapping[str, Target], budget: float
) -> tuple[DataFrame, float]:
    table = totals.toArrow().sort_by([(name, "ascending") for name in dimensions])
    available = table["n"].to_numpy()
    value_codes = []
    marginals = []
    for name, target in dimensions.items():
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        value_codes.append(encoded.indices.to_numpy())
        supply = np.bincount(value_codes[-1], available, len(encoded.dictionary))
        if isinstance(target, FlattenedTarget):
            weights = supply**target.exponent
        else:
            weights = np.array(
                [target.get(value, 0.0) for value in encoded.dictionary.to_pylist()]
            )
        marginals.append(_allocate_budget(budget, weights, supply))
    rates, max_error = rake(np.stack(value_codes, axis=1), available, marginals)
    cells = table.select(list(dimensions)).append_column("rate", pa.array(rates))
    return F.broadcast(totals.sparkSession.createDataFrame(cells)), max_error


def _fit_distributed(
    totals: DataFrame, dimensions: Mapping[str, Target], budget: float
) -> tuple[DataFrame, float]:
    """Run the `rake` algorithm in Spark on a table of any size. Only scalars are collected to the driver."""
    marginals = {
        name: _compute_target_marginal(totals, name, target, budget)
        for name, target in dimensions.items()
    }
    cells_df = totals.withColumn("rate", F.lit(1.0))
    capped_rate = F.least("rate", F.lit(1.0))
    actual, desired = F.col("got"), F.col("wanted")
    factor = F.when(actual > 0, desired / actual).otherwise(0.0).alias("factor")
    relative_error = (F.abs(actual - desired) / F.greatest(desired, F.lit(1.0))).alias(
        "miss"
    )
    for _ in range(MAX_ROUNDS):
        error_dfs = []
        for name, marginal_df in marginals.items():
            join_condition = F.col(name).eqNullSafe(F.col("value"))
            actual_df = cells_df.groupBy(name).agg(
                F.sum(F.col("n") * capped_rate).alias("got")
            )
            factors_df = stored(
                actual_df.join(marginal_df, join_condition).select(
                    "value", factor, relative_error
                ),
                "mixture-factors",
            )
            rate = F.least(F.col("rate") * F.col("factor"), F.lit(_MAX_RATE))
            cells_df = cells_df.join(factors_df, join_condition).select(
                *dimensions, "n", rate.alias("rate")
            )
            error_dfs.append(factors_df.select("miss"))
        cells_df = stored(cells_df, "mixture-rates")
        max_error = (
            reduce(lambda a, b: a.union(b), error_dfs).agg(F.max("miss")).first()[0]
        )
        if max_error <= TOLERANCE:
            break
    return cells_df.select(*dimensions, capped_rate.alias("rate")), max_error


def _compute_target_marginal(
    totals: DataFrame, dimension: str, target: Target, budget: float
) -> DataFrame:
    """Compute the target token count (`wanted`) for each `value` of a dimension, as in `_allocate_budget`."""
    supply, weight = F.col("supply"), F.col("weight")
    values_df = totals.groupBy(F.col(dimension).alias("value")).agg(
        F.sum("n").alias("supply")
    )
    if isinstance(target, FlattenedTarget):
        values_df = values_df.withColumn("weight", supply**target.exponent)
    else:
        weight_rows = [(value, float(share)) for value, share in target.items()]
        values_df = values_df.join(
            create_small_df(
                totals.sparkSession, weight_rows, "value string, weight double"
            ),
            "value",
            "left",
        )
    values_df = stored(values_df, "mixture-values")
    is_eligible = (weight > 0) & (supply > 0)
    # Water-filling: raise the tokens per unit of weight until no additional value is capped by its supply.
    tokens_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight > supply
        aggregates = (
            F.count_if(~is_capped),
            F.sum(F.when(is_capped, supply).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_uncapped, capped_tokens, uncapped_weight = (
            values_df.where(is_eligible).agg(*aggregates).first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            break
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped
    return values_df.select(
        "value",
        F.when(is_eligible, F.least(supply, weight * tokens_per_weight))
        .otherwise(0.0)
        .alias("wanted"),
    )


def _allocate_budget(
    budget: float, weights: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Allocate a budget in proportion to weights, capping each value at its supply and redistributing the excess."""
    allocations = np.zeros(len(supply))
    uncapped = (weights > 0) & (supply > 0)
    while uncapped.any():
        allocations[uncapped] = (
            (budget - allocations[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        exceeds_supply = allocations > supply
        if not exceeds_supply.any():
            break
        allocations[exceeds_supply], uncapped = (
            supply[exceeds_supply],
            uncapped & ~exceeds_supply,
        )
    return allocations
