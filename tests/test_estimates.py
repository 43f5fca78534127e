"""Test sketches against exact results, similarity search against brute force, and models on held-out data."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil, floor
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bestiary.jobs.maintenance import update_game_sketches
from bestiary.learning import builds, experience, next_change, primary_type
from bestiary.model import STAT_NAMES
from bestiary.operators import similarity, sketches
from bestiary.operators.nested import pivot_stats
from bestiary.operators.similarity import find_similar_pairs
from bestiary.plans import catalogue, estimates, expand_sql_includes
from bestiary.session import create_small_df
from bestiary.sources.dataset import read_input
from tests.builders import document, documents, moves, make_record, records, rows, stats
from tests.compare import connect_duckdb

TRAINING_FILTER = "id % 5 != 0"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(expand_sql_includes(sql)).fetchall()


def brute_force_similar_pairs(move_sets: dict[int, set]) -> set[tuple]:
    eligible = sorted(
        (id, names) for id, names in move_sets.items() if len(names) >= 10
    )
    pair_sizes = (
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(eligible, 2)
    )
    return {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pair_sizes
        if 5 * overlap >= 4 * union
    }


def test_approx_creatures_per_game_is_within_five_percent(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT game, coalesce(snapshot_epoch::VARCHAR, 'all'), count(DISTINCT id)
           FROM (SELECT snapshot_epoch, id, unnest(${game_set}) AS game FROM harvest_docs WHERE id IS NOT NULL)
           GROUP BY GROUPING SETS ((game, snapshot_epoch), (game))""",
    )
    actual = {
        (game, scope): estimate
        for game, scope, estimate in estimates.approx_creatures_per_game(
            spark, data_dir
        ).collect()
    }
    assert actual.keys() == {(game, scope) for game, scope, _ in expected}
    assert all(
        abs(actual[game, scope] - count) <= max(0.05 * count, 2)
        for game, scope, count in expected
    )


def test_new_harvest_sketch_is_merged_into_total(spark, tmp_path):
    update_game_sketches(
        records(spark, make_record(1, 10, 1), make_record(2, 10, 2)), tmp_path
    )
    table = update_game_sketches(
        records(spark, make_record(3, 20, 2), make_record(4, 20, 3)), tmp_path
    )
    counts_df = sketches.estimate_creatures_per_game(table.read()).where(
        "game_name = 'ashvane'"
    )
    assert rows(counts_df, "scope", "estimate") == [("10", 2), ("20", 2), ("all", 3)]


def test_bmi_quantile_rank_error_is_within_one_percent(spark, data_dir):
    bmis_by_type = dict(
        run_reference_query(
            data_dir,
            """WITH source AS (SELECT * FROM harvest_docs), ${flat}
               SELECT coalesce(primary_type, '(none)'), list(exact_bmi ORDER BY exact_bmi)
               FROM flat WHERE exact_bmi IS NOT NULL GROUP BY ALL""",
        )
    )
    actual = rows(estimates.approx_bmi_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (type_name, p, len(bmis_by_type[type_name]))
        for type_name in sorted(bmis_by_type)
        for p in estimates.PERCENTILES
    ]
    for type_name, percentile, count, value in actual:
        rank = count * percentile / 100
        min_rank = max(floor(rank - 0.01 * count), 1)
        max_rank = min(ceil(rank + 0.01 * count) + 1, count)
        assert (
            bmis_by_type[type_name][min_rank - 1]
            <= value
            <= bmis_by_type[type_name][max_rank - 1]
        )


def test_finds_frequent_names_when_cardinality_exceeds_counters(spark):
    frequencies = {"": 0.33, "Moss": 0.0101, "moss": 0.0049}
    total = 20 * sketches.NAME_COUNTERS
    names = [
        name
        for name, frequency in frequencies.items()
        for _ in range(int(frequency * total))
    ]
    names += [f"rare {i}" for i in range(total - len(names))]
    requests_df = create_small_df(
        spark, zip([None, *names]), "name string"
    ).repartitionByRange(5, "name")
    actual = rows(
        sketches.estimate_frequent_names(requests_df, estimates.TOP_NAME_SHARE)
    )
    assert [(name, reported_total) for name, _, reported_total in actual] == [
        ("", total),
        ("Moss", total),
    ]
    assert all(
        abs(estimate - frequencies[name] * total) <= 0.002 * total
        for name, estimate, _ in actual
    )


def test_approx_top_names_are_within_error_bounds(spark, data_dir):
    counts = dict(
        run_reference_query(
            data_dir,
            "SELECT name, count(*) FROM lookup_requests WHERE name IS NOT NULL GROUP BY name",
        )
    )
    total = sum(counts.values())
    actual = {
        name: estimate
        for name, estimate, _ in estimates.approx_top_names(spark, data_dir).collect()
    }
    assert {
        name for name, count in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    assert all(
        counts[name] >= 0.005 * total >= abs(estimate - counts[name])
        for name, estimate in actual.items()
    )


def test_selection_sizes_are_exact_for_small_table(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """WITH ${flat_creatures}, ${asked}
           SELECT coalesce(array_to_string(wanted, ','), ''), count(id)
           FROM (SELECT DISTINCT selection AS wanted FROM asked) LEFT JOIN flat ON list_has_all(games, wanted)
           GROUP BY wanted""",
    )
    assert rows(estimates.approx_selection_sizes(spark, data_dir)) == sorted(expected)


def test_selection_sizes_use_bounded_sample_for_large_table(spark):
    total = 10 * sketches.SAMPLE_SIZE + 1
    divisors = {"a": 2, "b": 3, "c": 50}
    games = F.array_compact(
        F.array(
            *(
                F.when(F.col("id") % divisor == 0, game)
                for game, divisor in divisors.items()
            )
        )
    )
    summary_df = sketches.selection_summary(
        spark.range(total).withColumn("game_names", games)
    )
    assert summary_df.agg(F.sum("creature_count")).first()[0] == sketches.SAMPLE_SIZE
    selectivities = {
        (): 1,
        ("a",): 1 / 2,
        ("a", "b"): 1 / 6,
        ("a", "b", "c"): 1 / 150,
        ("a", "unknown"): 0,
    }
    selections_df = create_small_df(
        spark, zip(map(list, selectivities)), "selection array<string>"
    )
    actual = {
        tuple(selection): estimate
        for selection, estimate in sketches.estimate_selection_sizes(
            selections_df, summary_df
        ).collect()
    }
    assert (actual[()], actual["a", "unknown"]) == (total, 0)
    assert all(
        abs(actual[selection] - ratio * total) <= 0.02 * total
        for selection, ratio in selectivities.items()
    )


def test_similar_creatures_has_high_recall_and_no_false_positives(spark, sample_dir):
    creature_moves = run_reference_query(
        sample_dir,
        "SELECT id, list_distinct([entry.move.name FOR entry IN moves]) FROM creatures WHERE moves IS NOT NULL",
    )
    expected = brute_force_similar_pairs(
        {id: set(names) for id, names in creature_moves}
    )
    actual = rows(catalogue.similar_creatures(spark, sample_dir))
    assert len(set(actual)) == len(actual) >= floor(0.95 * len(expected)) > 0
    assert set(actual) <= expected


def test_similarity_handles_duplicates_near_duplicates_and_common_moves(spark):
    rng = Random(4)
    common_moves = [f"core {i}" for i in range(12)]
    move_lists = [common_moves] * 25 + [
        common_moves + rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randrange(1, 6))
        for _ in range(120)
    ]
    move_lists += [
        common_moves[:9] * 2,
        [*common_moves[:9], None],
        [*reversed(common_moves), None, common_moves[0]],
        [],
    ]
    creatures_df = documents(
        spark,
        document(-1, moves=None),
        *(document(id, moves=moves(*names)) for id, names in enumerate(move_lists)),
    )
    expected = brute_force_similar_pairs(
        {id: set(names) - {None} for id, names in enumerate(move_lists)}
    )
    actual = rows(find_similar_pairs(creatures_df, tile_size=10))
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert set(actual) <= expected


def test_common_moves_do_not_inflate_candidate_pairs(spark):
    common_moves = [f"core {i}" for i in range(14)]
    move_sets = [
        (id, [*common_moves, f"own {id}", f"also {id}"]) for id in range(1_500)
    ] + [(-1, [*common_moves, "own 7"])]
    candidates = rows(
        similarity._find_candidate_pairs(
            create_small_df(spark, move_sets, "set long, moves array<string>"),
            Fraction(4, 5),
            64,
        )
    )
    assert (-1, 7) in candidates
    assert len(candidates) < 5 * len(move_sets)


def test_experience_imputation_beats_mean_baseline_on_test_set(spark, sample_dir):
    result_pdf = estimates.impute_base_experience(spark, sample_dir).toPandas()
    train, test = (result_pdf[result_pdf.split == name] for name in ("train", "test"))
    rmses = [
        np.sqrt(((test.base_experience - prediction) ** 2).mean())
        for prediction in (test.predicted, train.base_experience.mean())
    ]
    assert len(test) >= 100 and rmses[0] <= rmses[1] / 2
    assert np.isfinite(result_pdf.predicted).all()
    assert result_pdf.filled.equals(
        result_pdf.base_experience.fillna(result_pdf.predicted)
    )


def test_missing_stat_defaults_to_mean_when_never_missing_in_training(spark):
    rng = Random(5)
    profiles = [
        {name: rng.randrange(40, 120) for name in STAT_NAMES} for _ in range(60)
    ]
    labeled = [
        document(id, base_experience=sum(profile.values()), stats=stats(**profile))
        for id, profile in enumerate(profiles)
    ]
    imputed_df = experience.impute(
        documents(spark, *labeled, document(99, base_experience=None, stats=None)),
        F.lit(True),
    )
    assert imputed_df.where("id = 99").first().filled == pytest.approx(
        np.mean([row["base_experience"] for row in labeled]), abs=1
    )


def test_type_prediction_beats_majority_class_baseline_on_test_set(spark, sample_dir):
    result_pdf = estimates.predict_primary_type(spark, sample_dir).toPandas()
    train, test = (result_pdf[result_pdf.split == name] for name in ("train", "test"))
    majority_class = train.primary_type.mode()[0]
    assert (test.predicted == test.primary_type).mean() >= (
        test.primary_type == majority_class
    ).mean() + 0.3
    assert result_pdf.predicted.isin(train.primary_type).all()


@pytest.mark.parametrize(
    ("model", "target", "other"),
    [
        (experience.impute, "base_experience", "123456"),
        (
            primary_type.predict,
            "types",
            "array(struct(1L AS slot, struct('leak' AS name) AS type))",
        ),
    ],
)
def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, odd_dir, model, target, other
):
    creatures_df = read_input(spark, odd_dir, "creatures")
    altered_df = creatures_df.withColumn(
        target, F.expr(f"IF({TRAINING_FILTER}, {target}, {other})")
    ).repartition(5)
    expected, actual = (
        rows(model(df, F.expr(TRAINING_FILTER)), "id", "predicted")
        for df in (creatures_df, altered_df)
    )
    assert expected == actual
    assert len(expected) == creatures_df.count() and all(
        predicted is not None for _, predicted in expected
    )


def test_stat_clusters_are_compact_and_converged(spark, sample_dir):
    profiles_pdf = (
        pivot_stats(read_input(spark, sample_dir, "creatures"))
        .dropna(subset="total")
        .drop("total")
        .toPandas()
    )
    result_pdf = (
        estimates.cluster_stat_profiles(spark, sample_dir)
        .toPandas()
        .merge(profiles_pdf, on="id", validate="1:1")
    )
    points = result_pdf[list(STAT_NAMES)].to_numpy(float)
    centroids = result_pdf.groupby("cluster")[list(STAT_NAMES)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert len(result_pdf) == len(profiles_pdf) and list(centroids.index) == list(
        range(8)
    )
    assert np.allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.cluster],
        rtol=1e-9,
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_is_deterministic_when_initialized_from_sample(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(builds, "SEED_PROFILES", 40)
    creatures_df = read_input(spark, sample_dir, "creatures")
    first, second = (
        builds.cluster(df, 8) for df in (creatures_df, creatures_df.repartition(5))
    )
    assert rows(first.members) == rows(second.members)
    assert rows(first.means) == rows(second.means) and first.means.count() == 8


@pytest.mark.parametrize("count", [0, 3])
def test_clustering_handles_fewer_profiles_than_clusters(spark, count):
    docs = [
        document(id, stats=stats(**dict.fromkeys(STAT_NAMES, id // 2)))
        for id in range(count)
    ]
    members_df = builds.cluster(
        documents(spark, document(9, stats=stats(vigor=1)), *docs), 8
    ).members
    groups = defaultdict(list)
    for id, _, cluster, distance in rows(members_df):
        groups[cluster, distance].append(id)
    assert sorted(groups.values()) == [[0, 1], [2]][:count] and all(
        distance == 0 for _, distance in groups
    )


def test_change_scores_meet_minimum_auc(spark, sample_dir):
    result_pdf = estimates.predict_next_change(spark, sample_dir).toPandas()
    positives = result_pdf.changed_later.sum()
    u_statistic = (
        pd.Series.rank(result_pdf.score)[result_pdf.changed_later].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * (len(result_pdf) - positives)) >= 0.6
    assert result_pdf.score.between(0, 1).all()


def test_change_scores_ignore_later_commits(spark, odd_dir):
    base_df, changes_df = (
        read_input(spark, odd_dir, name) for name in ("creatures", "creature_changes")
    )
    scores = rows(next_change.score(base_df, changes_df, 40))
    assert scores == rows(
        next_change.score(
            base_df, changes_df.where("_commit_version <= 40").repartition(5), 40
        )
    )
    past_updates_df = changes_df.where(
        "_change_type = 'update_postimage' AND _commit_version <= 40"
    )
    update_counts = Counter(
        id for id, _ in set(rows(past_updates_df, "id", "_commit_version"))
    )
    assert [row[:2] for row in scores] == [
        (id, update_counts[id]) for (id,) in rows(base_df, "id")
    ]


def test_outlier_profile_gets_its_own_cluster(spark):
    def make_profile(id: int) -> dict:
        return {
            name: 5_000 if id == 0 else 50 + id // 5**i % 5
            for i, name in enumerate(STAT_NAMES)
        }

    result = builds.cluster(
        documents(
            spark,
            *(document(id, stats=stats(**make_profile(id))) for id in range(6_000)),
        ),
        3,
    )
    assert result.settled and rows(result.members.groupBy("cluster").count(), "count")[
        0
    ] == (1,)


def test_clustering_reports_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(builds, "MAX_PASSES", 1)
    monkeypatch.setattr(builds, "SETTLED_SHARE", -1)
    assert not builds.cluster(read_input(spark, sample_dir, "creatures"), 8).settled
