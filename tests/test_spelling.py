"""Test spelling suggestions against a brute-force pairwise reference implementation."""

from random import Random

from bestiary.operators.spelling import suggest_corrections
from bestiary.plans import dashboard
from bestiary.plans.common import read_serving_creatures
from bestiary.session import create_small_df
from tests.builders import rows
from tests.compare import connect_duckdb


def edits(left: str, right: str) -> int:
    """Return the Damerau-Levenshtein distance, capped at 2, ignoring case and surrounding spaces."""
    left, right = (name.lower().strip(" ") for name in (left, right))
    if left == right:
        return 0
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    transposed = left[1::-1] + left[2:]
    return (
        1
        if left[1:] in (right, right[1:]) or right[1:] == left or transposed == right
        else 2
    )


def reference_corrections(
    requested_names: set[str | None], candidates: list[tuple[int, str | None]]
) -> list[tuple]:
    def find_best_match(name: str) -> tuple:
        distance, id, suggestion = min(
            (edits(name, candidate), id, candidate)
            for id, candidate in candidates
            if candidate is not None
        )
        return (
            (name, suggestion, id, distance)
            if distance <= 1
            else (name, None, None, None)
        )

    return sorted(
        map(
            find_best_match,
            requested_names - {None, *(candidate for _, candidate in candidates)},
        )
    )


def test_corrections_match_reference_for_all_edit_types_on_similar_names(spark):
    rng = Random(5)

    def generate_name() -> str:
        return "".join(rng.choices("abé🐉 ", k=rng.randrange(8)))

    candidates = [
        *enumerate(generate_name().capitalize() for _ in range(150)),
        (-1, None),
        (500, "Long" * 200),
    ]
    requested_names = {
        None,
        "",
        "long" * 200 + "x",
        *(generate_name() for _ in range(400)),
    }
    suggestions_df = suggest_corrections(
        create_small_df(spark, zip(requested_names), "name string"),
        create_small_df(spark, candidates, "id long, name string"),
    )
    assert rows(suggestions_df) == reference_corrections(requested_names, candidates)
    assert {distance for *_, distance in rows(suggestions_df)} == {0, 1, None}


def test_suggestions_match_reference_on_sample_data(spark, sample_dir):
    request_counts = dict(
        connect_duckdb(sample_dir)
        .sql(
            "SELECT name, count(DISTINCT request_id) FROM lookup_requests GROUP BY name"
        )
        .fetchall()
    )
    suggestions_df = dashboard.suggest_names(spark, sample_dir)
    candidates = rows(read_serving_creatures(spark, sample_dir), "id", "name")
    assert rows(
        suggestions_df, "name", "suggestion", "id", "edits"
    ) == reference_corrections(set(request_counts), candidates)
    assert all(
        request_counts[name] == count
        for name, count in rows(suggestions_df, "name", "requests")
    )
